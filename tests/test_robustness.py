"""Estimates that vary one choice of the study, against SQL, dense fits and
separate runs."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from aulaspark.plans import estimates, study
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_cohorts_and_matches_equal_sql(spark, which):
    data_dir = os.path.join(data_root(), which)
    assert_same_rows(estimates.cohort_event_effects(spark, data_dir), duck(data_dir), estimates.COHORT_EFFECTS_SQL)
    assert_same_rows(estimates.matched_school_contrast(spark, data_dir), duck(data_dir), estimates.MATCHED_CONTRAST_SQL)


def test_matches_break_ties_and_may_be_missing(spark):
    def school(unit, first, enrol, change, years=(2015, 2016)):
        return [(unit, int(first is not None), first, y, enrol, 0.1 + change * i) for i, y in enumerate(years)]

    rows = [
        *school("t1", 2016, 100, 0.5), *school("t2", 2016, 103, 0.5), *school("t3", 2016, 7, 0.5), *school("t4", 2016, 100, 0.5), *school("t5", 2015, 9, 0.5),
        *school("b", None, 90, 0.1), *school("a", None, 90, 0.2), *school("c", None, 110, 0.3), *school("d", None, 100, 0.4, (2015, 2017)),
    ]
    frame = spark.createDataFrame(rows, "unit string, D int, first_case_year int, year int, enrol long, rate double")
    calendars = spark.createDataFrame([(u, "Costa") for u in ("t1", "t2", "t3", "a", "b", "c", "d")] + [("t4", None), ("t5", "Costa")], "amie string, calendar string")
    found = {r.unit: (r.base_year, r.control_unit, r.enrol_gap, r.effect and round(r.effect, 9)) for r in estimates.matched_contrast(frame, calendars).collect()}
    assert found == {"t1": (2015, "a", -10, 0.3), "t2": (2015, "c", 7, 0.2), "t3": (2015, "a", 83, 0.3), "t4": (2015, None, None, None)}
