"""The study's people and panel jobs against pandas and NumPy brute force."""

import numpy as np
import pandas as pd
import pytest

from aulaspark import study as preset
from aulaspark.plans import study

KEYS = list(preset.PERSON_KEYS)
NULL = "\0null"


def _brute_people(labelled: pd.DataFrame) -> pd.DataFrame:
    df = labelled.copy()
    for c in ("FEC_INGRESO_DENUNCIA_DIST", "FECHA_ING_DEN_DIST"):
        df[c] = pd.to_datetime(df[c])
    for k in KEYS:
        df[k + "__k"] = df[k].astype(object).where(df[k].notna(), NULL)
    person = ["name_plain__k", "NUM_CEDULA__k"]
    g = df.groupby(person, dropna=False)
    for col, fn in (("NUM_EDAD", "min"), ("grade_index", "min"), ("FEC_INGRESO_DENUNCIA_DIST", "min"),
                    ("FECHA_ING_DEN_DIST", "min"), ("disability", "max"), ("support_plan", "max"),
                    ("pregnancy", "max")):
        df[col] = g[col].transform(fn)
    for k in ("disability", "grade_index"):
        df[k + "__k"] = df[k].astype(object).where(df[k].notna(), NULL)
    keyed = [k + "__k" for k in KEYS]
    rows = []
    for _, grp in df.groupby(keyed, dropna=False, sort=False):
        first = grp.iloc[0]
        rows.append({**{k: first[k] for k in KEYS},
                     "offence_code": grp["offence_code"].max(),
                     "filing_date": grp["FECHA_ING_DEN_DIST"].min()})
    col = pd.DataFrame(rows)
    col = col[col["filing_date"].notna()]
    col["name__k"] = col["name_plain"].astype(object).where(col["name_plain"].notna(), NULL)
    has_id = col.groupby("name__k")["NUM_CEDULA"].transform(lambda s: s.notna().any())
    col = col[col["NUM_CEDULA"].notna() | ~has_id]

    def order_key(row):
        out = []
        for k in KEYS[1:]:
            v = row[k]
            missing = v is None or (isinstance(v, float) and np.isnan(v))
            numeric = k in ("disability", "grade_index")
            out.append((missing, (0.0 if numeric else "") if missing else (float(v) if numeric else v)))
        return tuple(out)

    out = {}
    for name, grp in col.groupby("name__k", sort=False):
        best = min((r for _, r in grp.iterrows()), key=order_key)
        out[None if name == NULL else name] = (best["NUM_CEDULA"], best["COD_AMIE"], best["school_year"],
                                               best["offence_code"])
    return out


def _none(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else v


def test_resolve_people_matches_brute_force(spark, odd_dir):
    labelled = study.labelled_rows(spark, odd_dir).toPandas()
    want = {k: tuple(_none(x) for x in v) for k, v in _brute_people(labelled).items()}
    got = {r["name_plain"]: (r["NUM_CEDULA"], r["COD_AMIE"], r["school_year"], r["offence_code"])
           for r in study.resolve_people(spark, odd_dir).collect()}
    assert got == want


def test_people_per_school_year_matches_pandas(spark, odd_dir):
    people = study.resolve_people(spark, odd_dir).toPandas()
    got = {(r["level"], r["school_year"], r["COD_AMIE"]): r["n_people"]
           for r in study.people_per_school_year(spark, odd_dir).collect()}
    want = {("school_year", y, None): n for y, n in people.groupby("school_year").size().items()}
    want.update({("school", y, s): n for (y, s), n in people.groupby(["school_year", "COD_AMIE"]).size().items()})
    assert got == want


def test_exploratory_ols_matches_numpy(spark, small_dir):
    rows = study.exploratory_correlation_ols(spark, small_dir).collect()
    ols = [r for r in rows if r["result"] == "ols"]
    panel = study.build_school_year_panel(spark, small_dir).toPandas()
    cols = [panel.columns[p - 1] for p in study.EXPLORATORY_POSITIONS]
    data = panel[cols].apply(pd.to_numeric, errors="coerce").fillna(0).to_numpy(dtype=float)
    response = study.EXPLORATORY_POSITIONS.index(study.EXPLORATORY_RESPONSE)
    y = data[:, response]
    x = np.delete(data, response, axis=1)
    design = np.hstack([np.ones((len(y), 1)), x])
    kept = []
    for j in range(design.shape[1]):
        trial = kept + [j]
        if np.linalg.matrix_rank(design[:, trial], tol=1e-7) == len(trial):
            kept.append(j)
    coef, *_ = np.linalg.lstsq(design[:, kept], y, rcond=None)
    got = [r["value"] for r in ols]
    assert [i for i, v in enumerate(got) if v is not None] == kept
    assert [got[i] for i in kept] == pytest.approx(list(coef), rel=1e-6, abs=1e-8)


def test_study_report_carries_only_what_its_features_read(spark, small_dir, monkeypatch):
    read = []
    add = study.add_treatment_features
    monkeypatch.setattr(study, "add_treatment_features", lambda panel: read.append(panel.columns) or add(panel))
    study.study_report(spark, small_dir)
    assert read == [["amie", "anio_lectivo", "NViolencia", "abandono", "no_promovidos", "total_estudiantes"]]


def test_treatment_features_match_pandas(spark, odd_dir):
    """Each timing and rate column recomputed in pandas from the row's own
    panel fields and its school's rows."""
    got = study.treatment_features(spark, odd_dir).select(
        "amie", "anio_lectivo", "NViolencia", "abandono", "no_promovidos", "total_estudiantes",
        "anio_lectivo_ini", "year", "first_case_year", "first_index", "running", "n_cases_filled", "D",
        "n_rows", "period_index", "time", "time_aux", "post_first", "post_aux", "drop_plus_not_promoted",
        "rate_dropout",
    ).toPandas()
    assert len(got) > 0 and got["D"].sum() > 0 and got["D"].eq(0).any()

    def start(label):
        head = None if label is None else label[:4]
        return int(head) if head is not None and len(head) == 4 and head.isdigit() else None

    for amie, rows in got.groupby("amie", dropna=False):
        recs = rows.to_dict("records")
        years = [start(r["anio_lectivo"]) for r in recs]
        counts = [None if pd.isna(r["NViolencia"]) else int(r["NViolencia"]) for r in recs]
        positive = [y for y, c in zip(years, counts) if c is not None and c > 0 and y is not None]
        present = [y - 2008 for y, c in zip(years, counts) if c is not None and y is not None]
        first = min(positive) if positive else None
        for r, y, c in zip(recs, years, counts):
            assert r["anio_lectivo_ini"] == (None if r["anio_lectivo"] is None else r["anio_lectivo"][:9])
            assert _value(r["year"]) == y
            assert _value(r["first_case_year"]) == first
            assert _value(r["first_index"]) == (min(present) if present else None)
            assert r["n_cases_filled"] == (c or 0)
            assert r["D"] == (1 if any(x is not None and x > 0 for x in counts) else 0)
            assert r["n_rows"] == len(recs)
            assert _value(r["period_index"]) == (None if y is None else y - 2008)
            assert _value(r["time"]) == (None if y is None or first is None else y - first)
            aux = None if y is None else y - (first if first is not None else 2018)
            assert _value(r["time_aux"]) == aux
            assert r["post_first"] == (1 if first is not None and y is not None and y >= first else 0)
            assert r["post_aux"] == (1 if aux is not None and aux >= 0 else 0)
            a, n, t = (_value(r[k]) for k in ("abandono", "no_promovidos", "total_estudiantes"))
            assert _value(r["drop_plus_not_promoted"]) == (None if a is None or n is None else a + n)
            rate = None if a is None or t is None or t == 0 else a / t
            assert _value(r["rate_dropout"]) == (pytest.approx(rate) if rate is not None else None)
        # Distinct periods with a count so far, nulls first; repeated periods agree.
        for y in set(years):
            so_far = {yy for yy, c in zip(years, counts) if c is not None and (yy is None or (y is not None and yy <= y))}
            assert {int(r["running"]) for r, yy in zip(recs, years) if yy == y} == {len(so_far)}


def _value(v):
    """A pandas cell as a plain value, missing as None."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def test_wide_panel_counts_match_pandas(spark, odd_dir):
    """Every study-period registry row carries the number of resolved people
    of its school and school year, in total and per declared level; cells
    without people are null."""
    people = study.resolve_people(spark, odd_dir).toPandas()
    panel = study.build_school_year_panel(spark, odd_dir).toPandas()
    registry = spark.read.parquet(f"{odd_dir}/school_years.parquet").select("anio_lectivo").toPandas()
    kept = registry["anio_lectivo"].isna() | ~registry["anio_lectivo"].isin(preset.EXCLUDED_SCHOOL_YEARS)
    assert len(panel) == int(kept.sum())

    def level_counts(column, level):
        hit = people[column].isna() if level is None else people[column].astype(object) == level
        return people[hit].groupby(["COD_AMIE", "school_year"]).size().to_dict()

    checks = {
        "NViolencia": people.groupby(["COD_AMIE", "school_year"]).size().to_dict(),
        "Victima_MUJER": level_counts("TXT_SEXO", "MUJER"),
        "Infractor_HOMBRE": level_counts("TXT_SEXO_INFRACTOR", "HOMBRE"),
        "Infractor_Desconoce": level_counts("TXT_SEXO_INFRACTOR", None),
        "Victima_Con_Discapacidad": level_counts("disability", 1),
        "SI_EXISTE_EMBARAZO": level_counts("pregnancy", 1),
    }
    for code, column in preset.OFFENCE_CODE_NAMES.items():
        checks[column] = level_counts("offence_code", code)
    assert sum(checks["NViolencia"].values()) == len(people)
    matched = 0
    for row in panel.to_dict("records"):
        amie = row["amie"].upper() if isinstance(row["amie"], str) else None
        key = (amie, row["anio_lectivo"])
        matched += key in checks["NViolencia"]
        for column, counts in checks.items():
            want = counts.get(key)
            got = _value(row[column])
            assert got == want, (key, column, got, want)
    assert matched > 0


def test_labelled_rows_hold_only_what_the_person_steps_read(spark, odd_dir):
    assert set(study.labelled_rows(spark, odd_dir).columns) == set(study.PERSON_FIELDS)
