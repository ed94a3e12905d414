"""People linked across records, against a plain union of shared keys.  All
names and ID numbers are made up for the test."""

import datetime
import os
import re
from collections import defaultdict

import pytest

from aulaspark import schemas
from aulaspark.functions.text import FOLD_FROM, FOLD_TO
from aulaspark.plans import identities
from aulaspark.sources import tables
from tests.conftest import data_root

FOLD = str.maketrans(FOLD_FROM, FOLD_TO)


def plain_people(victims, complaints):
    """person id by record, and the plain inputs of each record."""
    schools = defaultdict(set)
    for c in complaints:
        if c["STS_ESTADO"] == 1 and c["COD_AMIE"] is not None:
            schools[c["CODIGO_CASO"]].add(c["COD_AMIE"].upper())
    records = {v["ID_VICTIMA"]: v for v in victims if v["ESTADO_CASO"] == 1}
    root = {i: i for i in records}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for i, v in records.items():
        keys = []
        if re.fullmatch("[0-9]{1,10}", v["NUM_CEDULA"] or ""):
            keys.append(v["NUM_CEDULA"].zfill(10))
        name = (v["TXT_NOM_VICTIMA"] or "").upper().translate(FOLD)
        name = re.sub(" +", " ", name).strip(" ")
        keys += [(name, s) for s in schools[v["CODIGO_CASO"]] if name]
        for k in keys:
            a, b = find(i), find(seen.setdefault(k, i))
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in records}, records, schools


def plain_later_cases(people, records, schools):
    by_person = defaultdict(lambda: defaultdict(list))
    for i, p in people.items():
        by_person[p][records[i]["CODIGO_CASO"]].append(records[i])
    out = set()
    for p, cases in by_person.items():
        dated = []
        for code, rows in cases.items():
            dates = [r["FEC_INGRESO_DENUNCIA_DIST"] for r in rows if r["FEC_INGRESO_DENUNCIA_DIST"]]
            if dates:
                dated.append((min(dates), code, max(int(r["EXISTE_PLAN_ACOMPANAMIENTO"] == "SI") for r in rows)))
        dated.sort(key=lambda c: (c[0], c[1].encode()))
        for n in range(1, len(dated)):
            day, code, _ = dated[n]
            same = any(schools[code] & schools[c] for _, c, _ in dated[:n])
            out.add((p, code, n + 1, day, (day - dated[n - 1][0]).days, int(same), max(c[2] for c in dated[:n])))
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_people_match_a_plain_union(spark, which):
    data_dir = os.path.join(data_root(), which)
    given = [[r.asDict() for r in t(spark, data_dir).collect()] for t in (tables.victim_rows, tables.case_reports)]
    people, records, schools = plain_people(*given)
    size = defaultdict(int)
    for p in people.values():
        size[p] += 1
    found = identities.link_victim_identities(spark, data_dir).collect()
    assert sorted(map(tuple, found)) == sorted((i, p, size[p]) for i, p in people.items())
    later = identities.repeat_victims(spark, data_dir).collect()
    expected = plain_later_cases(people, records, schools)
    assert len(later) == len(expected) and set(map(tuple, later)) == expected


def test_long_chains_and_a_common_key(spark):
    def row(i, name, national, case):
        v = dict.fromkeys(schemas.VICTIM_ROWS.fieldNames())
        now = datetime.datetime(2020, 1, 1)
        return v | {"ID_VICTIMA": i, "ESTADO_CASO": 1, "TXT_NOM_VICTIMA": name, "NUM_CEDULA": national, "CODIGO_CASO": case, "FECHA_CARGA": now}

    # Neighbours share in turn an ID and a name with a school.
    chain = [row(1000 - i, f"name {(i + 1) // 2}", str(i // 2 + 7), "RV1") for i in range(300)]
    common = [row(2000 + i, "  Ana   Paz ", None, "RV2") for i in range(400)]
    odd = [row(3000, "Ana Paz", "12a", "RV3"), row(3001, " ", "12a", "RV1"), row(3002, None, "00000000007", "RV1"), row(3003, "ANA PAZ", "7\n", "RV2")]
    victims = spark.createDataFrame([*chain, *common, *odd, common[0]], schemas.VICTIM_ROWS)
    complaint = dict.fromkeys(schemas.CASE_REPORTS.fieldNames()) | {"STS_ESTADO": 1, "FECHA_CARGA": datetime.datetime(2020, 1, 1)}
    named = [complaint | {"CODIGO_CASO": c, "COD_AMIE": s} for c, s in (("RV1", "01h1"), ("RV1", "01H1"), ("RV2", "02H2"), ("RV3", None))]
    found = {r.ID_VICTIMA: (r.person_id, r.n_records) for r in identities.same_person(victims, spark.createDataFrame(named, schemas.CASE_REPORTS)).collect()}
    assert {found[1000 - i] for i in range(300)} == {(701, 300)}
    assert {found[2000 + i] for i in range(400)} | {found[3003]} == {(2000, 401)}
    assert [found[i] for i in (3000, 3001, 3002)] == [(i, 1) for i in (3000, 3001, 3002)]
