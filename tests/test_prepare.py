"""Preparation jobs against their reference SQL on the sf0.01 tables."""

import datetime
import re

import pytest

from sql_check import assert_same_rows, duck
from tabflow.operators import relate
from tabflow.plans import prepare
from tabflow.sources.tables import SCHEMAS, read_tables

CASES = [
    (prepare.feature_table, prepare.FEATURE_TABLE_SQL),
    (prepare.source_means, prepare.SOURCE_MEANS_SQL),
    (prepare.class_share_rows_vs_patients, prepare.CLASS_SHARE_ROWS_VS_PATIENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_salted_joins_give_the_rows_of_plain_joins(spark, sf001):
    t = read_tables(spark, sf001, ["dispat", "rel12", "indis", "rel11", "bio", "rel13", "inf"])
    for rows, names in ((relate.feature_rows, ["dispat", "rel12", "indis", "rel11", "bio"]),
                        (relate.wide_rows, ["dispat", "rel11", "bio", "rel12", "indis", "rel13", "inf"])):
        salted, plain = (rows(*[t[n] for n in names], salts=n_salts) for n_salts in (16, 1))
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_heavy_keys_are_spread_and_the_rest_is_not_repeated(spark, how):
    links = spark.createDataFrame([(i, 1) for i in range(40)] + [(i, i) for i in range(2, 9)] + [(99, None)], "in_id long, m_id long")
    patients = spark.createDataFrame([(i, f"p{i}") for i in range(1, 7)] + [(6, "again"), (None, "none")], "m_id long, name string")
    got = relate.salted_join(links, patients, "m_id", "in_id", how=how, heavy_rows=10)
    want = links.join(patients, "m_id", how)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_salted_joins_do_not_broadcast_the_patients(spark):
    links, patients = spark.range(100).selectExpr("id AS in_id", "id % 7 AS m_id"), spark.range(7).withColumnRenamed("id", "m_id")
    joined = relate.salted_join(links, patients, "m_id", "in_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [m_id" in plan


def test_clean_patients_by_hand(spark, tmp_path):
    """Made-up tables: the kept panel, biopsy and version, imputation and recodes worked out by hand."""
    labs = ["1"] + ["0"] * 9
    day = [datetime.datetime(2024, 1, d) for d in range(1, 6)]
    tables = {
        "dispat": [(1, "Male", "3", "AH"), (2, None, "x", "ch"), (3, "f", "5", None), (4, " f", "1", "LC"), (5, "F", "2", "CH")],
        "rel12": [(10, 1), (11, 1), (9, 1), (20, 2), (30, 3), (50, 5), (50, 5)],
        "rel11": [(7, 1), (6, 1), (99, 1), (6, 2), (6, 3), (6, 4), (7, 5)],
        "bio": [(6, "4", " 2"), (7, "F2", "1")],
        "indis": [(10, "2", *labs[1:], day[1], day[1], None), (10, "4\n", *labs[1:], day[1], day[3], None), (10, "3", *labs[1:], day[1], day[2], None),
                  (11, "0", *labs[1:], day[1], day[4], None), (20, None, *labs[1:], day[1], day[1], None), (50, "1.0", *labs[1:], day[1], day[1], None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.m_id: r for r in prepare.clean_patients(spark, str(tmp_path)).collect()}
    # patient 3 has no label, patient 4 no panel; panel 9 and biopsy 99 do not exist
    assert sorted(got) == [1, 2, 5]
    mean_got, mean_age = (2 + 3 + 0 + 1) / 4, (3 + 5 + 1 + 2) / 4
    columns = ("sex", "sex_standardized", "age", "fibros", "activity", "got", "gpt", "target")
    assert [tuple(got[i][c] for c in columns) for i in (1, 2, 5)] == [
        ("Male", "M", 3, 4, 2, mean_got, 0, "Acute_Hepatitis"), ("Unknown", "Unknown", mean_age, 4, 2, mean_got, 0, "ch"),
        ("F", "F", 2, 4, 1, 1, 0, "Chronic_Hepatitis")]


def test_z_scores(spark, sf001):
    rows = prepare.ml_ready_patients(spark, sf001).toPandas()
    clean_rows = prepare.clean_patients(spark, sf001).toPandas()
    assert len(rows) == len(clean_rows) == clean_rows.m_id.nunique() and "sex" not in rows
    for name, column in (("got_normalized", "got"), ("albumin_normalized", "albumin_level"), ("dbil_normalized", "dbil")):
        assert abs(rows[name].mean()) < 1e-9 and abs(rows[name].std() - 1) < 1e-9
        both = rows.merge(clean_rows, on="m_id")
        assert abs(both[name].corr(both[column]) - 1) < 1e-9


def test_earlier_results_stay_readable(spark, sf0001, sf001):
    first = prepare.clean_patients(spark, sf0001)
    n = first.count()
    prepare.clean_patients(spark, sf001)
    assert first.count() == n
