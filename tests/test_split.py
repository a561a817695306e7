"""Split jobs against reference SQL, plus the split laws on made-up rows."""

import os
import shutil
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sql_check import assert_same_rows, duck
from tabflow.operators.split import exact_split
from tabflow.plans import split

CASES = [
    (split.stratified_split, split.STRATIFIED_SPLIT_SQL),
    (split.patient_level_feature_split, split.PATIENT_LEVEL_FEATURE_SPLIT_SQL),
    (split.validation_holdout, split.VALIDATION_HOLDOUT_SQL),
    (split.validate_training_data, split.VALIDATE_TRAINING_DATA_SQL),
    (split.label_encoding, split.LABEL_ENCODING_SQL),
    (split.feature_scaling_params, split.FEATURE_SCALING_PARAMS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_patients_split_exactly_per_class(spark, sf001):
    rows = split.patient_level_split(spark, sf001).collect()
    sizes, train = Counter(r.target for r in rows), Counter(r.target for r in rows if r.split == "train")
    assert len({r.m_id for r in rows}) == len(rows)
    assert all(train[c] == n * 4 // 5 for c, n in sizes.items())
    assert sorted(rows) == sorted(split.patient_level_split(spark, sf001).collect())


def test_split_follows_changed_tables_and_alternating_folders(spark, tmp_path, sf0001, sf001):
    names = ["dispat", "rel12", "indis", "rel11", "bio"]
    for name in names:
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    first = split.stratified_split(spark, str(tmp_path))
    n = first.count()
    other = split.stratified_split(spark, sf001)
    links = spark.read.parquet(os.path.join(sf0001, "rel12.parquet")).limit(100).toPandas()
    links.to_parquet(tmp_path / "rel12.parquet", index=False)
    assert split.stratified_split(spark, str(tmp_path)).count() < n
    assert first.count() == n and other.count() > n


def test_class_sizes_give_floor_of_80_percent(spark):
    # classes of 1, 4, 5 and 11 rows
    rows = [(i, c) for c, n in [("a", 1), ("b", 4), ("c", 5), ("d", 11)] for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, cls string")
    out = exact_split(df, "cls", 0.8, 42)
    train = {r.cls: r.n for r in out.where("split = 'train'").groupBy("cls").count().withColumnRenamed("count", "n").collect()}
    assert train.get("a", 0) == 0 and train["b"] == 3 and train["c"] == 4 and train["d"] == 8


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["x", "y", "z", None])), min_size=1, max_size=60),
       st.integers(1, 6))
def test_split_laws(spark, rows, partitions):
    df = spark.createDataFrame(rows, "v bigint, cls string").repartition(partitions)
    out = exact_split(df, "cls", 0.8, 7).collect()
    assert sorted(((r.v, r.cls) for r in out), key=repr) == sorted(rows, key=repr)
    sizes = Counter(c for _, c in rows)
    train = Counter(r.cls for r in out if r.split == "train")
    for c, n in sizes.items():
        assert train.get(c, 0) == n * 4 // 5
    again = exact_split(df.repartition(partitions + 1), "cls", 0.8, 7).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, out), key=repr)


def test_split_looks_up_one_row_per_class(spark):
    rows = spark.range(3000).selectExpr("id", "CAST(id % 3 AS STRING) AS cls")
    out = exact_split(rows, "cls", 0.8, 42)
    folders = {f.rsplit("/", 1)[0] for f in out.inputFiles()}
    *small, largest = sorted(spark.read.parquet(f).count() for f in folders)
    assert largest == 3000 and sum(small) < 20
    assert out.where("split = 'train'").count() == 2400


def test_all_plain_numbers_agrees_with_each_number(spark):
    from tabflow.functions.parsing import all_plain_numbers, parse_number

    texts = ["1", " -2.5 ", "1|2", "|", "", "x", "3\n", None]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string").where("a IS NOT NULL AND b IS NOT NULL")
    each = parse_number("a").isNotNull() & parse_number("b").isNotNull()
    assert rows.where(each).count() == 4
    assert rows.where(each != all_plain_numbers(["a", "b"])).count() == 0
