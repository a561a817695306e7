"""Tables merged by key: only touched buckets are rewritten, and stopped or repeated merges do no harm."""

import os

from pyspark.sql import functions as F
from tabflow.sources import keyed


def greatest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def table(spark, folder):
    return dict(map(tuple, keyed.current(spark, folder, "id long, value long").collect()))


def test_merge_rewrites_touched_buckets_only(spark, tmp_path):
    folder = f"{tmp_path}/table"
    keyed.merge(folder, spark.range(1000).selectExpr("id", "id as value"), "id", greatest, buckets=16)
    first = keyed.newest_copies(spark, folder)
    updates = spark.createDataFrame([(3, 5000), (3, 10), (4, -1), (2000, 1)], "id long, value long")
    keyed.merge(folder, updates, "id", greatest, buckets=16)
    want = {i: i for i in range(1000)} | {3: 5000, 2000: 1}
    assert table(spark, folder) == want
    second = keyed.newest_copies(spark, folder)
    assert 1 <= sum(first[b] != second[b] for b in first) <= 3 and len(first) == 16
    keyed.merge(folder, updates, "id", greatest, buckets=16)
    assert table(spark, folder) == want


def test_stopped_and_repeated_merges(spark, tmp_path):
    folder = f"{tmp_path}/table"

    def count(rows):
        return rows.groupBy("id").agg(F.sum("value").alias("value"))

    one = spark.range(10).selectExpr("id", "1L as value")
    for version in (0, 1, 1):  # the last merge runs twice, as after a stop
        keyed.merge(folder, one, "id", count, version)
    assert table(spark, folder) == {i: 2 for i in range(10)}
    keyed.merge(folder, one, "id", count, 2)
    os.remove(f"{folder}/version=2/_SUCCESS")  # stopped before its end
    assert table(spark, folder) == {i: 2 for i in range(10)}
    keyed.merge(folder, one.limit(0), "id", count, 3)
    assert table(spark, folder) == {i: 2 for i in range(10)}
    assert table(spark, f"{tmp_path}/absent") == {}
