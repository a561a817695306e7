"""Compacting the per-batch partials of a counting stream.

A stream leaves one small folder per batch below ``<sink>/counts``.  A compaction sums the counts of
all finished batches and writes them to ``<sink>/compacted/upto=<last batch>``.  From then on that
table stands for those batches: readers and the next compaction add only later ones to it.  A
compaction that was stopped has no success mark and is passed over, and a batch that the stream
repeats after a stop is already covered, so nothing is lost or counted twice.  Files that a
compaction covers are left to the storage's own expiry, because earlier results may still read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished(spark: SparkSession, folder: str, key: str) -> int:
    """The greatest ``n`` of the subfolders ``<key>=<n>`` that were written to the end, or -1."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return -1
    found = [f.getPath() for f in store.listStatus(path) if f.getPath().getName().startswith(f"{key}=")]
    done = [p for p in found if store.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max((int(p.getName().split("=")[1]) for p in done), default=-1)


def compacted(spark: SparkSession, sink: str) -> DataFrame:
    """The latest compacted table: ``group_key, item, rows, null_rows``."""
    return spark.read.parquet(f"{sink}/compacted/upto={finished(spark, f'{sink}/compacted', 'upto')}")


def partials(spark: SparkSession, sink: str, restore: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Partials that stand for all batches: the latest compacted table and the batches after it.

    ``restore`` turns ``group_key, item, rows, null_rows`` into partials.
    """
    upto = finished(spark, f"{sink}/compacted", "upto")
    if upto < 0:
        return spark.read.parquet(f"{sink}/counts").drop("batch_id")
    stored = restore(spark.read.parquet(f"{sink}/compacted/upto={upto}"))
    if finished(spark, f"{sink}/counts", "batch_id") <= upto:
        return stored
    return stored.unionByName(spark.read.parquet(f"{sink}/counts").where(F.col("batch_id") > upto).drop("batch_id"))


def compact(spark: SparkSession, sink: str, counts: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the batches since the last compaction into a new one; without such batches nothing changes.

    ``counts`` turns partials into ``group_key, item, rows, null_rows``.
    """
    before, last = finished(spark, f"{sink}/compacted", "upto"), finished(spark, f"{sink}/counts", "batch_id")
    if last <= before:
        return
    merged = counts(spark.read.parquet(f"{sink}/counts").where(F.col("batch_id").between(before + 1, last)))
    if before >= 0:
        merged = merged.unionByName(compacted(spark, sink))
    merged.groupBy("group_key", "item").agg(F.sum("rows").alias("rows"), F.sum("null_rows").alias("null_rows")) \
        .write.mode("overwrite").parquet(f"{sink}/compacted/upto={last}")
