"""Tables that new rows are merged into by key.

The rows lie in buckets by a hash of their key.  A merge reads the buckets that its keys fall into and
writes new copies of these below ``<folder>/version=<n>``; all other buckets stay as they are.  The
newest finished copy of every bucket makes up the table.  So a merge that was stopped leaves the table
as it was, and one that is repeated under its number replaces its own files.  Older copies are left to
the storage's own expiry, because earlier results may still read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.session import discard, materialize

#: Buckets of a table.  A table keeps the number that it was first written with.
BUCKETS = 32
_BUCKET = "_bucket"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the merges that were written to the end."""
    return sorted(_number(f.rsplit("/", 1)[0]) for f in _found(spark, f"{folder}/version=*/_SUCCESS"))


def newest_copies(spark: SparkSession, folder: str, before: int | None = None) -> dict[int, str]:
    """Folder of the newest finished copy of each bucket, or the newest from before a merge."""
    done = {v for v in versions(spark, folder) if before is None or v < before}
    copies = [(_number(f.rsplit("/", 1)[0]), _number(f), f) for f in _found(spark, f"{folder}/version=*/{_BUCKET}=*")]
    return {bucket: path for version, bucket, path in sorted(copies) if version in done}


def read(spark: SparkSession, schema: T.StructType, copies: Iterable[str]) -> DataFrame:
    paths = list(copies)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The table as of its newest finished merge; without any, an empty one."""
    return read(spark, schema, newest_copies(spark, folder).values())


def merge(folder: str, rows: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame],
          version: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge rows into the table and return it.

    ``combine`` turns any rows with the table's columns, old and new alike, into those that stay for
    each key, mostly one.  A stream passes the number of its batch as ``version``, so that a repeated batch is merged once.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    version = max(versions(spark, folder), default=-1) + 1 if version is None else version
    copies, new = newest_copies(spark, folder, version), None
    merged = combine(rows)
    if copies:
        new = materialize(merged.withColumn(_BUCKET, bucket), "updates")
        touched = [r[0] for r in new.select(_BUCKET).distinct().collect()]  # as many as there are buckets
        old = read(spark, merged.schema, [copies[b] for b in touched if b in copies])
        merged = combine(old.unionByName(new.drop(_BUCKET)))
    merged.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(
        f"{folder}/version={version}")
    if new is not None:
        discard(new)
    return current(spark, folder, merged.schema)
