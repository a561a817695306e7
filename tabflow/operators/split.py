"""Exact, repeatable stratified splits.

Within each class of ``n`` rows exactly ``floor(fraction * n)`` rows go to the first side.  Rows
are ordered by ``md5(seed | row values)``, which depends only on the data and the seed, never
on partitioning, so any cluster layout gives the same assignment.

A window partitioned by class would put each class (possibly a third of all rows) in one task.
Instead the hash prefix splits every class into ``2^bits`` buckets:

1. count rows per ``(class, bucket)``: a partial aggregate, tiny output;
2. a running sum over that small table finds the one bucket per class that straddles the cut, and
   how many of its rows belong to the first side;
3. rows of all other buckets take their side by comparing bucket numbers, without a shuffle; only
   the straddling buckets are ranked, in a window over about ``n / 2^bits`` rows.

Ranks are compared with the cut in integer arithmetic (``fraction`` is taken as a ratio of
integers), so the counts are exact.

The rows are stored once with their bucket (Parquet in the shared scratch folder), because the
counts and both parts of the assignment read them.  Hashes are not stored: they do not compress and
are needed again only for the straddling rows.  These few are stored with their side, so the result
reads the stored rows once and need not be stored again.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import materialize as stored


def row_hash(cols: list[str], seed, salt: str = "") -> Column:
    """Hex md5 of the seed (with an optional salt) and the row's values joined by ``|``."""
    prefix = f"{salt}|{seed}" if salt else str(seed)
    return F.md5(F.concat_ws("|", F.lit(prefix), *[F.col(c).cast("string") for c in cols]))


#: Hash buckets per class, as a power of two: a class of 10^11 rows has about 1.5 million in a bucket.
BUCKET_BITS = 16


def _ratio(fraction: float) -> tuple[int, int]:
    r = Fraction(str(fraction)).limit_denominator(1_000_000)
    return r.numerator, r.denominator


def exact_split(df: DataFrame, label: str | None, fraction: float, seed=42, hash_cols: list[str] | None = None,
                salt: str = "", out_col: str = "split", sides: tuple[str, str] = ("train", "test"),
                bits: int = BUCKET_BITS, materialize: bool = True) -> DataFrame:
    """Add ``out_col``: ``sides[0]`` for exactly ``floor(fraction * n)`` rows of each class.

    ``label`` names the class column (``None`` for a single class).  ``hash_cols`` are the
    columns that identify a row (default: all); rows equal in them are interchangeable.
    ``materialize`` stores the rows with their buckets once (set it to False for tiny inputs, and for
    rows that are read from a stored table anyway).  ``bits``, a multiple of 4, sets 2^bits buckets per class.
    """
    cols = df.columns
    num, den = _ratio(fraction)
    hashed = row_hash(hash_cols or cols, seed, salt)
    rows = df.withColumn("_b", F.conv(F.substring(hashed, 1, bits // 4), 16, 10).cast("int"))
    if materialize:
        rows = stored(rows, "split-input")
    cls = F.col(label) if label else F.lit(0)

    counts = rows.groupBy(cls.alias("_cls"), "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy("_cls").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Integer-exact cut: floor(n * num / den) with integer division on longs.
    placed = counts.withColumn("_start", F.sum("_cnt").over(running) - F.col("_cnt")) \
        .withColumn("_cut", F.expr(f"CAST((sum(_cnt) OVER (PARTITION BY _cls)) * {num} DIV {den} AS BIGINT)"))
    # A class without a straddling bucket lies wholly on the first side.
    cuts = placed.where((F.col("_start") <= F.col("_cut")) & (F.col("_cut") < F.col("_start") + F.col("_cnt"))) \
        .select("_cls", F.col("_b").alias("_cut_b"), (F.col("_cut") - F.col("_start")).alias("_first"))
    cuts = F.broadcast(stored(cuts, "split-cuts"))  # one row per class

    joined = rows.join(cuts, cls.eqNullSafe(F.col("_cls")), "left")
    first, second = sides
    decided = joined.where(F.col("_cut_b").isNull() | (F.col("_b") != F.col("_cut_b"))) \
        .withColumn(out_col, F.when(F.col("_b") > F.col("_cut_b"), F.lit(second)).otherwise(F.lit(first)))
    within = Window.partitionBy("_cls", "_b").orderBy("_h", *[F.col(c).asc_nulls_first() for c in cols])
    ranked = joined.where(F.col("_b") == F.col("_cut_b")).withColumn("_h", hashed) \
        .withColumn("_r", F.row_number().over(within)) \
        .withColumn(out_col, F.when(F.col("_r") <= F.col("_first"), F.lit(first)).otherwise(F.lit(second))) \
        .select(*cols, out_col)
    return decided.select(*cols, out_col).unionByName(stored(ranked, "split-ranked") if materialize else ranked)


def hash_positions(df: DataFrame, seed=42, salt: str = "", out_col: str = "position", bits: int = BUCKET_BITS) -> DataFrame:
    """Number all rows 0, 1, 2, ... in the order of their hashes, a random order that the seed fixes.

    Rows are ranked within hash buckets, and each bucket starts where those before it end.  Equal
    rows are interchangeable.
    """
    cols = df.columns
    hashed = df.withColumn("_h", row_hash(cols, seed, salt))
    hashed = stored(hashed.withColumn("_b", F.conv(F.substring("_h", 1, bits // 4), 16, 10).cast("int")), "hashed")
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # over 2^bits counts at most
    starts = stored(hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
                    .select("_b", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start")), "bucket-starts")
    within = Window.partitionBy("_b").orderBy("_h", *[F.col(c).asc_nulls_first() for c in cols])
    return hashed.withColumn("_r", F.row_number().over(within) - 1).join(starts, "_b") \
        .select(*cols, (F.col("_start") + F.col("_r")).alias(out_col))


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    """Rows per class."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
