"""Transfer jobs: CSV copies of the raw tables and of the split, read back and reconciled."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.plans.common import output_path, sources
from tabflow.plans.split import split_rows
from tabflow.session import materialize
from tabflow.sources.csv_io import export_csv, read_csv, reconcile
from tabflow.sources.tables import RAW_TABLES, SCHEMAS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def export_tables(spark: SparkSession, root: str, target: str, names: list[str] = RAW_TABLES) -> DataFrame:
    """Write each table as a CSV folder with a header below ``target``; ``(table_name, rows_written)``.

    Rows written are counted from the written files, parsed as CSV (a quoted line break does
    not start a new row).
    """
    out = []
    for name, df in zip(names, sources(spark, root, *names)):
        export_csv(df, f"{target}/{name}")
        written = read_csv(spark, f"{target}/{name}", SCHEMAS[name])
        out.append(written.agg(F.count(F.lit(1)).alias("rows_written"))
                   .select(F.lit(name).alias("table_name"), "rows_written"))
    return materialize(_union(out), "csv-counts")


def export_tables_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Copy every raw table to its own CSV folder with a header row, overwriting earlier copies."""
    return export_tables(spark, root, output_path(spark, "csv_copies"))


def csv_round_trip_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write CSV copies, read them back with each table's own schema, and reconcile the rows."""
    target = output_path(spark, "csv_round_trip", uuid.uuid4().hex[:10])
    parts = []
    for name, df in zip(RAW_TABLES, sources(spark, root, *RAW_TABLES)):
        export_csv(df, f"{target}/{name}")
        back = read_csv(spark, f"{target}/{name}", SCHEMAS[name])
        parts.append(reconcile(df, back).select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


#: The split's CSV schema as a training trial reads it: keys are integers, everything else text.
SPLIT_CSV_SCHEMA = T.StructType(
    [T.StructField(k, T.LongType()) for k in ("m_id", "in_id", "b_id")]
    + [T.StructField(c, T.StringType()) for c in ("sex", "age", "fibros", "activity", "got", "gpt", "albumin_level",
                                                   "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp", "target")])


def check_part(df: DataFrame, side: str) -> None:
    """Reject a split part without rows; the reader has checked its header against the schema."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{side} part is empty")


def read_split_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export train and test as CSV, read them back with an explicit schema, and reconcile."""
    split = split_rows(spark, root)
    target = output_path(spark, "split_csv", uuid.uuid4().hex[:10])
    parts = []
    for side in ("train", "test"):
        part = split.where(F.col("split") == side).drop("split")
        export_csv(part, f"{target}/{side}")
        back = read_csv(spark, f"{target}/{side}", SPLIT_CSV_SCHEMA)
        check_part(back, side)
        parts.append(reconcile(part, back).select(F.lit(side).alias("split"), "*"))
    return _union(parts)
