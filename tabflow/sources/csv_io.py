"""CSV copies of tables that read back to exactly the same rows.

Spark's CSV defaults lose information: the writer trims spaces, timestamps keep milliseconds, and
a reader without ``multiLine`` splits quoted line breaks.  These options make a write followed by
a read with the same schema return the same multiset of rows: NULL is an unquoted empty field,
empty text is a quoted empty field, quotes are doubled, and timestamps keep microseconds in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

#: Marker the reader gives a quoted empty field, so that it is not confused with NULL (an
#: unquoted empty field); it is mapped back to empty text right after the read.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

READ_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": EMPTY_MARKER,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as a sharded CSV folder with a header row, replacing an earlier copy."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(uri)


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header; with ``schema`` the types are fixed, else inferred.

    A header that differs from the schema in names or order is an error, not a silent swap.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        df = reader.option("inferSchema", "true").csv(uri)
    else:
        df = reader.schema(schema).csv(uri)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def reconcile(original: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: rows_read, rows_missing, rows_extra, comparing the two as multisets.

    Both sides are tagged, grouped by every column (NULLs group together) and the per-row
    multiplicities compared, so the check is one shuffle however large the tables are.
    """
    cols = original.columns
    tagged = original.select(*cols, F.lit(1).alias("_orig"), F.lit(0).alias("_back")).unionByName(
        read_back.select(*cols, F.lit(0).alias("_orig"), F.lit(1).alias("_back")))
    per_row = tagged.groupBy(*cols).agg(F.sum("_orig").alias("o"), F.sum("_back").alias("b"))
    return per_row.agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.col("o") - F.col("b"), F.lit(0))), F.lit(0)).cast("long").alias("rows_missing"),
        F.coalesce(F.sum(F.greatest(F.col("b") - F.col("o"), F.lit(0))), F.lit(0)).cast("long").alias("rows_extra"),
    )
