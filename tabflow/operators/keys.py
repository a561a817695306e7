"""Enforcing primary and foreign keys: which rows of a table stay and which are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.relate import salted_join

#: Columns that the functions below add to each distinct row: how often the table has it, whether it
#: refers to a missing row, and whether one copy of it stays.
VERDICT = ["n", "dangling", "kept"]


def judge_versions(table: DataFrame, key: str, latest_by: str) -> DataFrame:
    """Keep one row per key, from its version with the greatest ``latest_by``."""
    cols = table.columns
    distinct = table.repartition(key).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    newest = Window.partitionBy(key).orderBy(F.desc(latest_by), *[c for c in cols if c not in (key, latest_by)])
    return distinct.select(*cols, "n", F.lit(False).alias("dangling"), (F.row_number().over(newest) == 1).alias("kept"))


def judge_links(links: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Keep each distinct link whose two ids exist; ``parents`` holds the table of each id column."""
    judged = links.groupBy(*parents).agg(F.count(F.lit(1)).alias("n")).withColumn("dangling", F.lit(False))
    for column, table in parents.items():
        (other,) = set(parents) - {column}
        known = table.select(column).distinct().withColumn("_known", F.lit(True))
        judged = salted_join(judged, known, column, other, how="left", counted=links) \
            .withColumn("dangling", F.col("dangling") | F.col("_known").isNull()).drop("_known")
    return judged.select(*links.columns, "n", "dangling", (~F.col("dangling")).alias("kept"))


def removed_rows(judged: DataFrame, name: str) -> DataFrame:
    """``table_name``, ``reason`` and ``row`` (as JSON) of every row that does not stay, copies one by one."""
    row = F.to_json(F.struct(*[c for c in judged.columns if c not in VERDICT]), {"ignoreNullFields": "false"})
    extra = judged.withColumn("_extra", F.col("n") - F.col("kept").cast("long")).where("_extra > 0")
    return extra.select(F.lit(name).alias("table_name"),
                        F.when(F.col("dangling"), "refers to a missing row").otherwise("another row has its key").alias("reason"),
                        row.alias("row"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("_extra"))).alias("_")).drop("_")


def key_counts(judged: DataFrame, name: str) -> DataFrame:
    """One row: rows read, dangling, repeated and kept."""
    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return judged.agg(total(F.col("n")).alias("rows_read"), total(F.when(F.col("dangling"), F.col("n"))).alias("dangling_rows"),
                      F.count_if("kept").alias("rows_kept")).select(
        F.lit(name).alias("table_name"), "rows_read", "dangling_rows",
        (F.col("rows_read") - F.col("dangling_rows") - F.col("rows_kept")).alias("repeated_rows"), "rows_kept")
