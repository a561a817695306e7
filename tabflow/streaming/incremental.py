"""Streaming versions of the panel, link and dump jobs: per-batch partials and their rollups.

Each job is a pair: ``*_partial(batch)`` reduces one micro-batch (built-in expressions only)
and ``*_rollup(partials)`` combines all batch partials into the running result.  Rollups sum
counts and de-duplicate keys, so the result does not depend on how rows were cut into batches;
late rows are never dropped because no watermark discards state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.parsing import hours_between, utc_day
from tabflow.operators import relate
from tabflow.sources.tables import LAB_COLUMNS


def daily_panel_partial(batch: DataFrame) -> DataFrame:
    """Rows per (UTC day drawn, panel) within one batch."""
    return batch.groupBy(utc_day("drawn_at").alias("day"), "in_id").agg(F.count(F.lit(1)).alias("n"))


def daily_panel_rollup(partials: DataFrame) -> DataFrame:
    """Per day: all raw rows and distinct panels."""
    per_panel = partials.groupBy("day", "in_id").agg(F.sum("n").alias("n"))
    return per_panel.groupBy("day").agg(F.sum("n").cast("long").alias("raw_rows"),
                                        F.count(F.lit(1)).cast("long").alias("panels"))


def null_rate_partial(batch: DataFrame) -> DataFrame:
    """Rows and NULL values per (UTC day received, lab column) within one batch."""
    stacked = batch.select(utc_day("received_at").alias("day"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null")) for c in LAB_COLUMNS])).alias("e"))
    return stacked.groupBy("day", F.col("e.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("e.is_null")).alias("null_rows"))


def null_rate_rollup(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day", "column_name").agg(F.sum("rows").cast("long").alias("rows"),
                                                      F.sum("null_rows").cast("long").alias("null_rows"))


def link_count_partial(batch: DataFrame) -> DataFrame:
    """Link rows per (patient, panel) within one batch."""
    return batch.groupBy("m_id", "in_id").agg(F.count(F.lit(1)).alias("n"))


def link_count_rollup(partials: DataFrame) -> DataFrame:
    """Per patient: link rows and distinct panels (partial aggregation keeps hot patients cheap)."""
    per_pair = partials.groupBy("m_id", "in_id").agg(F.sum("n").alias("n"))
    return per_pair.groupBy("m_id").agg(F.sum("n").cast("long").alias("link_rows"),
                                        F.count(F.lit(1)).cast("long").alias("panels"))


def item_counts(group: str, item: str, rows: str, null_rows: str | None = None):
    """Partials of a counting stream as ``group_key, item`` (both text), ``rows`` and ``null_rows``."""
    def counts(partials: DataFrame) -> DataFrame:
        nulls = F.col(null_rows) if null_rows else F.lit(None)
        return partials.select(F.col(group).cast("string").alias("group_key"), F.col(item).cast("string").alias("item"),
                               F.col(rows).alias("rows"), nulls.cast("long").alias("null_rows"))
    return counts


def item_partials(schema: T.StructType, group: str, item: str, rows: str, null_rows: str | None = None):
    """The way back from ``item_counts``, to partials with the types of ``schema``."""
    names = {"group_key": group, "item": item, "rows": rows, "null_rows": null_rows}
    return lambda counts: counts.select(*[F.col(c).cast(schema[n].dataType).alias(n) for c, n in names.items() if n])


def late_partial(late_after_hours: float):
    def partial(batch: DataFrame) -> DataFrame:
        """Panel versions of this batch that arrived more than the threshold after drawing."""
        delay = hours_between("received_at", "drawn_at")
        return batch.where(delay > F.lit(late_after_hours)).select(
            "in_id", "drawn_at", "received_at", delay.alias("delay_hours")).dropDuplicates(["in_id", "received_at"])
    return partial


def late_rollup(partials: DataFrame) -> DataFrame:
    """Each late version once, however many batches carried a copy."""
    return partials.groupBy("in_id", "received_at").agg(
        F.min("drawn_at").alias("drawn_at"), F.min("delay_hours").alias("delay_hours")) \
        .select("in_id", "drawn_at", "received_at", "delay_hours")


def feature_stream(indis_stream: DataFrame, dispat: DataFrame, rel12: DataFrame, rel11: DataFrame,
                   bio: DataFrame) -> DataFrame:
    """Arriving panel rows joined to the fixed patient, link and biopsy tables (stream-static join)."""
    return relate.feature_rows(dispat, rel12, indis_stream, rel11, bio)


PATIENT_VALUES = ["sex", "age", "Type", "source"]


def patient_rows(dispat: DataFrame) -> DataFrame:
    """The patient table as rows of the merged patient table: no dump line, so any dump tuple replaces them."""
    place = [F.lit(None).cast("long").alias(c) for c in ("line_no", "tuple_no")]
    return dispat.select("m_id", *place, "sex", "age", "Type", F.lit("table").alias("source"))


def patient_updates(accepted: DataFrame) -> DataFrame:
    """Accepted dump tuples as rows of the merged patient table."""
    place = [F.col(c).cast("long").alias(c) for c in ("line_no", "tuple_no")]
    return accepted.where(F.col("m_id").isNotNull()).select("m_id", *place, "sex", "age", "Type", F.lit("dump").alias("source"))


def latest_patients(rows: DataFrame) -> DataFrame:
    """One row per patient: that of the latest dump line and tuple, else the table's."""
    latest = rows.groupBy("m_id").agg(F.max(F.struct("line_no", "tuple_no", *PATIENT_VALUES)).alias("v"))
    return latest.select("m_id", "v.*")


def latest_status(rows: DataFrame) -> DataFrame:
    """One row per patient: the status that the latest batch found."""
    values = [c for c in rows.columns if c not in ("m_id", "batch")]
    return rows.groupBy("m_id").agg(F.max(F.struct("batch", *values)).alias("v")).select("m_id", "v.*")
