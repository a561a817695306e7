"""Streaming jobs over a folder of source tables.

Each job streams one source table (``indis``, ``rel12`` or ``sqldump``) with its explicit
schema, checkpoints its progress below the run's output folder and returns the running result
once the available input is consumed.  The ``run_*`` functions take the source path, sink and
checkpoint explicitly, so a stopped job resumes when called again with the same checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import panels
from tabflow.plans.common import output_path, sources
from tabflow.plans.panels import UPSERT_LAB_PANELS_SQL, merge_panels
from tabflow.sources import keyed, sqldump
from tabflow.sources.tables import LAB_COLUMNS, SCHEMAS, table_path
from tabflow.streaming import compaction
from tabflow.streaming import incremental as inc
from tabflow.streaming.runner import read_stream, run_batches, run_partials, run_to_files


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = output_path(spark, "streams", f"{name}-{uuid.uuid4().hex[:8]}")
    return f"{base}/sink", f"{base}/checkpoint"


def run_counting(spark: SparkSession, source: str, table: str, partials: dict[str, Callable], sink: str,
                 checkpoint: str, files_per_batch: int | None = None, after_batch: Callable[[int], None] | None = None) -> None:
    """Stream ``source`` (a ``table`` with its schema) and write batch-keyed partials to ``sink``."""
    run_partials(read_stream(spark, source, SCHEMAS[table], files_per_batch), partials, sink, checkpoint, after_batch)


#: Per-job stream definition: source table, named partials and the rollup of the main partial.
COUNTING_JOBS: dict[str, tuple[str, dict[str, Callable], Callable[[DataFrame], DataFrame]]] = {
    "daily_panel_counts": ("indis", {"counts": inc.daily_panel_partial}, inc.daily_panel_rollup),
    "lab_null_rates": ("indis", {"counts": inc.null_rate_partial}, inc.null_rate_rollup),
    "patient_link_counts": ("rel12", {"counts": inc.link_count_partial}, inc.link_count_rollup),
    "late_panels": ("indis", {"counts": inc.late_partial(72.0)}, inc.late_rollup),
}


#: Streams whose partials are counts that can be compacted, and the columns that hold them.
COUNT_COLUMNS: dict[str, tuple[str, ...]] = {
    "daily_panel_counts": ("day", "in_id", "n"),
    "lab_null_rates": ("day", "column_name", "rows", "null_rows"),
    "patient_link_counts": ("m_id", "in_id", "n"),
}
COMPACTED_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    name: inc.item_counts(*columns) for name, columns in COUNT_COLUMNS.items()}
#: Batches between two compactions.
COMPACT_EVERY = 50


def run_job(spark: SparkSession, name: str, source: str, sink: str, checkpoint: str,
            files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Run one counting job's stream over ``source`` until the available input is consumed.

    Its partials are compacted after every ``compact_every`` batches, if they can be.
    """
    table, partials, _ = COUNTING_JOBS[name]

    def tidy(batch_id: int) -> None:
        if name in COMPACTED_JOBS and (batch_id + 1) % compact_every == 0:
            compaction.compact(spark, sink, COMPACTED_JOBS[name])

    run_counting(spark, source, table, partials, sink, checkpoint, files_per_batch, tidy)


def job_result(spark: SparkSession, name: str, sink: str) -> DataFrame:
    """The running result of a counting job from the partials written so far, compacted or not."""
    table, partials, rollup = COUNTING_JOBS[name]
    if name in COMPACTED_JOBS:
        schema = partials["counts"](spark.createDataFrame([], SCHEMAS[table])).schema
        return rollup(compaction.partials(spark, sink, inc.item_partials(schema, *COUNT_COLUMNS[name])))
    return rollup(spark.read.parquet(f"{sink}/counts"))


def _counting_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    sink, checkpoint = _paths(spark, name)
    run_job(spark, name, table_path(root, COUNTING_JOBS[name][0]), sink, checkpoint)
    return job_result(spark, name, sink)


def compact_stream_partials(spark: SparkSession, root: str) -> DataFrame:
    """One table with the counts of the three counting streams, their per-batch partials merged."""
    parts = []
    for name, counts in COMPACTED_JOBS.items():
        sink, checkpoint = _paths(spark, name)
        run_job(spark, name, table_path(root, COUNTING_JOBS[name][0]), sink, checkpoint)
        compaction.compact(spark, sink, counts)
        parts.append(compaction.compacted(spark, sink).select(F.lit(f"stream_{name}").alias("stream"), "*"))
    return reduce(DataFrame.unionByName, parts)


def stream_daily_panel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of panel rows and distinct panels per UTC day drawn, from the panel stream."""
    return _counting_job(spark, root, "daily_panel_counts")


def stream_lab_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Running count of rows and missing values per arrival day and lab column."""
    return _counting_job(spark, root, "lab_null_rates")


def stream_patient_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of lab links and distinct panels per patient, from the link stream."""
    return _counting_job(spark, root, "patient_link_counts")


def stream_late_panels(spark: SparkSession, root: str) -> DataFrame:
    """Panel versions that arrived more than 72 hours after drawing, as an alert table."""
    return _counting_job(spark, root, "late_panels")


def run_lab_panels(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Merge arriving panel rows into ``<sink>/panels`` and store their invalid values in ``<sink>/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        panels.invalid_values(batch).write.mode("overwrite").parquet(f"{sink}/quarantine/batch_id={batch_id}")
        merge_panels(f"{sink}/panels", batch, batch_id)

    run_batches(read_stream(spark, source, SCHEMAS["indis"], files_per_batch), write, checkpoint)


def lab_panels_result(spark: SparkSession, sink: str) -> DataFrame:
    """The current panels as merged so far."""
    schema = panels.latest_panels(panels.panel_updates(spark.createDataFrame([], SCHEMAS["indis"]))).schema
    return panels.with_version_counts(keyed.current(spark, f"{sink}/panels", schema))


def stream_lab_panels(spark: SparkSession, root: str) -> DataFrame:
    """Current panel table (latest version per panel), into which each batch of the panel stream is merged."""
    sink, checkpoint = _paths(spark, "lab_panels")
    run_lab_panels(spark, table_path(root, "indis"), sink, checkpoint)
    return lab_panels_result(spark, sink)


def run_feature_rows(spark: SparkSession, root: str, source: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None) -> None:
    """Append feature rows for arriving panels to a Parquet feature table."""
    dispat, rel12, rel11, bio = sources(spark, root, "dispat", "rel12", "rel11", "bio")
    stream = inc.feature_stream(read_stream(spark, source, SCHEMAS["indis"], files_per_batch), dispat, rel12,
                                rel11, bio)
    run_to_files(stream, sink, checkpoint)


def stream_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows produced as panel rows stream in (stream-static joins)."""
    sink, checkpoint = _paths(spark, "feature_rows")
    run_feature_rows(spark, root, table_path(root, "indis"), sink, checkpoint)
    return spark.read.parquet(sink)


def run_dump_patients(spark: SparkSession, dispat: DataFrame, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Merge the patient tuples of arriving dump lines into ``<sink>/patients``, which starts as ``dispat``.

    Lines that are cut off and malformed tuples are stored in ``<sink>/quarantine``.
    """
    table = f"{sink}/patients"
    if not keyed.versions(spark, table):
        keyed.merge(table, inc.patient_rows(dispat), "m_id", inc.latest_patients, version=0)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = sqldump.parse_patients(batch)
        rejected.write.mode("overwrite").parquet(f"{sink}/quarantine/batch_id={batch_id}")
        keyed.merge(table, inc.patient_updates(accepted), "m_id", inc.latest_patients, version=batch_id + 1)

    run_batches(read_stream(spark, source, SCHEMAS["sqldump"], files_per_batch), write, checkpoint)


def dump_patients_result(spark: SparkSession, sink: str) -> DataFrame:
    """The patient table as merged so far."""
    schema = inc.latest_patients(inc.patient_rows(spark.createDataFrame([], SCHEMAS["dispat"]))).schema
    return keyed.current(spark, f"{sink}/patients", schema).select("m_id", *inc.PATIENT_VALUES)


def stream_dump_patients(spark: SparkSession, root: str) -> DataFrame:
    """The patient table, into which the dump's tuples are merged as its lines stream in."""
    sink, checkpoint = _paths(spark, "dump_patients")
    (dispat,) = sources(spark, root, "dispat")
    run_dump_patients(spark, dispat, table_path(root, "sqldump"), sink, checkpoint)
    return dump_patients_result(spark, sink)


def run_patient_status(spark: SparkSession, panel_source: str, link_source: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Keep ``<sink>/status`` current while panels and patient links arrive, in any order.

    Both are merged into tables of their own.  Then the patients whom the batch touches, by a link or by
    a version of a linked panel, are computed again from these, so a correction that takes a code away
    brings back the older one.
    """
    inputs = {"panel": (panel_source, "indis"), "link": (link_source, "rel12")}
    streams = [read_stream(spark, path, SCHEMAS[table], files_per_batch).select(F.struct("*").alias(name))
               for name, (path, table) in inputs.items()]

    def write(batch: DataFrame, batch_id: int) -> None:
        new_panels, new_links = (batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in inputs)
        current = merge_panels(f"{sink}/panels", new_panels, batch_id)
        links = keyed.merge(f"{sink}/links", new_links.select("in_id", "m_id"), "in_id", DataFrame.distinct, batch_id)
        touched = links.join(new_panels, "in_id", "left_semi").select("m_id").union(new_links.select("m_id"))
        status = panels.patient_status(links.join(touched, "m_id", "left_semi"), current)
        keyed.merge(f"{sink}/status", status.withColumn("batch", F.lit(batch_id).cast("long")), "m_id", inc.latest_status, batch_id)

    run_batches(streams[0].unionByName(streams[1], allowMissingColumns=True), write, checkpoint)


def patient_status_result(spark: SparkSession, sink: str) -> DataFrame:
    """The patients' status as of the last batch."""
    empty = panels.patient_status(*(spark.createDataFrame([], s) for s in (
        SCHEMAS["rel12"], panels.current_panels(panels.panel_versions(spark.createDataFrame([], SCHEMAS["indis"]))).schema)))
    schema = inc.latest_status(empty.withColumn("batch", F.lit(0).cast("long"))).schema
    return keyed.current(spark, f"{sink}/status", schema).drop("batch")


def stream_patient_status(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest known lab codes, kept current while panels, corrections and links stream in."""
    sink, checkpoint = _paths(spark, "patient_status")
    run_patient_status(spark, table_path(root, "indis"), table_path(root, "rel12"), sink, checkpoint)
    return patient_status_result(spark, sink)


# Reference SQL (DuckDB dialect): the final result of each stream equals a batch query.

STREAM_DAILY_PANEL_COUNTS_SQL = """
SELECT CAST(timezone('UTC', drawn_at) AS DATE) AS day, count(*) AS raw_rows, count(DISTINCT in_id) AS panels
FROM indis GROUP BY 1
"""

STREAM_LAB_NULL_RATES_SQL = " UNION ALL ".join(
    f"SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM indis GROUP BY 1"
    for c in ["got", "gpt", "alb", "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp"])

STREAM_PATIENT_LINK_COUNTS_SQL = """
SELECT m_id, count(*) AS link_rows, count(DISTINCT in_id) AS panels FROM rel12 GROUP BY m_id
"""

COMPACT_STREAM_PARTIALS_SQL = " UNION ALL ".join([
    """SELECT 'stream_daily_panel_counts' AS stream, CAST(CAST(timezone('UTC', drawn_at) AS DATE) AS VARCHAR) AS group_key,
      CAST(in_id AS VARCHAR) AS item, count(*) AS rows, CAST(NULL AS BIGINT) AS null_rows FROM indis GROUP BY ALL""",
    f"SELECT 'stream_lab_null_rates', CAST(day AS VARCHAR), column_name, rows, null_rows FROM ({STREAM_LAB_NULL_RATES_SQL})",
    """SELECT 'stream_patient_link_counts', CAST(m_id AS VARCHAR), CAST(in_id AS VARCHAR), count(*), NULL
      FROM rel12 GROUP BY ALL"""])

STREAM_LATE_PANELS_SQL = """
SELECT DISTINCT in_id, drawn_at, received_at,
       (epoch_us(received_at) - epoch_us(drawn_at)) / 3600000000.0 AS delay_hours
FROM indis WHERE (epoch_us(received_at) - epoch_us(drawn_at)) / 3600000000.0 > 72
"""

STREAM_PATIENT_STATUS_SQL = f"""
WITH c AS ({UPSERT_LAB_PANELS_SQL}),
l AS (SELECT DISTINCT in_id, m_id FROM rel12)
SELECT m_id, count(*) AS panels, max(drawn_at) AS last_drawn_at,
       {", ".join(f"last({c} ORDER BY drawn_at, l.in_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in LAB_COLUMNS)}
FROM l JOIN c ON c.in_id = l.in_id GROUP BY m_id
"""
