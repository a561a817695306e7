"""Running Structured Streaming jobs that survive restarts.

Sources are file streams with explicit schemas.  Three sink patterns are used:

* **file sink** (append): Spark's own commit log makes each micro-batch's files appear once,
  so a restarted query neither loses nor repeats rows;
* **batch-keyed partials** (``foreachBatch``): each micro-batch writes a small aggregate of its
  own rows to ``<sink>/batch_id=<n>`` with overwrite.  A batch replayed after a failure has the
  same id and the same rows, so it replaces its earlier output instead of adding to it; the
  running result is the rollup of all batch partials;
* **merged table** (``foreachBatch``): each micro-batch is merged by key under its number (see
  ``sources.keyed``), so a replayed batch is merged once.

``trigger(availableNow=True)`` processes everything available in as many micro-batches as the
source's rate limit asks for, then stops; running it again with the same checkpoint resumes
where the previous run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Files that a stream takes at a time, so that a first run does not read the whole backlog at once.
FILES_PER_BATCH = 100


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet data at ``path`` (a folder of parts, or one file inside a folder)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append the stream to a file sink until the available input is consumed."""
    query = stream.writeStream.format(fmt).outputMode("append").option("path", sink) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass each micro-batch and its number to ``write`` until the available input is consumed.

    A batch is cached meanwhile, so that its source is read once.
    """
    def write_cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(write_cached).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def run_partials(stream: DataFrame, partials: dict[str, Callable[[DataFrame], DataFrame]], sink: str,
                 checkpoint: str, after_batch: Callable[[int], None] | None = None) -> None:
    """Write each ``partials[name](batch)`` to ``<sink>/<name>/batch_id=<n>`` (overwrite).

    A batch with several partials is cached while they are written, so that its source is read once.
    ``after_batch`` is called with the number of each batch once it is written.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if len(partials) > 1:
            batch.persist()
        try:
            for name, partial in partials.items():
                partial(batch).write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        if after_batch:
            after_batch(batch_id)

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
