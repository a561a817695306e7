"""Shared plumbing of the end-to-end jobs: source reads and the run's output folder.

Every job takes ``(spark, root)``, where ``root`` is a folder of source tables.  Outputs that a
job must write (published tables, CSV exports, quarantine tables, stream checkpoints) go below
one output folder per Spark application, inside the shared scratch folder.  A table is written to
a new folder each time and its name then points there, so results returned earlier stay readable
and a failed write leaves the previous table in place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabflow.session import checkpoint_root
from tabflow.sources.tables import read_table, table_path

_RUN_DIRS: dict[str, str] = {}


def run_dir(spark: SparkSession) -> str:
    """This application's output folder (chosen once per application, not created eagerly)."""
    app = spark.sparkContext.applicationId
    if app not in _RUN_DIRS:
        _RUN_DIRS[app] = f"{checkpoint_root(spark)}/tabflow-out-{uuid.uuid4().hex[:10]}"
    return _RUN_DIRS[app]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below this application's output folder."""
    return "/".join([run_dir(spark), *parts])


def sources(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named source tables from ``root``, in the order given."""
    return [read_table(spark, root, n) for n in names]


#: Folder of each published table's latest copy, by application and name.
_LATEST: dict[tuple[str, str], str] = {}


def write_table(df: DataFrame, spark: SparkSession, name: str, view: bool = True) -> DataFrame:
    """Store a result as a Parquet table in the output folder and point its name there.

    Returns the stored table, read back: later steps start from the written files instead of
    recomputing the lineage, which also survives the loss of executors holding cached data.
    """
    path = output_path(spark, "tables", name, uuid.uuid4().hex[:10])
    df.write.parquet(path)
    _LATEST[spark.sparkContext.applicationId, name] = path
    stored = spark.read.parquet(path)
    if view:
        stored.createOrReplaceTempView(name)
    return stored


def table_folder(spark: SparkSession, name: str) -> str:
    """Folder of the latest copy of a table that this application wrote."""
    return _LATEST[spark.sparkContext.applicationId, name]


def source_state(spark: SparkSession, root: str, *names: str) -> str:
    """A digest of the source tables' files (path, size, time of change), to tell when they change."""
    files = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it (a session-scoped temporary view)."""
    df.createOrReplaceTempView(name)
    return df
