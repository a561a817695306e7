"""Session helpers: building a local session and finding the shared scratch folder.

Jobs that must write (exports, published tables, stream checkpoints, lineage cuts) write below
the folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent and
the session runs in local mode does the library pick a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every tabflow session wants: UTC clock, adaptive execution with skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tabflow", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with tabflow's defaults; meant for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder: ``spark.checkpoint.dir`` or, in local mode only, a new temp folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabflow-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, below the shared scratch folder (not created yet)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Folders written by ``materialize`` in this process; only these may be removed again.
_STORED: set[str] = set()


def materialize(df, purpose: str = "materialized"):
    """Write a DataFrame as Parquet below the shared scratch folder and read it back.

    Cuts the lineage so that several consumers (or a retried task after an executor loss) read
    the stored rows instead of recomputing the joins and shuffles that produced them.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    _STORED.add(path.rsplit("/", 1)[-1])
    return spark.read.schema(df.schema).parquet(path)


def discard(stored) -> None:
    """Remove the files behind a DataFrame from ``materialize`` once nothing will read it again."""
    spark = stored.sparkSession
    for folder in {f.rsplit("/", 1)[0] for f in stored.inputFiles()}:
        if folder.rsplit("/", 1)[-1] in _STORED:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
