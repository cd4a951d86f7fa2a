"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that write results or cut lineage need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``
(or ``corpusforge.work.dir``); this module only invents one for local
masters, where the driver's disk is the cluster's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "corpusforge.work.dir"


def build_session(master: str | None = "local[*]", app_name: str = "corpusforge",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with adaptive execution, skew-join handling and UTC time.

    ``master`` None leaves the master to the launcher (spark-submit on a
    cluster); ``shuffle_partitions`` None keeps the configured count, which
    adaptive execution then coalesces to the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Let adaptive execution also size the partitions of cached results.
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Checkpoint files of numbering and closure steps go once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder the cluster names; only a local master with none set
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corpusforge-ckpt-"))
    return sc.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, for results read several times.

    Unlike a cached table it needs no release: its files go when nothing
    refers to it any more.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their outputs."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/corpusforge-out"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the work folder, and read back from there.

    Cuts the lineage like ``settled``, but computes ``df`` a single time.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
