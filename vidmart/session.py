"""Session settings and the shared work folder.

All times in this project are UTC wall clock stored as ``timestamp_ntz``. Jobs
pin the session time zone to UTC so that text such as ``2026-03-02T14:20:38Z``
parses to the same wall-clock value on every cluster.

Intermediate tables (snapshots, appended parts, checkpoints) are written under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster; only a local-mode session without the setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "vidmart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all stored times are UTC wall clock)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets its own temporary
    folder (registered as the context's checkpoint folder, so later calls find
    it); any other session fails, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)  # set after the context started: register it for checkpoint()
        return root.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vidmart-work-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder, with its lineage cut."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the work root for one run of a job."""
    return f"{work_root(spark)}/vidmart/{name}-{uuid.uuid4().hex[:12]}"
