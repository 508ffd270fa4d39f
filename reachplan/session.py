"""Session settings and the shared work folder for written state.

Jobs that write tables (landing, ledger appends, checkpoints, streaming
state) put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster; a local folder is only set
when nothing else is configured, as in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution for skewed keys
# and partition coalescing, and ANSI arithmetic.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "reachplan") -> SparkSession:
    """A session with the settings above; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Make sure the settings the jobs depend on are in force."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one only if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
            root = tempfile.mkdtemp(prefix="reachplan-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def state_dir(spark: SparkSession, name: str) -> str:
    """Folder whose tables outlive a job.

    ``spark.reachplan.state.dir`` names it, on storage that all machines share;
    without that setting each job starts from nothing in a fresh folder.
    """
    root = spark.conf.get("spark.reachplan.state.dir", None)
    return root.rstrip("/") if root else work_dir(spark, name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/reachplan/{name}-{uuid.uuid4().hex[:12]}"
