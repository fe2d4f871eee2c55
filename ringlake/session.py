"""Session construction and the shared folders jobs write to.

Jobs never invent a machine-local folder on a cluster: lineage cuts and
written tables go under ``spark.checkpoint.dir`` (the shared folder the
cluster names), or under ``ringlake.warehouse`` when that is set.  Only a
local-mode session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (local days are taken from
# the original strings, never from the session zone), adaptive execution for
# runtime re-planning of joins and skewed partitions, and a broadcast
# threshold that Catalyst checks against measured sizes before it broadcasts.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ringlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  A local-mode
    session without it (tests, a laptop) gets a fresh temporary folder; a
    cluster session without it is an error rather than a silent local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ringlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write (landing, clean, features).

    ``ringlake.warehouse`` wins when set; otherwise a fresh folder per session
    under the shared checkpoint folder, so concurrent sessions never share one.
    """
    root = spark.conf.get("ringlake.warehouse", None)
    if root:
        return root
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if _is_local(spark):
        os.makedirs(base, exist_ok=True)
        root = tempfile.mkdtemp(prefix="warehouse-", dir=base)
    else:
        root = f"{base.rstrip('/')}/ringlake-warehouse-{spark.sparkContext.applicationId}"
    spark.conf.set("ringlake.warehouse", root)
    return root
