"""Session settings and shared storage locations.

Jobs cut lineage with reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``; scratch outputs of a run go to a fresh,
uniquely named folder beside it, so a lost executor never loses them and two
runs never share one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, ANSI SQL semantics.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "curvematch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session without one gets a private folder, since there
    the driver's disk is the cluster's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        configured = tempfile.mkdtemp(prefix="curvematch-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run's outputs, beside the checkpoints."""
    root = checkpoint_root(spark)
    base = root.rsplit("/", 1)[0] if "/" in root.rstrip("/") else root
    return os.path.join(base, "curvematch-runs", f"{purpose}-{uuid.uuid4().hex}")
