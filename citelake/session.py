"""Session settings and the shared work folder.

``build_session`` gives a session tuned for this workload: adaptive query
execution with skew-join splitting, wall-clock ticket times in UTC, Arrow for
the few pandas steps, a RocksDB state store (streaming state off the JVM
heap) and no web UI. On a cluster, set ``spark.sql.shuffle.partitions`` for
the largest shuffle and let adaptive execution coalesce the small ones. Jobs that write tables or checkpoint
lineage put them under ``work_root``, which is the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "citelake", **conf: str) -> SparkSession:
    """Create or get a session with the workload's recommended settings.

    ``master=None`` leaves the master to the environment (for example spark-submit).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for this library's tables.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; it is read
    from the session and never replaced. Only a local-mode session without
    that setting gets a fresh private folder, so single-machine use works.
    """
    root = checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running citelake jobs")
        root = tempfile.mkdtemp(prefix="citelake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        # DataFrame.checkpoint() writes under the context's folder; point it at the same shared place.
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root.rstrip("/"), "citelake", *parts) if parts else os.path.join(root.rstrip("/"), "citelake")


def session_time_zone(spark: SparkSession) -> str:
    """The session time zone that wall-clock ticket times are parsed in."""
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    The widest shuffle gets about one partition per ``partition_bytes`` of
    input (at least two per core), so a shuffle partition fits an executor
    core's memory even before compression; adaptive execution then coalesces
    the narrower shuffles and splits skewed ones. Scans read splits of the
    same size.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }
