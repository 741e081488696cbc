"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at run
# time (broadcasting small dimensions once their real size is known) and
# splits skewed shuffle partitions; the session zone pins day boundaries to UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (dedup keys, per-order trackers) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cartpulse", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (cluster settings come from spark-submit)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep state and outputs.

    The cluster names it in ``spark.checkpoint.dir``. Only a session on one machine may do without, and
    uses its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Default output folder of a job inside the shared root, one per source folder."""
    base = f"{shared_root(spark)}/cartpulse/{job}"
    if data_dir is None:
        return base
    return f"{base}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
