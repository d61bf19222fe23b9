"""Session helpers: settings that the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  Timestamps in the extracts are zone-less, so the
# session time zone is pinned to keep calendar arithmetic independent of the
# host; AQE re-plans joins and coalesces or splits skewed shuffle partitions;
# streaming state lives in RocksDB (on local disk, spilling, with snapshots in
# the checkpoint) rather than in executor memory.
JOB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Shuffle and scan sizing for a run over ``input_bytes`` of Parquet on
    ``cores`` executor cores.

    Scans split files into ``ADVISORY_PARTITION_BYTES`` pieces; shuffles
    start with enough partitions for that piece size (at least two waves of
    the cores) and AQE coalesces small ones and splits skewed ones at run
    time, so no reduce task holds more than a few hundred MB.
    """
    pieces = max(1, -(-input_bytes // ADVISORY_PARTITION_BYTES))
    initial = max(2 * cores, pieces)
    return {
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(ADVISORY_PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "marketlens",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable job settings to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared, fault
    tolerant location the cluster names for lineage cuts and streaming state.
    A new sub-folder is taken for every call so runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the cluster must name a shared folder")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published tables: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlens"


def materialize(df, purpose: str = "stage"):
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder
    and read it back.

    This cuts the lineage like ``checkpoint()``, survives lost executors, and
    gives the planner the real size of the data (a checkpoint keeps the size
    estimate of the plan it replaced, which grows without bound in iterative
    jobs)."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
