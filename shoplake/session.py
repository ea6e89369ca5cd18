"""Spark session and working-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(
    input_bytes: int,
    target_partition_bytes: int = TARGET_PARTITION_BYTES,
    shuffled_fraction: float = 0.25,
    max_partitions: int = 50_000,
) -> dict[str, str]:
    """Shuffle and scan settings for jobs reading about ``input_bytes`` of Parquet.

    Shuffles carry pruned columns and partial aggregates, so they are sized for
    ``shuffled_fraction`` of the input at ~``target_partition_bytes`` per partition,
    capped at ``max_partitions`` to keep the map-by-reduce block count manageable
    (adaptive execution coalesces small partitions and splits skewed ones). Scans
    split files at the target size; a partition counts as skewed at four times it.
    """
    wanted = -(-int(input_bytes * shuffled_fraction) // target_partition_bytes)
    partitions = min(max_partitions, max(200, wanted))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(
    master: str | None = None, app_name: str = "shoplake", input_bytes: int | None = None, **conf: str
) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution stays on so joins switch to broadcast only when the runtime
    size of a side is below ``spark.sql.autoBroadcastJoinThreshold`` and skewed join
    partitions (hot products, the guest user) are split. ``input_bytes`` sizes the
    shuffles (see ``sizing_conf``); explicit ``conf`` entries win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if input_bytes:
        defaults.update(sizing_conf(input_bytes))
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every intermediate table, staged load and streaming checkpoint lives below it, so
    that any executor can read it back after a failure. Raises when it is unset:
    the caller (a deployment or a test) must name one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate data")
    base = base.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shoplake/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    A reliable checkpoint runs the plan once to count and again to write; persisting
    first lets the write read the cached rows instead of recomputing them.
    """
    shared_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
