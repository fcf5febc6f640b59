"""Spark session setup and helpers for checkpointing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Choose broadcast joins from runtime statistics, never from file size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Readings are highly compressible, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default INT96, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streams checkpoint DataFrames on every trigger and would otherwise fill shared storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A pipeline run generates more classes than the default limit of 100; later runs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("hyetal").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        local_defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            # In local mode, listing directories on the driver is faster than launching a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 1000,
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, str(value)))
    return spark


@contextmanager
def integer_timestamps(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the given session to write Parquet timestamps as INT64 microseconds.

    Spark's default, INT96, requires per-value conversion and does not support predicate pushdown.
    """
    key = "spark.sql.parquet.outputTimestampType"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, SETTINGS[key])
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hyetal-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that Spark collects during the next action on ``rows``."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, metrics)
    return checkpoint(rows), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    rows, metrics = checkpoint_with_metrics(rows, count=count("*"))
    return rows, metrics["count"]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
