"""Spark session settings, and helpers for running multiple actions in one job."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Use the last value of a duplicate JSON key instead of failing to parse the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch runs many small plans; the default cache of 100 classes would recompile them each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream gets its own class loader and recompiles all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The plan description is rebuilt for listeners after each stage, and the verbose form is huge for decode plans.
    "spark.sql.ui.explainMode": "simple",
    # A cached batch is only read a few times before being unpersisted, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

LOCAL_MODE_SETTINGS = {
    # Lets several cores write a small batch in parallel. With thousands of cores it would create too many small files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # On a local disk, the default manager spawns several processes for each checkpoint file that it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for these jobs. If `master` is omitted, it comes from `spark-submit`."""
    mode_settings = (
        LOCAL_MODE_SETTINGS if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("logweir").config(
        map={**DEFAULT_SETTINGS, **mode_settings, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results. Operators call this, so they work with any session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is preserved, so partitions can be recomputed if an executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results, propagating any exception."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
