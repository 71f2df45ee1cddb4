"""Latency, throughput and backlog queries over the entire event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs.reports import write_latency_report
from logweir.jobs.rollup import LatencyRollup
from logweir.operators.lookups import add_source_key
from logweir.plans.snapshot import Snapshot
from logweir.reports import latency, throughput

_SOURCE_KEY_COLUMNS = ("source_key",)


def _load_logs(spark: SparkSession, folder: str) -> DataFrame:
    return add_source_key(Snapshot(spark, folder)["event_logs"])


def e2e_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latency report and return each source's summary with exact percentiles."""
    snapshot = Snapshot(spark, folder)
    return write_latency_report(snapshot["event_logs"], snapshot.work)


def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's end-to-end latency, per-hop latency and effective throughput."""
    return latency.latency_summary(_load_logs(spark, folder), _SOURCE_KEY_COLUMNS)


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact, interpolated latency percentiles per source."""
    return latency.latency_percentiles(_load_logs(spark, folder), _SOURCE_KEY_COLUMNS)


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate latency percentiles per source in a single pass."""
    return latency.approx_latency_percentiles(
        _load_logs(spark, folder), _SOURCE_KEY_COLUMNS
    )


def incremental_latency_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly latency rollup incrementally by insert date, replay the last date and return the rollup."""
    snapshot = Snapshot(spark, folder)
    logs_df = snapshot["event_logs"]
    rollup = LatencyRollup(spark, f"{snapshot.work}/rollup")
    if loaded_dates := rollup.catch_up(logs_df):
        rollup.load(logs_df, loaded_dates[-1])
    return (
        rollup.read()
        .withColumn("sum_ms", F.col("sum_ms").cast("long"))
        .drop("event_date")
    )


def latency_breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a source's mean latency stayed above the alert threshold."""
    return latency.latency_breach_episodes(_load_logs(spark, folder))


def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source's event lateness at the broker and detect forward clock skew."""
    return latency.late_event_profile(_load_logs(spark, folder))


def consumer_lag_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insert rate and consumer lag by minute."""
    return latency.consumer_lag_per_minute(_load_logs(spark, folder))


def baseline_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the store."""
    return throughput.baseline_count(_load_logs(spark, folder))


def throughput_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted rows by source and second."""
    return throughput.throughput_per_second(
        _load_logs(spark, folder), _SOURCE_KEY_COLUMNS
    ).orderBy(*_SOURCE_KEY_COLUMNS, "second_start")


def enqueue_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the broker enqueue rate of stored events by minute."""
    return throughput.enqueue_rate_per_minute(_load_logs(spark, folder))


def ingest_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's total and last-hour event counts, time span and ingest rate."""
    snapshot = Snapshot(spark, folder)
    return throughput.ingest_by_source(snapshot["event_logs"], snapshot.now)


def queue_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue depth of the API buffer and the broker over time."""
    return throughput.queue_depth(_load_logs(spark, folder))


def throughput_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify today's per-minute throughput as surge, stall or normal against the previous four days."""
    snapshot = Snapshot(spark, folder)
    return throughput.throughput_anomalies(snapshot["event_logs"], snapshot.now)
