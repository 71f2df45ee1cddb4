"""Event store lookups and profiles of sources, log levels, keys and duplicates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs.summaries import KeySketches
from logweir.operators import lookups
from logweir.plans.snapshot import Snapshot
from logweir.reports import contents, duplicates
from logweir.schemas import EVENT_LOG_SCHEMA


def _load_logs(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder)["event_logs"]


def logs_by_time(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2026, 2, 10, tzinfo=UTC),
    end: datetime = datetime(2026, 2, 13, 11, tzinfo=UTC),
    limit: int = 1000,
) -> DataFrame:
    """Return the latest events in a time range."""
    return lookups.get_latest_logs_in_range(
        _load_logs(spark, folder), start, end, limit
    )


def logs_by_level(spark: SparkSession, folder: str, level: str = "Error") -> DataFrame:
    """Return all events with the given log level."""
    return lookups.logs_by_level(_load_logs(spark, folder), level)


def logs_by_partition_key(
    spark: SparkSession, folder: str, key: str = "tenant-0"
) -> DataFrame:
    """Return all events with the given tenant's partition key."""
    return lookups.logs_by_partition_key(_load_logs(spark, folder), key)


def filter_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events with a load test source tag."""
    snapshot = Snapshot(spark, folder)
    source_tags_df = snapshot["load_runs"].select(F.explode("sources"))
    return lookups.filter_sources(snapshot["event_logs"], source_tags_df).select(
        *EVENT_LOG_SCHEMA.names
    )


def filter_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events from the last hour."""
    snapshot = Snapshot(spark, folder)
    return lookups.filter_recent(snapshot["event_logs"], snapshot.now, landed_only=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's share of stored events and its tenant key count."""
    return contents.source_mix(_load_logs(spark, folder))


def level_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return log level counts by source and hour, with hour-over-hour changes to reveal error bursts."""
    return contents.level_counts_by_source(_load_logs(spark, folder))


def key_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each tenant's events were stored in event-time order."""
    return contents.key_order_check(_load_logs(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot tenant keys that would overload a partition under key-based routing."""
    return contents.approx_hot_keys(_load_logs(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Save daily key sketches and use them to estimate daily and cumulative key cardinality per source."""
    snapshot = Snapshot(spark, folder)
    return (
        KeySketches(spark, f"{snapshot.work}/key_sketches")
        .update(snapshot["event_logs"])
        .cardinality()
    )


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether business IDs are unique across the store."""
    return duplicates.duplicate_audit(_load_logs(spark, folder))


def legacy_duplicate_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates caused by redelivery in the legacy store, each paired with its original row."""
    return duplicates.find_content_duplicates(Snapshot(spark, folder)["legacy_logs"])
