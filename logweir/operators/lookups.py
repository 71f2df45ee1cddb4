"""Filters and lookups over stored events.

These accept any DataFrame with the event store schema. For input read from an `EventStore`, they also filter
on the `event_date` partition column and normalized keys, so that Spark can prune files and row groups.
"""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.text import folded
from logweir.functions.times import timestamp_literal, add_seconds, utc_date
from logweir.operators.hints import broadcast_if_small
from logweir.schemas import PAYLOAD_COLUMNS

LOOKBACK = timedelta(hours=1)


def add_source_key(logs: DataFrame) -> DataFrame:
    """Add `source_key`, the normalized source used for comparisons, if it is missing."""
    return (
        logs
        if "source_key" in logs.columns
        else logs.withColumn("source_key", folded("source"))
    )


def filter_sources(logs: DataFrame, sources: Collection[str] | DataFrame) -> DataFrame:
    """Filter to the services or run tags in a list or single-column DataFrame, ignoring case and trailing spaces."""
    logs = add_source_key(logs)
    if isinstance(sources, DataFrame):
        source_keys = sources.toDF("source").select(
            folded("source").alias("source_key")
        )
        return logs.join(broadcast_if_small(source_keys), "source_key", "left_semi")
    return logs.filter(
        F.col("source_key").isin([folded(F.lit(source)) for source in sources])
    )


def is_recent(now: Column, lookback: timedelta = LOOKBACK) -> Column:
    """Return whether `event_ts` is strictly after `now - lookback`. Future events count as recent."""
    return F.col("event_ts") > _lookback_start(now, lookback)


def filter_recent(
    logs: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    landed_only: bool = False,
) -> DataFrame:
    """Filter to recent events. If `landed_only` is set, also require a non-null insert time."""
    now_ts = timestamp_literal(now)
    recent = logs.filter(is_recent(now_ts, lookback))
    if "event_date" in logs.columns:
        recent = recent.filter(
            F.col("event_date") >= utc_date(_lookback_start(now_ts, lookback))
        )
    return recent.filter(F.col("created_at").isNotNull()) if landed_only else recent


def get_latest_logs_in_range(
    logs: DataFrame, start: datetime, end: datetime, limit: int
) -> DataFrame:
    """Return the latest `limit` events in `[start, end)`, with their 1-based rank in `place`."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    if "event_date" in logs.columns:
        logs = logs.filter(
            F.col("event_date").between(utc_date(start_ts), utc_date(end_ts))
        )
    newest_first = [F.desc("event_ts"), F.asc("event_id"), F.asc("row_id")]
    top = (
        logs.filter((F.col("event_ts") >= start_ts) & (F.col("event_ts") < end_ts))
        .orderBy(*newest_first)
        .limit(limit)
    )
    rank = F.row_number().over(Window.orderBy(*newest_first))
    return top.select(rank.alias("place"), "row_id", "event_id", *PAYLOAD_COLUMNS)


def logs_by_level(logs: DataFrame, level: str) -> DataFrame:
    """Return the message and timestamp of each event at `level`. Levels are free text; synonyms are not matched."""
    return _filter_by_normalized_value(logs, "level", "level_key", level).select(
        "row_id", "level", "message", "event_ts"
    )


def logs_by_partition_key(logs: DataFrame, key: str) -> DataFrame:
    """Return the level and timestamp of each event for one tenant."""
    events = _filter_by_normalized_value(logs, "partition_key", "tenant_key", key)
    return events.select("row_id", "partition_key", "level", "event_ts")


def _filter_by_normalized_value(
    logs: DataFrame, column: str, key_column: str, value: str
) -> DataFrame:
    normalized = folded(F.lit(value))
    if key_column in logs.columns:
        # Files written before this key column was added read it as null and must still be scanned.
        logs = logs.filter(
            (F.col(key_column) == normalized)
            | (F.col(key_column).isNull() & F.col(column).isNotNull())
        )
    return logs.filter(folded(column) == normalized)


def _lookback_start(now: Column, lookback: timedelta) -> Column:
    return add_seconds(now, -int(lookback.total_seconds()))
