"""Reports on event latency from the producer through the broker to the store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import (
    percent,
    ratio_to_tenths,
    truncated_mean,
    overflow_safe_sum,
)
from logweir.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    bucket_number,
    bucket_start,
    millis_between,
    add_seconds,
    seconds_between,
)
from logweir.operators.joins import join_summaries
from logweir.operators.lookups import add_source_key
from logweir.operators.ordered import GroupOrder, count_before
from logweir.operators.percentiles import LATENCY_PERCENTILES, interpolated_percentiles

# Alert threshold for end-to-end latency.
LATENCY_LIMIT_MS = 2_000

# Exclusive upper bound of each delay band, in seconds.
DELAY_BANDS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY}


def latency_ms() -> Column:
    """Return the end-to-end latency from producer to store. It can be negative if the producer's clock runs ahead."""
    return millis_between("event_ts", "created_at")


def publish_ms() -> Column:
    """Return the publish latency from producer to broker."""
    return millis_between("event_ts", "enqueued_at")


def lag_ms() -> Column:
    """Return the consumer lag from broker to store."""
    return millis_between("enqueued_at", "created_at")


def latency_summary(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise end-to-end and per-hop latency, and throughput from the first event to the last insert."""
    return (
        logs.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            truncated_mean(latency_ms()).alias("avg_ms"),
            F.min(latency_ms()).alias("min_ms"),
            F.max(latency_ms()).alias("max_ms"),
            truncated_mean(publish_ms()).alias("avg_publish_ms"),
            truncated_mean(lag_ms()).alias("avg_consume_ms"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("created_at").alias("last_created_at"),
        )
        .withColumn(
            "wall_seconds", seconds_between("first_event_ts", "last_created_at")
        )
        .withColumn("events_per_sec", ratio_to_tenths("n_rows", "wall_seconds"))
    )


def latency_percentiles(
    logs: DataFrame,
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = LATENCY_PERCENTILES,
) -> DataFrame:
    """Compute exact, interpolated latency percentiles. Empty input returns no rows."""
    return interpolated_percentiles(logs, by, latency_ms(), percentiles)


def latency_profile(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the sample size, mean latency and latency percentiles of stored events."""
    stored_logs = logs.filter(F.col("created_at").isNotNull())
    means = latency_summary(stored_logs, by).select(
        *by, F.col("n_rows").alias("sample_size"), "avg_ms"
    )
    return join_summaries(by, means, latency_percentiles(stored_logs, by))


def run_check(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the event count, mean latency and wall-clock duration as a quick post-run check."""
    return latency_summary(logs, by).select(*by, "n_rows", "avg_ms", "wall_seconds")


def approx_latency_percentiles(
    logs: DataFrame, by: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency percentiles in a single pass with bounded memory. Rank error is at most n / `accuracy`."""
    estimates = F.percentile_approx(
        latency_ms(), list(LATENCY_PERCENTILES.values()), accuracy
    )
    columns = (
        estimates[index].alias(name) for index, name in enumerate(LATENCY_PERCENTILES)
    )
    return logs.groupBy(*by).agg(F.count("*").alias("n_rows"), *columns)


def consumer_lag_per_minute(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the insert rate and consumer lag for each minute of insert time."""
    return logs.groupBy(
        *by, bucket_start("created_at", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") / MINUTE).alias("rows_per_sec"),
        F.count("enqueued_at").alias("lag_rows"),
        truncated_mean(lag_ms()).alias("avg_lag_ms"),
        F.max(lag_ms()).alias("max_lag_ms"),
    )


def late_event_profile(logs: DataFrame) -> DataFrame:
    """Group each source's events into publish delay bands. The "ahead" band indicates producer clock skew."""
    delay = F.col("delay_ms")
    band = F.when(delay.isNull(), "unknown").when(delay < 0, "ahead")
    for name, seconds in DELAY_BANDS.items():
        band = band.when(delay < seconds * 1000, name)
    source_row_count = F.sum(F.count("*")).over(Window.partitionBy("source_key"))
    return (
        add_source_key(logs)
        .withColumn("delay_ms", publish_ms())
        .groupBy("source_key", band.otherwise("older").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            percent(F.count("*"), source_row_count).alias("share_pct"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def latency_breach_episodes(
    logs: DataFrame, limit_ms: int = LATENCY_LIMIT_MS
) -> DataFrame:
    """Find episodes of consecutive minutes in which a source's mean latency exceeded `limit_ms`."""
    breaches = (
        add_source_key(logs)
        .groupBy("source_key", bucket_start("created_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("n_rows"),
            overflow_safe_sum(latency_ms()).alias("sum_ms"),
            F.max(latency_ms()).alias("max_ms"),
        )
        .filter(F.col("sum_ms") > F.col("n_rows") * limit_ms)
    )
    # Gaps and islands: the minute number minus the count of earlier breaches is constant within an episode.
    episode_id = bucket_number("minute_start", MINUTE) - F.col("earlier")
    return (
        GroupOrder.by_day(["source_key"], "minute_start")
        .scan(breaches, earlier=count_before())
        .groupBy("source_key", episode_id.alias("episode"))
        .agg(
            F.min("minute_start").alias("episode_start"),
            add_seconds(F.max("minute_start"), MINUTE).alias("episode_end"),
            F.count("*").alias("n_minutes"),
            F.sum("n_rows").alias("n_rows"),
            F.max("max_ms").alias("max_ms"),
        )
        .drop("episode")
    )
