"""Backlog and lag forecasts for each consumer group, assuming current rates continue."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero, ratio
from logweir.functions.times import (
    MINUTE,
    bucket_number,
    timestamp_literal,
    add_seconds,
    seconds_between,
)
from logweir.operators.hints import broadcast_if_small
from logweir.reports.consumers import batch_size
from logweir.reports.throughput import throughput_buckets
from logweir.reports.utilisation import get_valid_readings
from logweir.sources.positions import STORE_GROUP
from logweir.sources.scratch import materialize

HORIZON_MINUTES = (0, 5, 15, 30, 60)

# Arrival rates are medians over this lookback period, so that a past burst is not mistaken for normal traffic.
RATE_HISTORY_SECONDS = 6 * 3600
# Idle time suggests spare capacity, but a group's service rate is capped at this multiple of its peak one-minute rate.
MAX_SPEEDUP = 2
# A partition is stalled once its messages have waited this many times the group's mean interval between reads of it.
STALL_THRESHOLD_FACTOR = 3


def forecast_lag(
    logs: DataFrame,
    batches: DataFrame,
    readings: DataFrame,
    now: datetime,
    window: timedelta = timedelta(minutes=10),
    horizons: Sequence[int] = HORIZON_MINUTES,
    store_group: str = STORE_GROUP,
    topic_partitions: int = 0,
) -> DataFrame:
    """Forecast `backlog`, `lag_seconds` (oldest message age) and remaining `drain_seconds` per group and horizon.

    A partition's head offset is known only from consumer reads. If no group has read it in the last `window`, later
    arrivals are estimated from the historical rate and the enqueue times in the store. Any of `topic_partitions`
    that was never read is assumed to match the average of the others. The estimated part of the backlog is reported
    as `unseen`, and `backlog_known` is true only if nothing had to be estimated.

    The projection uses a fluid queue model. It ignores data after `now` and cannot predict future bursts. The backlog
    grows at `arrival_rate` and drains at `service_rate`: the group's throughput in the `window` plus the idle
    capacity of its `workers`, scaled by the headroom of the tiers it depends on.

    `stranded` is the backlog on stalled partitions, which have pending messages but no active reader. It only grows
    and is excluded from `drain_seconds`. For `store_group`, `best_drain_seconds` is the time to drain the entire
    backlog at the store's peak observed one-minute insert rate.
    """
    end = timestamp_literal(now)
    start = timestamp_literal(now - window)
    window_seconds = int(window.total_seconds())
    logs = logs.filter(F.col("created_at") <= end)
    attempts = batches.filter((F.col("started_at") <= end) & (batch_size() > 0))
    heads = materialize(
        _estimate_partition_heads(attempts, logs, end, window_seconds, store_group)
    )

    is_store_group = F.col("consumer_group") == store_group
    throughput = coalesce_zero("done") / window_seconds
    spare_capacity = F.greatest(
        F.col("workers") * ratio("done", "busy_seconds") - throughput, F.lit(0)
    )
    headroom = F.greatest(1 - coalesce_zero("utilisation_pct") / 100, F.lit(0))
    service_rate = F.least(
        throughput + spare_capacity * headroom, MAX_SPEEDUP * F.col("peak_rate")
    )
    peak_insert_rate = (
        throughput_buckets(logs, seconds=MINUTE).agg(F.max("events_per_sec")).scalar()
    )
    state = (
        _aggregate_backlog_by_group(
            _estimate_partition_backlog(attempts, heads, end, window_seconds),
            start,
            end,
            topic_partitions,
        )
        .join(_summarise_recent_batches(batches, start, end), "consumer_group", "left")
        .join(_get_peak_rates(attempts), "consumer_group")
        .withColumn("tiers", _get_tier_utilisation(readings, start, end).scalar())
        .withColumn(
            "utilisation_pct",
            F.greatest("tiers.consumer", F.when(is_store_group, F.col("tiers.store"))),
        )
        .withColumns(
            {
                "best_rate": F.when(is_store_group, peak_insert_rate),
                "service_rate": service_rate,
            }
        )
        .withColumn("workers", coalesce_zero("workers"))
    )
    return _project_backlog(materialize(state), horizons)


def _project_backlog(state: DataFrame, horizons: Sequence[int]) -> DataFrame:
    backlog = F.col("backlog")
    active_backlog = F.col("attended")
    stalled_backlog = F.col("stranded")
    arrival_rate = F.col("arrival_rate")
    net_drain_rate = F.col("service_rate") - F.col("attended_rate")
    elapsed = F.col("horizon_minutes") * MINUTE

    def project_size(size: Column, growth_rate: Column) -> Column:
        return F.greatest(F.round(size + growth_rate * elapsed).cast("long"), F.lit(0))

    def estimate_drain_seconds(size: Column, rate: Column) -> Column:
        return F.when((backlog == 0) & rate.isNotNull(), 0.0).when(
            rate > 0, size / rate
        )

    # Messages are consumed in FIFO order. Assume pending messages arrived at a uniform rate since the oldest one.
    remaining = active_backlog - F.col("service_rate") * elapsed
    new_arrivals_age = ratio(
        project_size(active_backlog, -net_drain_rate), "attended_rate"
    )
    active_age = F.when(
        remaining > 0, F.col("attended_age") * remaining / active_backlog + elapsed
    ).otherwise(new_arrivals_age)
    projected_columns = {
        "attended": project_size(active_backlog, -net_drain_rate),
        "stranded": project_size(
            backlog - active_backlog, arrival_rate - F.col("attended_rate")
        ),
        "lag_seconds": F.greatest(
            active_age, F.col("stranded_age") + elapsed, F.lit(0.0)
        ),
    }
    outlook = (
        F.when(backlog == 0, "caught_up")
        .when(F.col("workers") == 0, "stalled")
        .when((active_backlog > 0) & (net_drain_rate <= 0), "falling_behind")
        .when(stalled_backlog > 0, "partly_stalled")
        .otherwise("draining")
    )
    return (
        state.withColumn("horizon_minutes", F.explode(F.lit(list(horizons))))
        .withColumns(projected_columns)
        .withColumn("backlog", active_backlog + stalled_backlog)
        .select(
            "consumer_group",
            "horizon_minutes",
            outlook.alias("outlook"),
            "backlog",
            "stranded",
            "unseen",
            "backlog_known",
            "lag_seconds",
            estimate_drain_seconds(active_backlog, net_drain_rate).alias(
                "drain_seconds"
            ),
            estimate_drain_seconds(backlog, F.col("best_rate") - arrival_rate).alias(
                "best_drain_seconds"
            ),
            "arrival_rate",
            "service_rate",
            "workers",
            "utilisation_pct",
        )
    )


def _is_checkpointed_by(cutoff: Column) -> Column:
    return F.col("checkpointed") & (F.coalesce("finished_at", "started_at") <= cutoff)


def _estimate_partition_heads(
    attempts: DataFrame,
    logs: DataFrame,
    end: Column,
    window_seconds: int,
    store_group: str,
) -> DataFrame:
    """Return each partition's highest read offset, its as-of time, the arrival rate and estimated arrivals since."""
    enqueued_logs = logs.filter(F.col("enqueued_at") <= end)
    max_enqueued_at = enqueued_logs.agg(F.max("enqueued_at")).scalar()
    recent_logs = enqueued_logs.filter(
        F.col("enqueued_at") > add_seconds(max_enqueued_at, -RATE_HISTORY_SECONDS)
    )
    window_counts = recent_logs.groupBy(
        bucket_number("enqueued_at", window_seconds)
    ).count()
    stored_rate = window_counts.agg(F.median("count") / window_seconds).scalar()

    # Aggregate to one row per partition and time window in which it was read.
    partition_window = Window.partitionBy("partition_id")
    ordered_window = partition_window.orderBy("read_at")
    previous_head = F.max("head").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_recent = F.col("read_at") > add_seconds(
        F.max("read_at").over(partition_window), -RATE_HISTORY_SECONDS
    )
    partition_reads = (
        attempts.groupBy("partition_id", bucket_number("started_at", window_seconds))
        .agg(
            (F.min("first_sequence") - 1).alias("origin"),
            F.max("last_sequence").alias("head"),
            F.max("started_at").alias("read_at"),
            F.max(
                F.when(F.col("consumer_group") != store_group, F.col("started_at"))
            ).alias("read_by_others_at"),
        )
        .withColumn(
            "gap", seconds_between(F.lag("read_at").over(ordered_window), "read_at")
        )
        .withColumn(
            "rate",
            F.when(
                is_recent,
                ratio(F.greatest(F.col("head") - previous_head, F.lit(0)), "gap"),
            ),
        )
    )
    heads = partition_reads.groupBy("partition_id").agg(
        F.min("origin").alias("origin"),
        F.max("head").alias("head"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("read_at"),
        F.max("read_by_others_at").alias("read_by_others_at"),
        coalesce_zero(F.percentile("rate", 0.5, coalesce_zero("gap"))).alias("rate"),
    )
    # A lagging store group reads old messages more slowly than they arrived, so use the stored enqueue times.
    known_until = F.greatest(F.least("read_at", max_enqueued_at), "read_by_others_at")
    # This unpartitioned window holds only one row per topic partition.
    topic_window = Window.partitionBy()
    rate_shortfall = (
        F.col("stored_rate") - F.sum("rate").over(topic_window)
    ) / F.count("*").over(topic_window)
    staleness_seconds = seconds_between("known_until", end)
    return (
        heads.withColumns({"known_until": known_until, "stored_rate": stored_rate})
        .withColumn("rate", F.col("rate") + F.greatest(rate_shortfall, F.lit(0)))
        .withColumn("is_stale", staleness_seconds > window_seconds)
        .withColumn(
            "unseen",
            F.when(F.col("is_stale"), F.col("rate") * staleness_seconds).otherwise(0),
        )
    )


def _estimate_partition_backlog(
    attempts: DataFrame, heads: DataFrame, end: Column, window_seconds: int
) -> DataFrame:
    """Estimate the `backlog`, oldest message `age` and stall status for every group and partition."""
    interval_count = F.count_distinct(bucket_number("started_at", window_seconds)) - 1
    checkpoints = (
        attempts.filter(_is_checkpointed_by(end))
        .groupBy("consumer_group", "partition_id")
        .agg(
            F.max("last_sequence").alias("position"),
            F.max("started_at").alias("saved_at"),
            ratio(
                seconds_between(F.min("started_at"), F.max("started_at")),
                interval_count,
            ).alias("pause"),
        )
    )
    group_partitions = materialize(
        heads.withColumn(
            "consumer_group",
            F.explode(attempts.agg(F.collect_set("consumer_group")).scalar()),
        )
        .join(checkpoints, ["consumer_group", "partition_id"], "left")
        .withColumn("position", F.coalesce("position", "origin"))
    )
    # A pending message's first delivery to any group is an upper bound on its arrival time.
    first_seen = (
        attempts.select("partition_id", "last_sequence", "started_at")
        .join(broadcast_if_small(group_partitions), "partition_id")
        .filter(F.col("last_sequence") > F.col("position"))
        .groupBy("consumer_group", "partition_id")
        .agg(F.min("started_at").alias("waiting_since"))
    )
    pending_since = F.least(
        "waiting_since", F.when(F.col("is_stale"), F.col("known_until"))
    )
    idle_seconds = seconds_between(F.greatest("saved_at", pending_since), end)
    stall_threshold = F.greatest(
        STALL_THRESHOLD_FACTOR * F.col("pause"), F.lit(window_seconds)
    )
    return group_partitions.join(
        first_seen, ["consumer_group", "partition_id"], "left"
    ).withColumns(
        {
            "backlog": F.col("head") - F.col("position") + F.col("unseen"),
            "age": seconds_between(pending_since, end),
            "is_neglected": pending_since.isNotNull()
            & (idle_seconds > stall_threshold),
        }
    )


def _aggregate_backlog_by_group(
    partition_backlog: DataFrame, start: Column, end: Column, topic_partitions: int
) -> DataFrame:
    is_running = F.coalesce(
        F.max("saved_at").over(Window.partitionBy("consumer_group")) > start,
        F.lit(False),
    )
    unread_partitions = F.greatest(topic_partitions - F.count("*"), F.lit(0))
    unread_backlog = unread_partitions * F.avg(
        F.col("head") - F.col("origin") + F.col("unseen")
    )
    unread_age = F.when(
        unread_partitions > 0, seconds_between(F.min("first_read_at"), end)
    )

    def when_active(column: str) -> Column:
        return F.when(F.col("is_attended"), F.col(column))

    return (
        partition_backlog.withColumn("is_attended", is_running & ~F.col("is_neglected"))
        .groupBy("consumer_group")
        .agg(
            (F.sum("backlog") + unread_backlog).alias("backlog"),
            F.round(F.sum("unseen") + unread_backlog).cast("long").alias("unseen"),
            (~F.max("is_stale") & (unread_partitions == 0)).alias("backlog_known"),
            (F.sum("rate") + unread_partitions * F.avg("rate")).alias("arrival_rate"),
            coalesce_zero(F.sum(when_active("backlog"))).alias("attended"),
            coalesce_zero(F.sum(when_active("rate"))).alias("attended_rate"),
            F.max(when_active("age")).alias("attended_age"),
            F.greatest(
                F.max(F.when(~F.col("is_attended"), F.col("age"))), unread_age
            ).alias("stranded_age"),
        )
    )


def _get_peak_rates(attempts: DataFrame) -> DataFrame:
    minute = bucket_number("started_at", MINUTE)
    minute_totals = attempts.groupBy("consumer_group", minute).agg(
        F.sum(batch_size()).alias("size")
    )
    return minute_totals.groupBy("consumer_group").agg(
        (F.max("size") / MINUTE).alias("peak_rate")
    )


def _summarise_recent_batches(
    batches: DataFrame, start: Column, end: Column
) -> DataFrame:
    busy_micros = F.unix_micros(
        F.least(F.coalesce("finished_at", "started_at"), end)
    ) - F.unix_micros("started_at")
    return (
        batches.filter((F.col("started_at") > start) & (F.col("started_at") <= end))
        .groupBy("consumer_group")
        .agg(
            F.count_distinct("worker").alias("workers"),
            coalesce_zero(F.sum(F.when(_is_checkpointed_by(end), batch_size()))).alias(
                "done"
            ),
            (F.sum(F.greatest(busy_micros, F.lit(0))) / 1e6).alias("busy_seconds"),
        )
    )


def _get_tier_utilisation(readings: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return a single struct with the highest recent mean of any metric for the consumer and store tiers."""
    tier_peaks = (
        F.max(F.when(F.col("tier") == tier, F.col("pct"))).alias(tier)
        for tier in ("consumer", "store")
    )
    return (
        get_valid_readings(readings.filter(F.col("sampled_at").between(start, end)))
        .groupBy("tier", "metric")
        .agg(F.avg("pct").alias("pct"))
        .agg(F.struct(*tier_peaks))
    )
