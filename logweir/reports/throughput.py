"""Event volume, throughput and queue depth reports."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero, percent, ratio
from logweir.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    as_utc,
    bucket_start,
    timestamp_literal,
    seconds_between,
)
from logweir.operators.lookups import LOOKBACK, is_recent, add_source_key
from logweir.operators.ordered import GroupOrder, sum_before

BUCKET_SECONDS = 10

# Maps each queue stage to its entry and exit timestamp columns.
QUEUE_STAGES = {
    "api": ("event_ts", "enqueued_at"),
    "broker": ("enqueued_at", "created_at"),
}


def baseline_count(logs: DataFrame) -> DataFrame:
    """Count the rows in the store, as a baseline before a test."""
    return logs.agg(F.count("*").alias("baseline_rows"))


def throughput_buckets(
    logs: DataFrame,
    by: Sequence[str] = (),
    seconds: int = BUCKET_SECONDS,
    time_col: str = "created_at",
) -> DataFrame:
    """Compute count and rate per `time_col` bucket. Empty buckets are omitted; partial ones use the full width."""
    return (
        logs.filter(F.col(time_col).isNotNull())
        .groupBy(*by, bucket_start(time_col, seconds).alias("bucket_start"))
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") / seconds).alias("events_per_sec"),
        )
    )


def throughput_per_second(
    logs: DataFrame, by: Sequence[str] = (), time_col: str = "created_at"
) -> DataFrame:
    """Count rows per second of `time_col`. Seconds with no rows are omitted."""
    buckets = throughput_buckets(logs, by, SECOND, time_col)
    return buckets.select(*by, F.col("bucket_start").alias("second_start"), "n_rows")


def enqueue_rate_per_minute(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and peak per-second enqueue rate of stored events for each minute."""
    return (
        throughput_per_second(logs, by, "enqueued_at")
        .groupBy(*by, bucket_start("second_start", MINUTE).alias("minute_start"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") / MINUTE).alias("events_per_sec"),
            F.max("n_rows").alias("peak_second"),
        )
    )


def ingest_totals(
    logs: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute row count, span and rate by event time, plus any `extra_aggs`. The rate is null for a zero span."""
    span = seconds_between(F.min("event_ts"), F.max("event_ts"))
    return logs.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        span.alias("span_seconds"),
        ratio(F.count("*"), span).alias("events_per_sec"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def ingest_by_source(
    logs: DataFrame, now: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute `ingest_totals` per source, with a count of the events in the lookback window."""
    recent_rows = F.count_if(is_recent(timestamp_literal(now), lookback))
    return ingest_totals(add_source_key(logs), ["source_key"], recent_rows=recent_rows)


def landed_totals(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row count and span by insert time (`created_at`)."""
    return (
        logs.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .withColumn(
            "span_seconds", seconds_between("first_created_at", "last_created_at")
        )
    )


def landed_by_source(run_logs: DataFrame) -> DataFrame:
    """Compute row count, first and last insert time, and share of the run's rows, per run and source."""
    run_total = F.sum("n_rows").over(Window.partitionBy("run_id"))
    source_totals = landed_totals(run_logs, ["run_id", "source_key"]).drop(
        "span_seconds"
    )
    return source_totals.withColumn("run_share_pct", percent("n_rows", run_total))


def drain_estimate(totals: DataFrame, test_seconds: Column | int = 150) -> DataFrame:
    """Add drain time to `landed_totals` output: insert span minus test duration, or 0 if negative or empty."""
    return totals.withColumn(
        "drain_seconds", F.greatest(F.col("span_seconds") - test_seconds, F.lit(0))
    )


def queue_depth(
    logs: DataFrame,
    stages: Mapping[str, tuple[str, str]] = QUEUE_STAGES,
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Count the events that `entered` and `exited` per stage and bucket, with the `depth` at the bucket's end.

    Rows missing any stage timestamp are dropped. An exit time before the entry time is clamped to the entry time.
    """
    transitions = [
        F.struct(
            F.lit(stage).alias("stage"),
            time.alias("time"),
            F.lit(is_entry).alias("enters"),
        )
        for stage, (start, end) in stages.items()
        for time, is_entry in ((F.col(start), True), (F.greatest(start, end), False))
    ]
    buckets = (
        logs.dropna(
            subset=[time_col for time_cols in stages.values() for time_col in time_cols]
        )
        .select(F.inline(F.array(*transitions)))
        .groupBy("stage", bucket_start("time", seconds).alias("bucket_start"))
        .agg(
            F.count_if("enters").alias("entered"),
            F.count_if(~F.col("enters")).alias("exited"),
        )
    )
    net_change = F.col("entered") - F.col("exited")
    running_totals = GroupOrder.by_day(["stage"], "bucket_start").scan(
        buckets, depth=sum_before(net_change)
    )
    return running_totals.withColumn("depth", F.col("depth") + net_change)


def throughput_anomalies(
    logs: DataFrame, now: datetime, training_days: int = 4, threshold: float = 5
) -> DataFrame:
    """Score each complete minute of today's inserts against the same hour on the preceding days.

    The baseline uses the median and the median absolute deviation, which are robust to outliers from load
    tests in the training period. Minutes with no rows count as 0, so stalls are detected.
    """
    end = int(as_utc(now).timestamp()) // MINUTE * MINUTE
    today = end // DAY * DAY
    start = today - training_days * DAY
    minutes = logs.sparkSession.range(start, end, MINUTE, numPartitions=1).select(
        F.timestamp_seconds("id").alias("bucket_start"),
        F.floor(F.col("id") % DAY / HOUR).alias("hour"),
        (F.col("id") < today).alias("trains"),
    )
    in_period = F.col("created_at").between(
        F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(end))
    )
    deviation = F.col("n_rows") - F.col("expected_rows")

    def training_median(value: Column) -> Column:
        return F.percentile(F.when(F.col("trains"), value), 0.5).over(
            Window.partitionBy("hour")
        )

    score = F.col("score")
    return (
        minutes.join(
            throughput_buckets(logs.filter(in_period), seconds=MINUTE),
            "bucket_start",
            "left",
        )
        .withColumn("n_rows", coalesce_zero("n_rows"))
        .withColumn("expected_rows", training_median(F.col("n_rows")))
        .withColumn("spread", F.greatest(training_median(F.abs(deviation)), F.lit(1.0)))
        .filter(~F.col("trains"))
        .withColumn("score", deviation / F.col("spread"))
        .withColumn(
            "verdict",
            F.when(score > threshold, "surge")
            .when(score < -threshold, "stall")
            .otherwise("normal"),
        )
        .select(
            F.col("bucket_start").alias("minute_start"),
            "n_rows",
            "expected_rows",
            "spread",
            "score",
            "verdict",
        )
    )
