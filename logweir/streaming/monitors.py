"""Incrementally maintained tables of exact metrics per time bucket, with support for out-of-order data."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweir.functions.numbers import int_div, coalesce_zero, percent
from logweir.functions.text import utf8_length
from logweir.functions.times import HOUR, MINUTE, bucket_number, bucket_start
from logweir.operators.joins import join_summaries
from logweir.operators.percentiles import interpolated_percentiles
from logweir.reports.client import is_error
from logweir.reports.latency import LATENCY_LIMIT_MS, latency_ms
from logweir.reports.throughput import BUCKET_SECONDS
from logweir.reports.utilisation import (
    HIGH_THRESHOLD,
    LOW_THRESHOLD,
    threshold_firings,
    get_valid_readings,
)
from logweir.schemas import (
    INT,
    LONG,
    METRIC_SAMPLE_SCHEMA,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from logweir.sources.table import BatchId, Table
from logweir.streaming.runner import start_stream

ERROR_LIMIT_PCT = 1
THROTTLED = 429


class Monitor(ABC):
    """Base class that incrementally maintains the table `<path>/results`.

    Each micro-batch is reduced to mergeable partial aggregates, which are appended exactly once. Results for
    the affected periods are then recomputed from only the relevant partials, which covers inserts, updates
    and deletes alike. Shorter periods mean less work per batch but more files.
    """

    partial_schema: StructType
    partial_time: str
    result_time: str
    # Lookback window: how long after its timestamp a partial row can still affect results.
    reach_seconds = 0

    def __init__(self, spark: SparkSession, path: str, period_seconds: int = HOUR):
        if period_seconds % MINUTE or period_seconds < self.reach_seconds:
            raise ValueError(
                f"a period must be whole minutes, and at least {self.reach_seconds} seconds"
            )
        self.period_seconds = period_seconds
        self.partials = Table(
            spark,
            f"{path}/partials",
            build_schema(self.partial_schema, period=INT),
            ["period"],
        )
        result_schema = self.report(self.partials.empty()).schema
        self.results = Table(
            spark,
            f"{path}/results",
            build_schema(result_schema, period=INT),
            ["period"],
        )

    @abstractmethod
    def project(self, stream: DataFrame) -> DataFrame:
        """Select the required columns up front, since a micro-batch cannot push column pruning down to its source."""

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    @abstractmethod
    def report(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates from any number of micro-batches into final results."""

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(self.project(stream), self.update, checkpoint, interval)

    def read(self) -> DataFrame:
        return self.results.read().drop("period")

    def update(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Append a projected micro-batch's partials and refresh the results, including any left stale by a crash."""
        summary = self.summarise(batch_df).withColumn(
            "period", self.period(self.partial_time)
        )
        partials_snapshot = self.partials.append(summary, batch)
        snapshot = self.results.latest()
        pending = self.partials.appended_between(
            snapshot.notes.get("reported", 0), partials_snapshot.number
        )
        offsets = (0, 1) if self.reach_seconds else (0,)
        affected = {
            int(period) + offset for period in pending.partitions for offset in offsets
        }
        if not affected:
            return
        required = partials_snapshot.select(
            {period - offset for period in affected for offset in offsets}
        )
        results = self.report(self.partials.read(required)).withColumn(
            "period", self.period(self.result_time)
        )
        results = results.filter(F.col("period").isin(*affected))
        self.results.rewrite(
            results,
            snapshot,
            snapshot.select(affected),
            notes={"reported": partials_snapshot.number},
        )

    def period(self, time_col: str) -> Column:
        return bucket_number(time_col, self.period_seconds)


class ThroughputMonitor(Monitor):
    """Counts the deliveries, distinct messages and bytes entering the topic per time bucket.

    Seen sequence numbers are stored as a bitmap, one 64-bit word per row. This deduplicates across batches
    with a small fraction of the state that one row per message would need.
    """

    partial_schema = build_schema(
        bucket_start=TIMESTAMP,
        partition_id=LONG,
        word=LONG,
        bits=LONG,
        deliveries=LONG,
        body_bytes=LONG,
        last_sequence=LONG,
    )
    partial_time = result_time = "bucket_start"

    def project(self, stream: DataFrame) -> DataFrame:
        bucket = bucket_start("enqueued_at", BUCKET_SECONDS)
        return stream.select(
            *POSITION_COLUMNS,
            bucket.alias("bucket_start"),
            utf8_length("body").alias("size"),
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        bitmap_keys = ["bucket_start", "partition_id", "word"]
        mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.col("sequence_number").bitwiseAND(63).cast("int"),
        )
        snapshot = self.partials.latest()
        if snapshot.folders:
            snapshot = snapshot.select(
                batch_df.agg(F.collect_set(self.period("bucket_start"))).first()[0]
            )
        seen_bitmaps = (
            self.partials.read(snapshot)
            .groupBy(*bitmap_keys)
            .agg(F.bit_or("bits").alias("seen"))
        )
        is_new = coalesce_zero("seen").bitwiseAND(mask) == 0
        return (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .withColumn("word", F.shiftright("sequence_number", 6))
            .join(seen_bitmaps, bitmap_keys, "left")
            .groupBy(*bitmap_keys)
            .agg(
                coalesce_zero(F.bit_or(F.when(is_new, mask))).alias("bits"),
                F.sum("count").alias("deliveries"),
                coalesce_zero(F.sum(F.when(is_new, F.col("size")))).alias("body_bytes"),
                F.max("sequence_number").alias("last_sequence"),
            )
        )

    def report(self, partials: DataFrame) -> DataFrame:
        return (
            self.per_partition(partials)
            .groupBy("bucket_start")
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("deliveries", "messages", "body_bytes")
                ),
                F.count("*").alias("n_partitions"),
                (F.sum("messages") / BUCKET_SECONDS).alias("messages_per_sec"),
            )
        )

    @staticmethod
    def per_partition(partials: DataFrame) -> DataFrame:
        return partials.groupBy("bucket_start", "partition_id").agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(F.bit_count("bits")).alias("messages"),
            F.sum("body_bytes").alias("body_bytes"),
            F.max("last_sequence").alias("last_sequence"),
        )


class PartitionMonitor(ThroughputMonitor):
    """Tracks throughput counts and the last sequence number per topic partition and time bucket."""

    def report(self, partials: DataFrame) -> DataFrame:
        return self.per_partition(partials)


class LatencyMonitor(Monitor):
    """Tracks end-to-end latency per minute of insert time. Partials are histograms, so percentiles are exact."""

    partial_schema = build_schema(minute_start=TIMESTAMP, latency_ms=LONG, count=LONG)
    partial_time = result_time = "minute_start"

    def project(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            bucket_start("created_at", MINUTE).alias("minute_start"),
            latency_ms().alias("latency_ms"),
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*batch_df.columns).count()

    def report(self, partials: DataFrame) -> DataFrame:
        latency = F.col("latency_ms")
        count = F.col("count")
        stats = partials.groupBy("minute_start").agg(
            F.sum(count).alias("n_rows"),
            coalesce_zero(F.sum(F.when(latency > LATENCY_LIMIT_MS, count))).alias(
                "slow_rows"
            ),
            int_div(F.sum(latency.cast("decimal(17,0)") * count), F.sum(count)).alias(
                "avg_ms"
            ),
            F.max(latency).alias("max_ms"),
        )
        group_cols = ["minute_start"]
        return join_summaries(
            group_cols,
            stats,
            interpolated_percentiles(partials, group_cols, latency, weight=count),
        )


class ErrorRateMonitor(Monitor):
    """Alerts per run, endpoint and minute when the error rate exceeds the limit or any request is throttled."""

    partial_schema = build_schema(
        run_id=STRING,
        endpoint=STRING,
        minute_start=TIMESTAMP,
        requests=LONG,
        errors=LONG,
        throttled=LONG,
    )
    partial_time = result_time = "minute_start"
    _group = ("run_id", "endpoint", "minute_start")

    def project(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "run_id",
            "endpoint",
            bucket_start("started_at", MINUTE).alias("minute_start"),
            "status",
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self._group).agg(
            F.count("*").alias("requests"),
            F.count_if(is_error()).alias("errors"),
            F.count_if(F.col("status") == THROTTLED).alias("throttled"),
        )

    def report(self, partials: DataFrame) -> DataFrame:
        return (
            partials.groupBy(*self._group)
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("requests", "errors", "throttled")
                )
            )
            .withColumn("error_pct", percent("errors", "requests"))
            .withColumn(
                "over_limit",
                F.col("errors") * 100 > F.col("requests") * ERROR_LIMIT_PCT,
            )
            .filter(F.col("over_limit") | (F.col("throttled") > 0))
        )


class ThresholdMonitor(Monitor):
    """Alerts on sustained high or low utilisation. A late-arriving reading updates every window that contains it."""

    partial_schema = METRIC_SAMPLE_SCHEMA
    partial_time = "sampled_at"
    result_time = "minute_start"
    reach_seconds = (
        max(HIGH_THRESHOLD.window_minutes, LOW_THRESHOLD.window_minutes) * MINUTE
    )

    def project(self, stream: DataFrame) -> DataFrame:
        return stream.select(*METRIC_SAMPLE_SCHEMA.names)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return get_valid_readings(batch_df)

    def report(self, partials: DataFrame) -> DataFrame:
        return threshold_firings(partials)
