"""Topic load and completeness reports. Redeliveries are deduplicated, and poison messages are included."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column
from logweir.functions.numbers import ceil_div, coalesce_zero, percent
from logweir.functions.text import utf8_length
from logweir.functions.times import HOUR, SECOND, bucket_start
from logweir.operators.dedup import deduplicate_deliveries
from logweir.operators.ordered import GroupOrder, max_before
from logweir.schemas import POSITION_COLUMNS


@dataclass(frozen=True)
class BrokerLimits:
    """Per-second capacity of a partition or throughput unit, with alert and headroom margins."""

    messages: int = 1_000
    size_bytes: int = 1_048_576
    alert_pct: int = 80
    headroom_pct: int = 20
    max_units: int = 40

    def load(self, messages: ColumnOrName, size_bytes: ColumnOrName) -> Column:
        """Return one second's traffic as a multiple of the message or byte limit, whichever ratio is higher."""
        return F.greatest(
            as_column(messages) / self.messages, as_column(size_bytes) / self.size_bytes
        )

    def units(self, messages: str, size_bytes: str, margin_pct: int = 0) -> Column:
        """Return the units needed for the load plus a margin, rounded up without floating-point error."""
        usage_limits = (messages, self.messages), (size_bytes, self.size_bytes)
        return F.greatest(
            *(
                ceil_div(F.col(usage) * (100 + margin_pct), limit * 100)
                for usage, limit in usage_limits
            )
        )

    def is_hot(self, messages: str, size_bytes: str) -> Column:
        return (F.col(messages) * 100 > self.messages * self.alert_pct) | (
            F.col(size_bytes) * 100 > self.size_bytes * self.alert_pct
        )


def partition_load(
    messages: DataFrame, limits: BrokerLimits = BrokerLimits()
) -> DataFrame:
    """Report each partition's traffic, skew and peak per-second utilisation of the broker limits."""
    partition_stats = (
        _aggregate_per_second(messages, "partition_id")
        .groupBy("partition_id")
        .agg(
            F.sum("messages").alias("messages"),
            (F.sum("size_bytes") / F.sum("messages")).alias("avg_bytes"),
            # This unpartitioned window stays small: one row per topic partition.
            (
                F.sum("messages") / F.avg(F.sum("messages")).over(Window.partitionBy())
            ).alias("skew"),
            F.max("messages").alias("peak_messages"),
            F.max("size_bytes").alias("peak_bytes"),
            (limits.load(F.max("messages"), F.max("size_bytes")) * 100).alias(
                "peak_utilisation_pct"
            ),
            F.count_if(limits.is_hot("messages", "size_bytes")).alias("hot_seconds"),
        )
    )
    return partition_stats.withColumn("flagged", F.col("hot_seconds") > 0)


def partition_capacity(
    messages: DataFrame, limits: BrokerLimits = BrokerLimits()
) -> DataFrame:
    """Compute the partitions needed for each hour's peak load, and the running maximum of throughput units."""
    is_byte_bound = (
        F.col("peak_bytes") * limits.messages
        > F.col("peak_messages") * limits.size_bytes
    )
    hourly_stats = (
        _aggregate_per_second(messages)
        .groupBy(bucket_start("second_start", HOUR).alias("hour_start"))
        .agg(
            F.sum("messages").alias("messages"),
            F.max("messages").alias("peak_messages"),
            F.max("size_bytes").alias("peak_bytes"),
        )
        .withColumns(
            {
                "peak_load": limits.load("peak_messages", "peak_bytes"),
                "bound_by": F.when(is_byte_bound, "bytes").otherwise("messages"),
                "partitions_needed": limits.units(
                    "peak_messages", "peak_bytes", limits.headroom_pct
                ),
            }
        )
    )
    units = F.least(
        limits.units("peak_messages", "peak_bytes"), F.lit(limits.max_units)
    )
    with_running_max = GroupOrder.by_day([], "hour_start").scan(
        hourly_stats, throughput_units=max_before(units)
    )
    return with_running_max.withColumn(
        "throughput_units", F.greatest("throughput_units", units)
    )


def hot_partition_keys(messages: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent broker keys per partition, with their share of the partition's messages."""
    counts = (
        deduplicate_deliveries(messages, "broker_key")
        .groupBy("partition_id", "broker_key")
        .count()
    )
    totals = counts.groupBy("partition_id").agg(F.sum("count").alias("total"))
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a partition's keys.
    rank_window = Window.partitionBy("partition_id").orderBy(
        F.col("broker_key").isNull(), F.desc("count"), "broker_key"
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter((F.col("place") <= top_n) & F.col("broker_key").isNotNull())
        .join(totals, "partition_id")
        .select(
            "partition_id",
            "place",
            "broker_key",
            F.col("count").alias("messages"),
            percent("count", "total").alias("share_pct"),
        )
    )


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers between consecutive messages in each partition."""
    sequence = F.col("sequence_number")
    previous = F.col("previous.sequence_number")
    return (
        GroupOrder.sampled(messages, ["partition_id"], [sequence])
        .scan(
            deduplicate_deliveries(messages, "enqueued_at"),
            previous=max_before(F.struct(sequence, "enqueued_at")),
        )
        .filter(sequence - 1 > previous)
        .select(
            "partition_id",
            (previous + 1).alias("gap_start"),
            (sequence - 1).alias("gap_end"),
            (sequence - previous - 1).alias("missing"),
            F.col("previous.enqueued_at").alias("before_at"),
            F.col("enqueued_at").alias("after_at"),
        )
    )


def retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report each partition's retained and expired messages after a cleanup, and its earliest replay position."""
    is_retained = F.col("kept")
    return (
        before.withColumn("kept", F.lit(False))
        .unionByName(after.withColumn("kept", F.lit(True)))
        .groupBy(
            *POSITION_COLUMNS, "enqueued_at", utf8_length("body").alias("size_bytes")
        )
        .agg(F.max(is_retained).alias("kept"))
        .groupBy("partition_id")
        .agg(
            F.count_if(is_retained).alias("kept"),
            F.count_if(~is_retained).alias("expired"),
            coalesce_zero(F.sum(F.when(~is_retained, F.col("size_bytes")))).alias(
                "expired_bytes"
            ),
            F.min(F.when(is_retained, F.col("sequence_number"))).alias(
                "first_kept_sequence"
            ),
            F.min(F.when(is_retained, F.col("enqueued_at"))).alias("oldest_kept_at"),
        )
    )


def archive_windows(archived: DataFrame) -> DataFrame:
    """Build an archive index with the size and sequence range per partition and window."""
    return archived.groupBy("partition_id", "window_start").agg(
        F.count("*").alias("messages"),
        F.sum(utf8_length("body")).alias("body_bytes"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
    )


def _aggregate_per_second(messages: DataFrame, *by: str) -> DataFrame:
    return (
        deduplicate_deliveries(
            messages, "enqueued_at", utf8_length("body").alias("size_bytes")
        )
        .groupBy(*by, bucket_start("enqueued_at", SECOND).alias("second_start"))
        .agg(F.count("*").alias("messages"), F.sum("size_bytes").alias("size_bytes"))
    )
