"""Consumer group lag, scaling and batch duration reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero
from logweir.functions.text import utf8_length
from logweir.functions.times import (
    MINUTE,
    bucket_start,
    timestamp_literal,
    seconds_between,
)
from logweir.operators.dedup import deduplicate_deliveries
from logweir.operators.hints import broadcast_if_small
from logweir.operators.ordered import GroupOrder, max_before
from logweir.operators.regression import fit_linear_regression
from logweir.sources.positions import get_checkpoint_positions
from logweir.sources.scratch import materialize

# Maximum number of messages in a consumer batch.
FULL_BATCH_MESSAGES = 2_000


def batch_size() -> Column:
    """Return the size of a batch attempt's sequence number range, or 0 if the range is reversed."""
    return F.greatest(F.col("last_sequence") - F.col("first_sequence") + 1, F.lit(0))


def consumer_group_lag(
    messages_df: DataFrame, batches_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Compute each consumer group's checkpoint lag per partition, in messages, bytes and seconds.

    Messages are pre-aggregated into segments between a partition's checkpoints, so only those few aggregates
    are replicated for each group.
    """
    positions_df = materialize(get_checkpoint_positions(batches_df))
    checkpoints_df = positions_df.groupBy("partition_id").agg(
        F.collect_set("checkpoint_sequence").alias("marks")
    )
    segment_index = F.size(
        F.filter("marks", lambda checkpoint: checkpoint < F.col("sequence_number"))
    )
    segments_df = (
        deduplicate_deliveries(
            messages_df, "enqueued_at", utf8_length("body").alias("size_bytes")
        )
        .join(broadcast_if_small(checkpoints_df), "partition_id", "left")
        .groupBy("partition_id", segment_index.alias("stretch"))
        .agg(
            F.count("*").alias("messages"),
            F.sum("size_bytes").alias("size_bytes"),
            F.min("enqueued_at").alias("oldest"),
            F.max("sequence_number").alias("last"),
        )
    )
    consumer_groups = batches_df.agg(F.collect_set("consumer_group")).scalar()

    def value_if_pending(column: str) -> Column:
        return F.when(
            F.coalesce(F.col("last") > F.col("checkpoint_sequence"), F.lit(True)),
            F.col(column),
        )

    return (
        segments_df.withColumn("consumer_group", F.explode(consumer_groups))
        .join(positions_df, ["consumer_group", "partition_id"], "left")
        .groupBy("consumer_group", "partition_id", "checkpoint_sequence")
        .agg(
            F.max("last").alias("head_sequence"),
            coalesce_zero(F.sum(value_if_pending("messages"))).alias("lag_messages"),
            coalesce_zero(F.sum(value_if_pending("size_bytes"))).alias("lag_bytes"),
            coalesce_zero(
                seconds_between(
                    F.min(value_if_pending("oldest")), timestamp_literal(now)
                )
            ).alias("lag_seconds"),
        )
    )


def consumer_scaling_timeline(batches_df: DataFrame) -> DataFrame:
    """Return each group's worker count, progress and partition reassignments by minute to show cold-start scaling."""
    group_keys = ["consumer_group", "partition_id"]
    attempt_order = GroupOrder.sampled(
        batches_df, group_keys, [F.unix_micros("started_at"), "batch_id"]
    )
    return (
        attempt_order.scan(
            batches_df,
            previous=max_before(F.struct("started_at", "batch_id", "worker")),
        )
        .groupBy(
            "consumer_group", bucket_start("started_at", MINUTE).alias("minute_start")
        )
        .agg(
            F.count("*").alias("batches"),
            F.count_if(~F.col("checkpointed")).alias("failed_batches"),
            F.count_distinct("worker").alias("workers"),
            F.count_distinct("partition_id").alias("n_partitions"),
            coalesce_zero(F.sum(F.when(F.col("checkpointed"), batch_size()))).alias(
                "positions_done"
            ),
            F.count_if(F.col("worker") != F.col("previous.worker")).alias("handovers"),
        )
    )


def batch_duration_model(
    batches_df: DataFrame, full_batch_size: int = FULL_BATCH_MESSAGES
) -> DataFrame:
    """Estimate each group's per-batch overhead and per-message processing time by linear regression.

    High per-batch overhead suggests using larger batches.
    """
    completed_df = batches_df.filter(
        F.col("checkpointed") & F.col("finished_at").isNotNull() & (batch_size() > 0)
    )
    duration_ms = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1000
    return fit_linear_regression(
        completed_df, ["consumer_group"], batch_size(), duration_ms
    ).select(
        "consumer_group",
        F.col("points").alias("batches"),
        F.col("intercept").alias("fixed_ms"),
        F.col("slope").alias("per_message_ms"),
        F.col("rmse").alias("rmse_ms"),
        (F.col("intercept") + F.col("slope") * full_batch_size).alias("full_batch_ms"),
    )
