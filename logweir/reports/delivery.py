"""Reports that reconcile messages between the topic and the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero
from logweir.functions.text import folded
from logweir.functions.times import HOUR, bucket_start, millis_between
from logweir.operators.decoding import POISON, REJECTED, is_storable, validate_messages
from logweir.operators.dedup import (
    prefilter_by_ids,
    deduplicate_deliveries,
    with_id_key,
)
from logweir.operators.encoding import correlation_id
from logweir.operators.hints import broadcast_if_small
from logweir.operators.joins import salted_join, join_summaries
from logweir.operators.ranges import (
    CELL_COLUMNS,
    explode_point_cells,
    explode_range_cells,
)
from logweir.schemas import PAYLOAD_COLUMNS, POSITION_COLUMNS
from logweir.sources.positions import (
    STORE_GROUP,
    get_group_positions,
    get_checkpoint_positions,
)
from logweir.sources.scratch import materialize

_SEQUENCE_RANGE_COLUMNS = ("first_sequence", "last_sequence")


def delivery_reconciliation(
    messages: DataFrame, batches: DataFrame, logs: DataFrame, group: str = STORE_GROUP
) -> DataFrame:
    """Count each partition's deliveries by outcome: repeats, poison, rejected, stored, lost and pending.

    A message is lost if the consumer has checkpointed past it and no copy of it is in the store.
    """
    checkpoints = materialize(
        get_group_positions(get_checkpoint_positions(batches), group)
    )
    is_checkpointed = F.coalesce(
        F.col("sequence_number") <= F.col("checkpoint_sequence"), F.lit(False)
    )
    # Pre-aggregate by id and partition so that a heavily duplicated id does not skew the join.
    delivery_counts = (
        validate_messages(messages)
        .groupBy(*POSITION_COLUMNS, "verdict", _storable_id())
        .count()
        .join(broadcast_if_small(checkpoints), "partition_id", "left")
        .groupBy("id_key", "partition_id", "verdict", is_checkpointed.alias("passed"))
        .agg(F.sum("count").alias("deliveries"), F.count("*").alias("messages"))
    )
    outcome = (
        F.when(~is_storable(), F.col("verdict"))
        .when(F.col("landed_at").isNotNull(), "stored")
        .when(F.col("passed"), "lost")
        .otherwise("pending")
    )
    return (
        delivery_counts.join(_get_first_insert_times(logs), "id_key", "left")
        .groupBy("partition_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(F.col("deliveries") - F.col("messages")).alias("repeats"),
            *(
                _sum_messages_where(outcome == name).alias(name)
                for name in (POISON, REJECTED, "stored", "lost", "pending")
            ),
        )
    )


def correlation_trace(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the unusable, landed and outstanding messages for each producer flush (correlation id)."""
    correlated = messages.withColumn("correlation_id", correlation_id()).filter(
        F.col("correlation_id").isNotNull()
    )
    deduplicated = materialize(
        deduplicate_deliveries(
            validate_messages(correlated),
            "correlation_id",
            "enqueued_at",
            _storable_id(),
        )
    )
    insert_times = _get_first_insert_times(
        prefilter_by_ids(logs, deduplicated, deduplicated.count())
    )
    return (
        salted_join(deduplicated, insert_times, ["id_key"], POSITION_COLUMNS)
        .groupBy("correlation_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("partition_id").alias("n_partitions"),
            F.min("enqueued_at").alias("first_enqueued_at"),
            (F.count("*") - F.count("id_key")).alias("unusable"),
            F.count("landed_at").alias("landed"),
            (F.count("id_key") - F.count("landed_at")).alias("outstanding"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def batch_metrics(
    messages: DataFrame, batches: DataFrame, group: str = STORE_GROUP
) -> DataFrame:
    """Compute exact counts for each completed batch of the store's consumer group, assuming an initially empty store.

    An id is persisted by the earliest batch that received any copy of it; every other copy is a duplicate.
    """
    completed = batches.filter(
        F.col("checkpointed") & (F.col("consumer_group") == group)
    )
    batch_cells = explode_range_cells(completed, *_SEQUENCE_RANGE_COLUMNS)
    deduplicated = materialize(
        deduplicate_deliveries(validate_messages(messages), "verdict", _storable_id())
    )
    message_cells = explode_point_cells(
        deduplicated, "sequence_number", completed, *_SEQUENCE_RANGE_COLUMNS
    )
    join_keys = ["partition_id", *CELL_COLUMNS]

    count_exprs = {
        "received": F.count("*"),
        POISON: F.count_if(F.col("verdict") == POISON),
        REJECTED: F.count_if(F.col("verdict") == REJECTED),
    }
    received_counts = (
        message_cells.groupBy(*join_keys)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(batch_cells, join_keys)
        .groupBy("batch_id")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    earliest_batches = batch_cells.groupBy(*join_keys).agg(
        F.min(F.struct("started_at", "batch_id")).alias("batch")
    )
    persisted_counts = (
        message_cells.filter(is_storable())
        .join(earliest_batches, join_keys)
        .groupBy("id_key")
        .agg(F.min("batch")["batch_id"].alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count("*").alias("persisted"))
    )
    durations = completed.select(
        "batch_id", millis_between("started_at", "finished_at").alias("duration_ms")
    )
    return (
        join_summaries(["batch_id"], durations, received_counts, persisted_counts)
        .fillna(0, subset=[*count_exprs, "persisted"])
        .select(
            "batch_id",
            "received",
            "persisted",
            (
                F.col("received") - F.col("persisted") - F.col(POISON) - F.col(REJECTED)
            ).alias("duplicates"),
            POISON,
            REJECTED,
            "duration_ms",
            ((F.col("received") > 0) & (F.col("received") == F.col(POISON))).alias(
                "all_poison"
            ),
        )
    )


def redelivery_audit(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Count redeliveries caused by overlapping batch attempts, per consumer group and partition."""
    group_keys = ["consumer_group", "partition_id"]
    attempt_counts = batches.groupBy(*group_keys).agg(
        F.count("*").alias("batches"),
        F.count_if(~F.col("checkpointed")).alias("failed_batches"),
    )
    attempts_per_cell = (
        explode_range_cells(batches, *_SEQUENCE_RANGE_COLUMNS)
        .groupBy(*group_keys, *CELL_COLUMNS)
        .count()
    )
    delivery_count = F.col("times")
    delivery_stats = (
        explode_point_cells(
            deduplicate_deliveries(messages),
            "sequence_number",
            batches,
            *_SEQUENCE_RANGE_COLUMNS,
        )
        .join(attempts_per_cell, ["partition_id", *CELL_COLUMNS])
        .groupBy(*group_keys, "sequence_number")
        .agg(F.sum("count").alias("times"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("delivered"),
            F.count_if(delivery_count > 1).alias("redelivered"),
            F.sum(delivery_count - 1).alias("extra_deliveries"),
            F.max(delivery_count).alias("max_deliveries"),
        )
    )
    return attempt_counts.join(delivery_stats, group_keys, "left").fillna(0)


def quarantine_summary(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per enqueue hour and reason, with an example. A broken producer shows as a step increase."""
    example = F.min(F.struct(*POSITION_COLUMNS))
    return dead_letters.groupBy(
        bucket_start("enqueued_at", HOUR).alias("hour_start"), "verdict", "reason"
    ).agg(
        F.count("*").alias("messages"),
        *(example[column].alias(f"example_{column}") for column in POSITION_COLUMNS),
    )


def partition_outcome_counts(
    messages: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count distinct `messages` per partition and how many a consumer stored, quarantined or dropped as duplicates."""
    counts = (
        deduplicate_deliveries(messages)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("sequence_number").alias("first_sequence"),
            F.max("sequence_number").alias("last_sequence"),
        )
    )
    for name, df in {"stored": stored, "quarantined": quarantined}.items():
        counts = counts.join(
            df.groupBy("partition_id").agg(F.count("*").alias(name)),
            "partition_id",
            "left",
        )
    return counts.fillna(0).withColumn(
        "duplicates", F.col("messages") - F.col("stored") - F.col("quarantined")
    )


def compare_stores(rebuilt: DataFrame, live: DataFrame) -> DataFrame:
    """Count rebuilt events that are missing, identical or different in the live store, per enqueue hour.

    `rebuilt` has one row per id. Payloads are matched by grouping rather than by joining on id, to avoid
    skew when an id is heavily duplicated in the live store.
    """
    live = prefilter_by_ids(live, rebuilt, rebuilt.count())
    payloads = (
        with_id_key(rebuilt)
        .select(
            "id_key",
            *PAYLOAD_COLUMNS,
            bucket_start("enqueued_at", HOUR).alias("hour_start"),
            F.lit(False).alias("live"),
        )
        .unionByName(
            with_id_key(live).select(
                "id_key", *PAYLOAD_COLUMNS, F.lit(True).alias("live")
            ),
            allowMissingColumns=True,
        )
        .groupBy("id_key", *PAYLOAD_COLUMNS)
        .agg(F.max("hour_start").alias("hour_start"), F.max("live").alias("live"))
    )
    is_rebuilt = F.col("hour_start").isNotNull()
    is_live = F.col("live")
    is_identical = F.col("identical")
    return (
        payloads.groupBy("id_key")
        .agg(
            F.max("hour_start").alias("hour_start"),
            F.max(is_live).alias("live"),
            F.max(is_rebuilt & is_live).alias("identical"),
        )
        .filter(is_rebuilt)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("restored"),
            F.count_if(~is_live).alias("missing_live"),
            F.count_if(is_identical).alias("identical"),
            F.count_if(is_live & ~is_identical).alias("different"),
        )
    )


def _storable_id() -> Column:
    return F.when(is_storable(), folded("event_id")).alias("id_key")


def _get_first_insert_times(logs: DataFrame) -> DataFrame:
    return (
        with_id_key(logs).groupBy("id_key").agg(F.min("created_at").alias("landed_at"))
    )


def _sum_messages_where(condition: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col("messages"))))
