"""Deduplicate at-least-once deliveries into one row per event.

Duplicates are detected against stored data rather than with a watermark, which would drop late events and
readmit expired ids. Every step reduces duplicates map-side before the shuffle, so a hot id contributes at most
one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName
from logweir.functions.text import folded
from logweir.operators.hints import is_small
from logweir.operators.joins import prefilter_by_keys, salted_join
from logweir.schemas import ARRIVAL_ORDER_COLUMNS, PAYLOAD_COLUMNS, POSITION_COLUMNS
from logweir.sources.scratch import materialize


def deduplicate_deliveries(deliveries: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select each message's position and the given columns, dropping duplicate deliveries."""
    return deliveries.select(*POSITION_COLUMNS, *columns).distinct()


def with_id_key(df: DataFrame) -> DataFrame:
    """Add `id_key`, the normalized business id used as the deduplication and join key."""
    return df if "id_key" in df.columns else df.withColumn("id_key", folded("event_id"))


def id_hash() -> Column:
    return F.xxhash64("id_key")


def id_hashes(records: DataFrame) -> DataFrame:
    return with_id_key(records).select(id_hash().alias("id_hash"))


def prefilter_by_ids(
    stored: DataFrame, records: DataFrame, record_count: int
) -> DataFrame:
    """Filter out `stored` rows that cannot match an id in `records`. `stored` is scanned but not shuffled."""
    if "id_hash" not in stored.columns:
        stored = with_id_key(stored).withColumn("id_hash", id_hash())
    return prefilter_by_keys(stored, "id_hash", id_hashes(records), record_count)


def deduplicate_by_id(
    records: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Return the first record for each business id."""
    row_number = F.row_number().over(Window.partitionBy("id_key").orderBy(*order_by))
    return (
        with_id_key(records)
        .withColumn("_rank", row_number)
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def new_rows_only(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first record for each id that is not in `stored`. Each side is shuffled at most once, by id."""
    ids = with_id_key(stored).select("id_key")
    return deduplicate_by_id(records).join(
        F.broadcast(ids) if is_small(stored) else ids.distinct(), "id_key", "left_anti"
    )


def deduplicate_with_counts(records: DataFrame) -> DataFrame:
    """Return the first record per id, with the id's counts of `messages`, `deliveries` and distinct `payloads`."""
    messages = (
        records.groupBy(*ARRIVAL_ORDER_COLUMNS, "event_id", *PAYLOAD_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
        .withColumn("first", F.struct(*ARRIVAL_ORDER_COLUMNS, "event_id"))
    )
    aggregates = [
        F.min("first").alias("first"),
        F.sum("deliveries").alias("deliveries"),
    ]
    return (
        with_id_key(messages)
        .groupBy("id_key", *PAYLOAD_COLUMNS)
        .agg(*aggregates, F.count("*").alias("messages"))
        .groupBy("id_key")
        .agg(
            *aggregates,
            F.sum("messages").alias("messages"),
            F.count("*").alias("payloads"),
        )
        .select(
            *(
                f"first.{column}"
                for column in ("event_id", *POSITION_COLUMNS, "enqueued_at")
            ),
            "messages",
            "deliveries",
            "payloads",
        )
    )


def key_conflicts(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return messages whose id is already stored, flagging whether the payload matches that id's oldest stored row."""
    payload = F.struct(*PAYLOAD_COLUMNS).alias("payload")
    incoming = with_id_key(
        materialize(deduplicate_deliveries(records, "event_id", payload))
    )
    stored_by_id = (
        with_id_key(prefilter_by_ids(stored, incoming, incoming.count()))
        .groupBy("id_key")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min(F.struct("row_id", payload)).alias("oldest"),
        )
    )
    return salted_join(
        incoming, stored_by_id, ["id_key"], POSITION_COLUMNS, "inner"
    ).select(
        *POSITION_COLUMNS,
        "event_id",
        "stored_rows",
        F.col("oldest.row_id").alias("stored_row_id"),
        F.col("payload").eqNullSafe(F.col("oldest.payload")).alias("same_payload"),
    )
