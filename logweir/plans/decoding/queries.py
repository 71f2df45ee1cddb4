"""Queries that decode topic messages, quarantine invalid ones and detect duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs.summaries import StoredIdFilter
from logweir.operators import dedup
from logweir.operators.decoding import (
    POISON,
    REJECTED,
    get_readable_records,
    validate_messages,
    get_storable_records,
)
from logweir.plans.snapshot import Snapshot
from logweir.reports import delivery
from logweir.schemas import PAYLOAD_COLUMNS, POSITION_COLUMNS, RECORD_COLUMNS


def _load_decoded_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return dedup.deduplicate_deliveries(
        get_readable_records(snapshot["topic_messages"], snapshot.now), *columns
    )


def _quarantine_messages(spark: SparkSession, folder: str, *verdicts: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    quarantine = snapshot.quarantine()
    validated = validate_messages(snapshot["topic_messages"], snapshot.now)
    quarantine.add(validated.filter(F.col("verdict").isin(*verdicts)))
    return quarantine.read()


def split_poison(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that cannot be decoded and return them with the failure reason."""
    return _quarantine_messages(spark, folder, POISON).select(
        *POSITION_COLUMNS, F.col("reason").alias("poison_reason"), "body"
    )


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records that violate the store's constraints and return their violations."""
    rejected = _quarantine_messages(spark, folder, REJECTED)
    return rejected.select(
        *POSITION_COLUMNS,
        F.col("reason").alias("violation"),
        "actual_length",
        "max_length",
        "violations",
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine all invalid messages and count them by hour and reason to show when a producer started failing."""
    return delivery.quarantine_summary(
        _quarantine_messages(spark, folder, POISON, REJECTED)
    )


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded record for each readable message."""
    return _load_decoded_records(
        spark, folder, "event_id", *PAYLOAD_COLUMNS, "enqueued_at"
    )


def resolve_event_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's business id and whether it came from the body or the broker metadata."""
    return _load_decoded_records(spark, folder, "event_id", "id_origin")


def decode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's string fields with defaults and fallbacks applied."""
    return _load_decoded_records(
        spark, folder, "source", "level", "message", "partition_key"
    )


def resolve_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's event time and whether it defaulted to the current time."""
    return _load_decoded_records(spark, folder, "event_ts", "time_origin")


def attach_broker_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's id with the topic position and enqueue time that are stored with it."""
    return _load_decoded_records(spark, folder, "event_id", "enqueued_at")


def dedup_within_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate records by id, counting how many times and in how many versions each id was sent."""
    snapshot = Snapshot(spark, folder)
    return dedup.deduplicate_with_counts(
        get_storable_records(snapshot["topic_messages"], snapshot.now)
    )


def new_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that a load would insert: the first record for each id not already in the store."""
    snapshot = Snapshot(spark, folder)
    records = get_storable_records(snapshot["topic_messages"], snapshot.now)
    return dedup.new_rows_only(records, snapshot["event_logs"]).select(
        *RECORD_COLUMNS, "partition_id"
    )


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages whose id is already in the store and whether each matches the stored row."""
    snapshot = Snapshot(spark, folder)
    return dedup.key_conflicts(
        get_storable_records(snapshot["topic_messages"], snapshot.now),
        snapshot["event_logs"],
    )


def stored_id_prefilter(spark: SparkSession, folder: str) -> DataFrame:
    """Save a Bloom filter of stored ids and use it to check which incoming ids may already exist."""
    snapshot = Snapshot(spark, folder)
    id_filter = StoredIdFilter(spark, f"{snapshot.work}/id_filter").rebuild(
        snapshot["event_logs"]
    )
    return id_filter.screen(
        get_storable_records(snapshot["topic_messages"], snapshot.now)
    )
