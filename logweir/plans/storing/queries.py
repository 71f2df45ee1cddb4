"""Batch loads into the event store and maintenance jobs for the store and topic."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import utf8_length
from logweir.functions.times import utc_date
from logweir.jobs import maintenance
from logweir.jobs.end_to_end import run_end_to_end
from logweir.operators import layout
from logweir.operators.decoding import (
    is_storable,
    validate_messages,
    get_storable_records,
)
from logweir.operators.dedup import with_id_key
from logweir.operators.lookups import add_source_key
from logweir.plans.snapshot import Snapshot
from logweir.reports.delivery import compare_stores
from logweir.reports.topic import retention_report
from logweir.schemas import (
    EVENT_LOG_SCHEMA,
    PAYLOAD_COLUMNS,
    POSITION_COLUMNS,
    RECORD_COLUMNS,
)
from logweir.session import cached, run_concurrently
from logweir.sources.messages import Archive
from logweir.sources.positions import PositionTable, get_checkpoint_positions
from logweir.sources.store import EventStore, RemovedEvents
from logweir.sources.topic import Topic


def sql_table_bulk_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the topic's records to a SQL table twice and summarise the table by source."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.empty_sql_table()
    with cached(
        get_storable_records(snapshot["topic_messages"], snapshot.now).select(
            *RECORD_COLUMNS, "partition_id"
        )
    ) as records_df:
        for _ in range(2):
            table.append_new(records_df)
    return (
        add_source_key(table.read())
        .groupBy("source_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("partition_key").isNull()).alias("null_keys"),
            F.sum(utf8_length("message")).alias("message_bytes"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages, redrive them into the store and return each message's outcome."""
    snapshot = Snapshot(spark, folder)
    quarantine = snapshot.quarantine()
    invalid_df = validate_messages(snapshot["topic_messages"], snapshot.now).filter(
        ~is_storable()
    )
    store, _ = run_concurrently(
        spark, snapshot.store_copy, lambda: quarantine.add(invalid_df)
    )
    maintenance.redrive(quarantine, store, snapshot.now)
    return quarantine.read().select(*POSITION_COLUMNS, "outcome", "repaired.*")


def backfill_legacy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Convert legacy rows to the current schema and backfill derived business IDs."""
    return layout.backfill_legacy_ids(Snapshot(spark, folder)["legacy_logs"])


def migrate_legacy_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy and current stores into one, rerun the migration on it and return the result."""
    snapshot = Snapshot(spark, folder)
    migrated_store = snapshot.empty_store()
    rerun_store = EventStore(spark, f"{snapshot.work}/migrated_again")
    maintenance.migrate_store(
        migrated_store, snapshot["legacy_logs"], snapshot["event_logs"]
    )
    maintenance.migrate_store(rerun_store, migrated_store.read())
    return rerun_store.read().select(*EVENT_LOG_SCHEMA.names)


def deduplicate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a copy of the store twice and return every row labelled as kept or removed."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    removed_events = RemovedEvents(spark, f"{snapshot.work}/removed")
    for _ in range(2):
        maintenance.deduplicate_store(store, removed_events)
    deduplicated_df = store.read().withColumns(
        {"outcome": F.lit("kept"), "kept_row_id": F.col("row_id")}
    )
    columns = ["row_id", "outcome", "kept_row_id", *EVENT_LOG_SCHEMA.names[1:]]
    return deduplicated_df.select(columns).union(
        removed_events.read().withColumn("outcome", F.lit("removed")).select(columns)
    )


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Apply retention to a copy of the topic and report retained and expired messages per partition."""
    snapshot = Snapshot(spark, folder)
    topic = Topic(spark, f"{snapshot.work}/topic").import_messages(
        snapshot["topic_messages"]
    )
    before_retention_df = topic.messages()
    maintenance.expire_messages(topic, snapshot.now)
    return retention_report(before_retention_df, topic.messages())
