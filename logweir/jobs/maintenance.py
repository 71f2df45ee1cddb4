"""Maintenance jobs for the store, topic and quarantine. Each is safe to run alongside concurrent writers."""

import logging
import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, wraps
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import as_utc, timestamp_literal
from logweir.operators.constraints import check_constraints, truncate_to_limits
from logweir.operators.decoding import decode_messages
from logweir.operators.dedup import with_id_key
from logweir.operators.hints import broadcast_if_small
from logweir.operators.joins import prefilter_by_keys, salted_join
from logweir.operators.layout import backfill_legacy_ids
from logweir.reports.duplicates import duplicate_audit
from logweir.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from logweir.session import cached, run_concurrently
from logweir.sources.messages import REPAIRED_FIELDS_SCHEMA, Quarantine
from logweir.sources.scratch import workspace
from logweir.sources.store import AppendResult, EventStore, RemovedEvents
from logweir.sources.table import Table, retry_on_conflict
from logweir.sources.topic import Topic

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20
# Cap the row count too: one task fetches and sorts a whole file, and compressible data fits more rows per file.
TARGET_FILE_ROWS = 1_000_000
RETENTION = timedelta(days=1)


class MigrationResult(NamedTuple):
    rows: int
    repeated_ids: int


def _retry_on_conflict[Job: Callable](job: Job) -> Job:
    """Retry `job` on a commit conflict, since a concurrent writer may merge the folders it is rewriting."""
    return wraps(job)(
        lambda *args, **kwargs: retry_on_conflict(partial(job, *args, **kwargs))
    )


def migrate_store(
    target: EventStore, first_df: DataFrame, *other_dfs: DataFrame
) -> MigrationResult:
    """Copy tables of any schema version into a new store, backfilling ids. No rows are merged or dropped."""
    migrated_df = backfill_legacy_ids(first_df)
    for table in other_dfs:
        migrated_df = migrated_df.unionByName(backfill_legacy_ids(table))
    has_all_ids, audit = run_concurrently(
        target.spark,
        migrated_df.filter(F.col("event_id").isNull()).isEmpty,
        duplicate_audit(migrated_df).first,
    )
    if not has_all_ids:
        raise ValueError("some rows have neither a business id nor a row id")
    if audit.repeated_ids:
        log.warning("%d business ids occur more than once", audit.repeated_ids)
    target.import_logs(migrated_df)
    return MigrationResult(audit.total_rows, audit.repeated_ids)


@_retry_on_conflict
def deduplicate_store(store: EventStore, removed: RemovedEvents) -> int:
    """Keep the first write of each business id, move duplicates to `removed`, and return the number of rows moved.

    Duplicates are written to `removed` before being deleted, so an interrupted run loses no data and is safe to
    rerun. Only hashes are shuffled to find duplicate ids, and only the affected date partitions are rewritten.
    """
    snapshot = store.latest()
    with workspace(store.spark) as checkpoint:
        duplicates_df = checkpoint(
            _find_duplicate_rows(store.read(snapshot), checkpoint)
        )
        count, dates = duplicates_df.agg(
            F.count("*"), F.collect_set(F.col("event_date").cast("string"))
        ).first()
        if count:
            removed.append(duplicates_df.join(removed.read(), "row_id", "left_anti"))
            deduped_df = store.read(snapshot.select(dates)).join(
                broadcast_if_small(duplicates_df), "row_id", "left_anti"
            )
            with store.stage(deduped_df, "rewrite") as staged:
                new_snapshot = store.commit_on_latest(
                    staged, replacing=snapshot.select(dates)
                )
            if not _find_duplicate_rows(store.read(new_snapshot), checkpoint).isEmpty():
                raise RuntimeError(
                    f"{store.path} still repeats business ids after its repair"
                )
    return count


def compact_store(
    store: EventStore,
    target_file_bytes: int = TARGET_FILE_BYTES,
    target_file_rows: int = TARGET_FILE_ROWS,
) -> list[str]:
    """Compact the store into files sorted by source, level, tenant and time, and return the rewritten dates."""
    return [
        day
        for (day,) in compact(store, store.sort_by, target_file_bytes, target_file_rows)
    ]


@_retry_on_conflict
def compact(
    table: Table,
    sort_by: Sequence[str] = (),
    target_file_bytes: int = TARGET_FILE_BYTES,
    target_file_rows: int = TARGET_FILE_ROWS,
) -> list[tuple]:
    """Rewrite partitions that have at least twice their target file count, and return those partitions.

    The new files replace the old ones in a single commit, and only after their row count and checksum are verified.
    A partition's target file count is the minimum that meets both the byte and row targets, with one task per file.
    """
    if not table.partition_by:
        raise ValueError(f"{table.path} has no partitions to compact")
    snapshot = table.latest()
    partition_cols = list(table.partition_by)
    # Collect one row per partition. Cast partition values to strings, as event dates can exceed Python's date range.
    string_casts = {name: F.col(name).cast("string") for name in partition_cols}
    candidates = {
        tuple(partition): (file_count, files_for_size)
        for *partition, file_count, size_bytes in table.file_counts(snapshot)
        .withColumns(string_casts)
        .collect()
        if file_count
        >= 2 * (files_for_size := math.ceil(size_bytes / target_file_bytes))
    }
    # The count reads only the file footers, not column data.
    row_counts = (
        table.read(snapshot.select_exactly(candidates))
        .groupBy(*partition_cols)
        .count()
        .withColumns(string_casts)
    )
    plan, total_files = {}, 0
    for *partition, row_count in sorted(row_counts.collect()):
        file_count, files_for_size = candidates[tuple(partition)]
        target_files = max(files_for_size, math.ceil(row_count / target_file_rows))
        if file_count >= 2 * target_files:
            plan[tuple(partition)] = dict(
                zip(partition_cols, partition),
                _first_file=total_files,
                _files=target_files,
            )
            total_files += target_files
    if not plan:
        return []

    fragmented = snapshot.select_exactly(plan)
    source_df = table.read(fragmented)
    plan_df = table.spark.createDataFrame(pa.Table.from_pylist(list(plan.values())))
    plan_df = plan_df.withColumns(
        {name: F.col(name).cast(table.schema[name].dataType) for name in partition_cols}
    )
    file_number = F.col("_first_file") + F.pmod(_row_hash(source_df), F.col("_files"))
    compacted_df = (
        source_df.join(broadcast_if_small(plan_df), partition_cols)
        .repartitionById(total_files, file_number.cast("int"))
        .sortWithinPartitions(*partition_cols, *sort_by)
    )
    with table.stage(compacted_df, "rewrite") as staged:
        expected, actual = run_concurrently(
            table.spark,
            _checksum(source_df).first,
            _checksum(table.read_staged(staged)).first,
        )
        if expected != actual:
            raise RuntimeError(
                f"compacted files differ from the originals: {actual} instead of {expected}"
            )
        table.commit_on_latest(staged, replacing=fragmented)
    return list(plan)


@_retry_on_conflict
def expire_messages(
    topic: Topic, now: datetime, retention: timedelta = RETENTION
) -> bool:
    """Remove messages enqueued before `now - retention` from the topic, and return whether any were removed.

    Fully expired date partitions are dropped without being read. Only the one containing the cutoff is rewritten.
    """
    cutoff = as_utc(now) - retention
    cutoff_date = cutoff.date().isoformat()
    snapshot = topic.latest()
    expired_dates = {day for day in snapshot.partitions if day < cutoff_date}
    is_retained = F.col("enqueued_at") >= timestamp_literal(cutoff)
    if not topic.read(snapshot.select([cutoff_date])).filter(~is_retained).isEmpty():
        expired_dates.add(cutoff_date)
    if expired_dates:
        with topic.stage(
            topic.read(snapshot.select(expired_dates & {cutoff_date})).filter(
                is_retained
            ),
            "rewrite",
        ) as staged:
            topic.commit_on_latest(staged, replacing=snapshot.select(expired_dates))
    return bool(expired_dates)


@_retry_on_conflict
def redrive(
    quarantine: Quarantine, store: EventStore, now: datetime | None = None
) -> AppendResult:
    """Truncate and store dead letters that only violated label length limits, and record each message's `outcome`.

    The outcome is "inserted", "duplicate" or, for unrepairable messages, "dead". Outcomes are derived by querying
    the store, so they are correct even if an earlier redrive was interrupted between its two writes.
    """
    snapshot = quarantine.latest()
    dead_letters_df = quarantine.read(snapshot)
    is_pending = F.col("outcome").isNull()
    pending_dates = (
        dead_letters_df.filter(is_pending).agg(F.collect_set("enqueue_date")).first()[0]
    )
    if not pending_dates:
        return AppendResult()

    decoded_df = decode_messages(
        dead_letters_df.filter(is_pending).select(*MESSAGE_SCHEMA.names), now
    )
    repaired_df = check_constraints(
        truncate_to_limits(decoded_df.filter(F.col("poison_reason").isNull()))
    )
    with cached(repaired_df.filter(F.col("violation").isNull())) as valid_df:
        count = valid_df.count()
        result = store.append_new(valid_df, count)
        stored_df = store.possible_matches(valid_df, count, store.latest()).select(
            *POSITION_COLUMNS, "event_id", "row_id"
        )
        outcomes_df = valid_df.join(
            stored_df.filter(F.col("partition_id").isNotNull()),
            [*POSITION_COLUMNS, "event_id"],
            "left",
        ).select(
            *POSITION_COLUMNS,
            F.when(F.col("row_id").isNull(), "duplicate")
            .otherwise("inserted")
            .alias("fate"),
            F.struct(*REPAIRED_FIELDS_SCHEMA.names).alias("repair"),
        )
        pending_partitions = snapshot.select(pending_dates)
        updated_df = (
            quarantine.read(pending_partitions)
            .join(outcomes_df, list(POSITION_COLUMNS), "left")
            .withColumns(
                {
                    "outcome": F.coalesce("outcome", "fate", F.lit("dead")),
                    "repaired": F.coalesce("repaired", "repair"),
                }
            )
        )
        with quarantine.stage(updated_df, "rewrite") as staged:
            quarantine.commit_on_latest(staged, replacing=pending_partitions)
    return result


def _find_duplicate_rows(
    stored_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all but the first row per id, by insert time and row id. `kept_row_id` identifies the retained row."""
    duplicate_hashes_df = checkpoint(
        stored_df.groupBy("id_hash").count().filter(F.col("count") > 1)
    )
    candidates_df = checkpoint(
        with_id_key(
            prefilter_by_keys(
                stored_df, "id_hash", duplicate_hashes_df, duplicate_hashes_df.count()
            )
        )
    )
    first_rows_df = candidates_df.groupBy("id_key").agg(
        F.min(F.struct("created_at", "row_id"))["row_id"].alias("kept_row_id")
    )
    return salted_join(candidates_df, first_rows_df, ["id_key"], ["row_id"]).filter(
        F.col("row_id") != F.col("kept_row_id")
    )


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(
        *(
            F.map_entries(name) if dtype.startswith("map<") else name
            for name, dtype in df.dtypes
        )
    )


def _checksum(df: DataFrame) -> DataFrame:
    """Compute the row count and the sum of row hashes, independent of row order and file layout."""
    return df.agg(
        F.count("*").alias("rows"),
        F.sum(_row_hash(df).cast("decimal(20,0)")).alias("hashes"),
    )
