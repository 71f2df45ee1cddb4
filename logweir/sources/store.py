"""The event store: an append-only table that deduplicates new rows by business ID."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import folded
from logweir.functions.times import utc_date
from logweir.operators.dedup import (
    deduplicate_by_id,
    id_hash,
    id_hashes,
    prefilter_by_ids,
    new_rows_only,
    with_id_key,
)
from logweir.operators.hints import estimated_bytes
from logweir.operators.layout import assign_store_columns
from logweir.schemas import (
    DATE,
    EVENT_LOG_SCHEMA,
    LONG,
    RECORD_COLUMNS,
    STRING,
    build_schema,
)
from logweir.sources.table import StagedWrite, Table, Version, retry_on_conflict

# The event columns, plus the source topic partition and derived columns that speed up lookups.
STORED_EVENT_SCHEMA = build_schema(
    EVENT_LOG_SCHEMA,
    partition_id=LONG,
    source_key=STRING,
    level_key=STRING,
    tenant_key=STRING,
    id_hash=LONG,
    event_date=DATE,
)

# Above this size, it is cheaper to scan the narrow hash column before reading any IDs.
HASH_SEARCH_BYTES = 1 << 30


class AppendResult(NamedTuple):
    """Result of an append. `added` is the subset of the store that contains the inserted rows."""

    inserted: int = 0
    duplicates: int = 0
    added: Version = Version()


class _PendingAppend(NamedTuple):
    staged: StagedWrite
    rows: int
    last_row_id: int


class EventStore(Table):
    """Event table partitioned by event date. Supports any number of concurrent appends."""

    sort_by = ("source_key", "level_key", "tenant_key", "event_ts")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_EVENT_SCHEMA, ["event_date"])

    def import_logs(self, logs: DataFrame) -> "EventStore":
        """Bulk load `logs` into an empty store as is, preserving row IDs and duplicates."""
        base = self.latest()
        if base.folders:
            raise ValueError(f"{self.path} already holds events")
        if "partition_id" not in logs.columns:
            logs = logs.withColumn("partition_id", F.lit(None))
        with self._draft(logs) as pending:
            self._publish(pending, base)
        return self

    def append_new(
        self, records: DataFrame, count: int | None = None, now: datetime | None = None
    ) -> AppendResult:
        """Insert the first record for each ID that is not yet stored. Rows are never updated and IDs never expire.

        Cache `records`, as they are read more than once; `count` is their row count, if known. The lookup against
        the full store runs once. If a concurrent writer commits first, the staged rows are checked only against
        the rows it added.
        """
        records = records.select(*RECORD_COLUMNS, "partition_id")
        count = records.count() if count is None else count
        if count == 0:
            return AppendResult()
        base = checked_version = self.merge_small_folders()
        if base.folders:
            new_records = new_rows_only(
                records, self.possible_matches(records, count, base)
            )
        else:
            new_records = deduplicate_by_id(records)

        with ExitStack() as exit_stack:
            pending = exit_stack.enter_context(
                self._draft(
                    assign_store_columns(new_records, _last_row_id(base), count, now)
                )
            )

            def try_commit() -> Version:
                nonlocal pending, checked_version
                if pending.rows and self.latest().number > checked_version.number:
                    # A concurrent writer may have used the same row IDs. Shifting to a reserved range once
                    # prevents any further collisions.
                    row_id_offset = (
                        self._reserve_row_ids(pending, base)
                        if checked_version is base
                        else 0
                    )
                    previous_version, checked_version = checked_version, self.latest()
                    pending = self._revised(
                        pending,
                        self.appended_between(
                            previous_version.number, checked_version.number
                        ),
                        row_id_offset,
                        exit_stack,
                    )
                return self._publish(pending, checked_version)

            added = retry_on_conflict(try_commit).select(
                commits=[checked_version.number + 1]
            )
        return AppendResult(pending.rows, count - pending.rows, added)

    def possible_matches(
        self, records: DataFrame, count: int, version: Version
    ) -> DataFrame:
        """Return a superset of the stored rows whose ID appears in `records`, which has `count` rows.

        Other stored rows are not shuffled. For a large store, the hash column alone is scanned first to find the
        folders that contain any of the IDs. Most duplicates are of recent events, so few IDs need to be read.
        """
        stored_df = self.scan(version)
        candidates_df = prefilter_by_ids(stored_df, records, count)
        if estimated_bytes(stored_df) <= HASH_SEARCH_BYTES:
            return candidates_df
        hash_matches_df = candidates_df.join(id_hashes(records), "id_hash", "left_semi")
        dates, commits = hash_matches_df.agg(
            F.collect_set(F.col("event_date").cast("string")), F.collect_set("commit")
        ).first()
        return prefilter_by_ids(
            self.scan(version.select(dates, commits)), records, count
        )

    @contextmanager
    def _draft(self, df: DataFrame) -> Iterator[_PendingAppend]:
        lookup_keys = {
            "source_key": folded("source"),
            "level_key": folded("level"),
            "tenant_key": folded("partition_key"),
        }
        df = with_id_key(df).withColumns(
            {**lookup_keys, "id_hash": id_hash(), "event_date": utc_date("event_ts")}
        )
        # Collect metrics in the write stage, where Spark counts each task once even if it is retried.
        write_metrics = Observation()
        with self.stage(
            df.observe(
                write_metrics, F.count("*").alias("rows"), F.max("row_id").alias("last")
            )
        ) as staged:
            yield (
                _PendingAppend(
                    staged, write_metrics.get["rows"], write_metrics.get["last"]
                )
                if staged.folders
                else _PendingAppend(staged, 0, 0)
            )

    def _publish(self, pending: _PendingAppend, base: Version) -> Version:
        if not pending.rows:
            return base
        return self.commit(
            pending.staged,
            base,
            notes={"last_row_id": max(pending.last_row_id, _last_row_id(base))},
        )

    def _reserve_row_ids(self, pending: _PendingAppend, base: Version) -> int:
        """Reserve as many row IDs as `pending` spans above `base`, and return the offset to the reserved range."""

        def try_reserve() -> int:
            latest = self.latest()
            row_id_offset = _last_row_id(latest) - _last_row_id(base)
            self.commit_notes(
                latest, {"last_row_id": pending.last_row_id + row_id_offset}
            )
            return row_id_offset

        return retry_on_conflict(try_reserve)

    def _revised(
        self,
        pending: _PendingAppend,
        concurrent_appends: Version,
        row_id_offset: int,
        exit_stack: ExitStack,
    ) -> _PendingAppend:
        """Restage `pending`, dropping event IDs found in `concurrent_appends` and applying `row_id_offset`.

        The staged files are reused if nothing changes.
        """
        df = self.read_staged(pending.staged)
        candidates_df = prefilter_by_ids(
            self.read(concurrent_appends), df, pending.rows
        )
        if not candidates_df.isEmpty():
            df = new_rows_only(df, candidates_df)
        elif not row_id_offset:
            return pending
        return exit_stack.enter_context(
            self._draft(df.withColumn("row_id", F.col("row_id") + row_id_offset))
        )


class RemovedEvents(Table):
    """Rows removed from a store by a repair. `kept_row_id` references the retained row with the same event ID."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            build_schema(EVENT_LOG_SCHEMA, partition_id=LONG, kept_row_id=LONG),
        )


def _last_row_id(version: Version) -> int:
    return version.notes.get("last_row_id", 0)
