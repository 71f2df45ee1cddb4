"""Deduplicated raw message tables: the quarantine and the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.functions.times import bucket_start, utc_date
from logweir.operators.hints import is_small
from logweir.schemas import (
    DATE,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from logweir.sources.table import Table, Version, retry_on_conflict

REPAIRED_FIELDS_SCHEMA = build_schema(
    event_id=STRING, source=STRING, level=STRING, partition_key=STRING
)

# `outcome` and `repaired` stay null until the message has been through a redrive.
DEAD_LETTER_SCHEMA = build_schema(
    MESSAGE_SCHEMA,
    verdict=STRING,
    reason=STRING,
    actual_length=INT,
    max_length=INT,
    violations=INT,
    outcome=STRING,
    repaired=REPAIRED_FIELDS_SCHEMA,
)

ARCHIVED_MESSAGE_SCHEMA = build_schema(
    MESSAGE_SCHEMA, window_start=TIMESTAMP, window_second=LONG
)
ARCHIVE_WINDOW_SECONDS = 300

# Maximum number of positions (16 bytes each) that an append will broadcast.
MAX_BROADCAST_POSITIONS = 2_000_000
_FOLDER_COUNT_THRESHOLD = 32


class MessageTable(Table):
    """Message table partitioned by enqueue date. Redelivered messages are deduplicated by position."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        subfolders: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            build_schema(schema, enqueue_date=DATE),
            ["enqueue_date", *subfolders],
        )

    def append_unseen(self, messages: DataFrame) -> None:
        messages = messages.withColumn("enqueue_date", utc_date("enqueued_at")).select(
            *self.schema.names
        )

        def try_append() -> None:
            base = self.merge_small_folders()
            new_messages = messages.dropDuplicates(list(POSITION_COLUMNS))
            if base.folders:
                new_messages = new_messages.join(
                    self._positions_near(messages, base),
                    list(POSITION_COLUMNS),
                    "left_anti",
                )
            with self.stage(self._arranged(new_messages)) as staged:
                self.commit(staged, base)

        retry_on_conflict(try_append)

    def _arranged(self, messages: DataFrame) -> DataFrame:
        return messages

    def _positions_near(self, messages: DataFrame, version: Version) -> DataFrame:
        """Return the stored positions that may also appear in `messages`.

        Duplicates have the same enqueue time, so the scan can be pruned to the time range of `messages`.
        """
        # Check the folder count first, because even listing the files of a table with a long history is slow.
        if len(version.folders) <= _FOLDER_COUNT_THRESHOLD and is_small(
            all_positions := self.scan(version).select(*POSITION_COLUMNS)
        ):
            return F.broadcast(all_positions)
        enqueued_micros = F.unix_micros("enqueued_at")
        count, dates, min_micros, max_micros = messages.agg(
            F.count("*"),
            F.collect_set(F.col("enqueue_date").cast("string")),
            F.min(enqueued_micros),
            F.max(enqueued_micros),
        ).first()
        in_time_range = F.col("enqueued_at").between(
            F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
        )
        positions = (
            self.read(version.select(dates))
            .filter(in_time_range)
            .select(*POSITION_COLUMNS)
        )
        if count > MAX_BROADCAST_POSITIONS:
            return positions
        return positions.join(
            F.broadcast(messages.select(*POSITION_COLUMNS)),
            list(POSITION_COLUMNS),
            "left_semi",
        )


class Quarantine(MessageTable):
    """Dead-letter table for messages that cannot be stored, with their raw body and failure reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DEAD_LETTER_SCHEMA)

    def add(self, invalid_messages: DataFrame) -> None:
        """Append messages that validation classified as poison or rejected."""
        is_decodable = F.col("poison_reason").isNull()
        violation_cols = {
            name: F.when(is_decodable, F.col(name))
            for name in ("actual_length", "max_length", "violations")
        }
        redrive_cols = {
            "outcome": F.lit(None).cast(STRING),
            "repaired": F.lit(None).cast(REPAIRED_FIELDS_SCHEMA),
        }
        reason = F.coalesce("poison_reason", "violation")
        self.append_unseen(
            invalid_messages.withColumns(
                {"reason": reason, **violation_cols, **redrive_cols}
            )
        )


class Archive(MessageTable):
    """Raw messages partitioned by enqueue date and topic partition, and sorted by enqueue time window.

    `window_folders` also partitions by window, which suits topics with enough volume to fill a file per window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = ARCHIVE_WINDOW_SECONDS,
        window_folders: bool = False,
    ):
        subfolders = (
            ["partition_id", "window_second"] if window_folders else ["partition_id"]
        )
        super().__init__(spark, path, ARCHIVED_MESSAGE_SCHEMA, subfolders)
        self.window_seconds = window_seconds

    def add(self, messages: DataFrame) -> None:
        window_start = bucket_start("enqueued_at", self.window_seconds)
        self.append_unseen(
            messages.withColumns(
                {
                    "window_start": window_start,
                    "window_second": F.unix_seconds(window_start),
                }
            )
        )

    def messages(self) -> DataFrame:
        """Return the archived messages in the original topic schema."""
        return self.read().select(*MESSAGE_SCHEMA.names)

    def _arranged(self, messages: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        rebalanced_df = messages.hint("rebalance", *self.partition_by)
        return rebalanced_df.sortWithinPartitions(
            *self.partition_by, "window_start", "sequence_number"
        )
