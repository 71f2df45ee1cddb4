"""A Parquet-backed topic for replays, backfills and deployments without a broker."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import timestamp_literal, utc_date
from logweir.operators.encoding import correlation_id
from logweir.operators.layout import increasing_ids
from logweir.operators.routing import PARTITIONS, partition_for
from logweir.schemas import DATE, MESSAGE_SCHEMA, build_schema
from logweir.sources.table import BatchId, Table, Version, retry_on_conflict


class Topic(Table):
    """Message table partitioned by enqueue date, with `partitions` logical topic partitions.

    Positions are monotonically increasing but not consecutive.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = PARTITIONS):
        super().__init__(
            spark,
            path,
            build_schema(MESSAGE_SCHEMA, enqueue_date=DATE),
            ["enqueue_date"],
        )
        self.partitions = partitions

    def messages(self, version: Version | None = None) -> DataFrame:
        return self.read(version).select(*MESSAGE_SCHEMA.names)

    def import_messages(self, messages: DataFrame) -> "Topic":
        """Bulk load `messages` into an empty topic, preserving their positions."""
        if self.latest().folders:
            raise ValueError(f"{self.path} already holds messages")
        self.append(_add_enqueue_date(messages))
        return self

    def send(
        self,
        envelopes: DataFrame,
        count: int,
        now: datetime | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Atomically append encoded events in input order, in a single pass without a shuffle.

        `count` is an upper bound on the number of events. Events are routed by `broker_key`; unkeyed events from
        the same flush go to the same partition. A replay of the writer's most recent `batch` is skipped.
        """

        def try_append() -> None:
            base = self.merge_small_folders()
            if batch and base.batches.get(batch.query) == batch.number:
                return
            messages = envelopes.withColumns(
                {
                    "partition_id": partition_for(
                        "broker_key", correlation_id(), self.partitions
                    ),
                    "sequence_number": increasing_ids(self._last_sequence(base), count),
                    "enqueued_at": timestamp_literal(now),
                }
            )
            write_metrics = Observation()
            messages = messages.observe(
                write_metrics, F.max("sequence_number").alias("last_sequence")
            )
            with self.stage(
                _add_enqueue_date(
                    messages.withColumn("broker_offset", F.col("sequence_number"))
                )
            ) as staged:
                if staged.folders:
                    self.commit(staged, base, batch=batch, notes=write_metrics.get)

        if count:
            retry_on_conflict(try_append)

    def _last_sequence(self, version: Version) -> int:
        if version.folders and "last_sequence" not in version.notes:
            return (
                self.read(version)
                .agg(F.max(F.greatest("sequence_number", "broker_offset")))
                .first()[0]
            )
        return version.notes.get("last_sequence", -1)


def _add_enqueue_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("enqueue_date", utc_date("enqueued_at"))
