"""Sinks for publishing events."""

from abc import ABC, abstractmethod
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logweir.operators.batching import assign_sends
from logweir.schemas import BINARY, INT, STRING, build_schema
from logweir.sources.table import BatchId, Table

BROKER_RECORD_SCHEMA = build_schema(
    key=BINARY,
    value=BINARY,
    headers=ArrayType(build_schema(key=STRING, value=BINARY)),
    send_no=INT,
)


class Sink(Protocol):
    def send(
        self,
        envelopes: DataFrame,
        count: int,
        now: datetime | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Publish encoded events, each with the `correlation_id` of its flush and its `slot` within that flush.

        `count` is an upper bound on the number of events. Raises on failure. Sinks that track batch IDs skip a
        replay of the most recent `batch`; other sinks resend it.
        """


def to_broker_records(envelopes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert encoded events to `key`, `value` and `headers` columns. The broker assigns their positions."""
    headers = F.transform(
        F.map_entries("properties"),
        lambda entry: F.struct(
            entry["key"].alias("key"), entry["value"].cast("binary").alias("value")
        ),
    )
    return envelopes.select(
        F.col("broker_key").cast("binary").alias("key"),
        F.col("body").cast("binary").alias("value"),
        headers.alias("headers"),
        *passthrough_cols,
    )


class BrokerSink(ABC):
    """Sink with at-least-once delivery. Event IDs are stable across retries, so the store can deduplicate."""

    def send(
        self,
        envelopes: DataFrame,
        count: int,
        now: datetime | None = None,
        batch: BatchId | None = None,
    ) -> None:
        if count:
            self.deliver(to_broker_records(assign_sends(envelopes), "send_no"))

    @abstractmethod
    def deliver(self, records: DataFrame) -> None:
        """Deliver records that conform to `BROKER_RECORD_SCHEMA`.

        Records from the same flush arrive in order within a single task, with `send_no` identifying their request.
        """


class RecordingSink(BrokerSink):
    """Dry-run sink that appends to the `records` table instead of publishing to a broker."""

    def __init__(self, spark: SparkSession, path: str):
        self.records = Table(spark, path, BROKER_RECORD_SCHEMA)

    def deliver(self, records: DataFrame) -> None:
        self.records.append(records)
