"""Kafka source and sink. Reading and writing require Spark's Kafka connector on the classpath."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import as_utc
from logweir.operators.encoding import MAX_SEND_BYTES
from logweir.sources.sinks import BrokerSink


def from_kafka(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert Kafka records to messages, using the Kafka offset as both sequence number and broker offset.

    Kafka allows duplicate header keys; the last value for each key is kept.
    """
    header_keys = F.col("headers.key")
    deduplicated_headers = F.filter(
        "headers",
        lambda header, index: ~F.array_contains(
            F.slice(header_keys, index + 2, F.size(header_keys)), header["key"]
        ),
    )
    # Deduplication rescans the keys for each header, so apply it only to records with a duplicate or null key.
    distinct_keys = F.array_except(header_keys, F.array(F.lit(None).cast("string")))
    headers = F.when(
        F.size(distinct_keys) < F.size(header_keys), deduplicated_headers
    ).otherwise(F.col("headers"))
    entries = headers.cast("array<struct<key: string, value: string>>")
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("sequence_number"),
        F.col("offset").alias("broker_offset"),
        F.col("key").cast("string").alias("broker_key"),
        F.col("timestamp").alias("enqueued_at"),
        F.map_from_entries(entries).alias("properties"),
        F.col("value").cast("string").alias("body"),
        *passthrough_cols,
    )


def source_options(
    servers: str, topic: str, max_messages: int, start: datetime | None = None
) -> Mapping[str, str]:
    """Build Kafka source options for micro-batches of at most `max_messages`.

    `start` is ignored once a checkpoint exists.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": str(max_messages),
    }
    if start is None:
        return {**options, "startingOffsets": "earliest"}
    start_millis = round(as_utc(start).timestamp() * 1000)
    return {
        **options,
        "startingTimestamp": str(start_millis),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_messages: int = 1_000_000,
    start: datetime | None = None,
) -> DataFrame:
    """Read a Kafka topic as a message stream that any of the streaming jobs can consume."""
    options = source_options(servers, topic, max_messages, start)
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


class KafkaSink(BrokerSink):
    """Kafka sink whose maximum request size matches the byte limit used to assign `send_no`."""

    def __init__(self, servers: str, topic: str):
        self.options = {
            "kafka.bootstrap.servers": servers,
            "topic": topic,
            "kafka.max.request.size": MAX_SEND_BYTES,
        }

    def deliver(self, records: DataFrame) -> None:
        records.select("key", "value", "headers").write.save(
            format="kafka", **self.options
        )


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Parse `kafka://host:port,host:port/topic` into (servers, topic). Return None for any other location."""
    match = re.fullmatch("kafka://([^/]+)/([^/]+)", location)
    return match and match.groups()
