"""Queries that validate API requests and batch, route and publish their events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import DAY, bucket_start, timestamp_literal
from logweir.jobs.publish import (
    Publisher,
    ingest_requests,
    republish,
    with_flush_columns,
    with_request_origin,
)
from logweir.operators import batching, encoding, requests, routing
from logweir.operators.decoding import decode_messages
from logweir.plans.snapshot import Snapshot
from logweir.reports.duplicates import find_client_retries
from logweir.schemas import PAYLOAD_COLUMNS
from logweir.sources.kafka import from_kafka
from logweir.sources.sinks import RecordingSink
from logweir.sources.topic import Topic

_EVENT_KEY_COLUMNS = ("request_id", "event_pos")


def _load_parsed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.parse_requests(Snapshot(spark, folder)["ingest_requests"])


def _load_batched_events(spark: SparkSession, folder: str) -> DataFrame:
    requests_df = Snapshot(spark, folder)["ingest_requests"]
    return batching.assign_batches(requests.parse_requests(requests_df), requests_df)


def _decode_broker_records(
    records_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Add placeholder broker metadata to captured records and decode them as a consumer would."""
    kafka_df = records_df.withColumns(
        {
            "partition": F.lit(0),
            "offset": F.xxhash64("value"),
            "timestamp": timestamp_literal(),
        }
    )
    decoded_df = decode_messages(from_kafka(kafka_df, "send_no", *passthrough_columns))
    return decoded_df.withColumns(
        {
            "correlation_id": encoding.correlation_id(),
            "size_bytes": encoding.record_bytes(),
        }
    )


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's HTTP status and accepted event count."""
    return requests.request_outcomes(_load_parsed_requests(spark, folder))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events from well-formed requests, with their rejection reason and queued flag."""
    events_df = requests.validate_events(_load_parsed_requests(spark, folder))
    return events_df.select(
        *_EVENT_KEY_COLUMNS, *requests.EVENT_FIELDS, "reject_reason", "queued"
    )


def ingest_single(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each accepted single-event request to an event."""
    return requests.ingest_single(Snapshot(spark, folder)["ingest_requests"]).select(
        *_EVENT_KEY_COLUMNS, "event_id", *PAYLOAD_COLUMNS
    )


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted events from batch requests, with their position in the request."""
    return requests.ingest_batch(Snapshot(spark, folder)["ingest_requests"]).select(
        *_EVENT_KEY_COLUMNS, "event_id", *PAYLOAD_COLUMNS
    )


def apply_request_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted event's source and level after applying the API defaults."""
    return requests.get_accepted_events(_load_parsed_requests(spark, folder)).select(
        *_EVENT_KEY_COLUMNS, "source", "level"
    )


def stamp_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID and timestamp that the API assigns to each accepted event."""
    accepted_df = requests.get_accepted_events(_load_parsed_requests(spark, folder))
    return requests.assign_event_id_and_time(accepted_df).select(
        *_EVENT_KEY_COLUMNS, "event_id", "event_ts"
    )


def client_retry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests retried by a client within a minute. The store cannot deduplicate their events."""
    return find_client_retries(Snapshot(spark, folder)["ingest_requests"])


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each accepted event to a flush batch and a position within it."""
    return _load_batched_events(spark, folder).select(
        *_EVENT_KEY_COLUMNS,
        *batching.FLUSH_KEYS,
        "slot",
        "batch_size",
        "correlation_id",
    )


def publish_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the publish results for each flush batch."""
    # A request's events are contiguous, so counting its first event in the batch avoids a distinct count.
    request_count = F.count_if((F.col("event_pos") == 0) | (F.col("slot") == 0))
    return encoding.summarize_publish_results(
        _load_batched_events(spark, folder), batching.FLUSH_KEYS, requests=request_count
    )


def pack_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Assign messages to send batches by splitting each flush at the broker's byte limit."""
    return batching.pack_by_size(Snapshot(spark, folder)["topic_messages"])


def encode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each stored event as a message envelope."""
    envelopes_df = encoding.encode_envelopes(
        with_flush_columns(Snapshot(spark, folder)["event_logs"])
    )
    return envelopes_df.select(
        "row_id", encoding.correlation_id().alias("correlation_id"), "body"
    )


def route_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write stored events to partitions by key, preserving per-key order, and return the assignments."""
    snapshot = Snapshot(spark, folder)
    routed_df = routing.route_by_key(snapshot["event_logs"])
    path = f"{snapshot.work}/routed"
    routed_df.sortWithinPartitions(
        "target_partition", "partition_pos"
    ).write.partitionBy("target_partition").parquet(path)
    written_df = spark.read.schema(routed_df.schema).parquet(path)
    return written_df.select(
        "row_id", "partition_key", "target_partition", "key_order", "partition_pos"
    )


def route_round_robin(spark: SparkSession, folder: str) -> DataFrame:
    """Assign accepted events to partitions using round-robin routing per API instance."""
    requests_df = Snapshot(spark, folder)["ingest_requests"]
    routed_df = routing.route_round_robin(
        requests.parse_requests(requests_df), requests_df
    )
    return routed_df.select(
        *_EVENT_KEY_COLUMNS, "api_instance", "turn", "target_partition"
    )


def ingest_requests_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all requests and return the events read back from the topic."""
    snapshot = Snapshot(spark, folder)
    publisher = ingest_requests(
        spark,
        snapshot.path("ingest_requests"),
        f"{snapshot.work}/topic",
        now=snapshot.now,
    )
    published_df = with_request_origin(
        decode_messages(publisher.sink.messages(), snapshot.now)
    )
    return published_df.select(
        *_EVENT_KEY_COLUMNS,
        encoding.correlation_id().alias("correlation_id"),
        "event_id",
        *PAYLOAD_COLUMNS,
    )


def publish_requests_to_broker(spark: SparkSession, folder: str) -> DataFrame:
    """Publish requests to a broker sink in three loads and return the records it received.

    The first load covers requests before today, the second covers all requests, and the third replays them all.
    """
    snapshot = Snapshot(spark, folder)
    requests_df = snapshot["ingest_requests"]
    received_dfs = []
    before_today_df = requests_df.filter(
        F.col("received_at") < bucket_start(timestamp_literal(snapshot.now), DAY)
    )
    for load_no, input_df in enumerate([before_today_df, requests_df, requests_df], 1):
        sink = RecordingSink(spark, f"{snapshot.work}/load_{load_no}")
        Publisher(spark, sink, f"{snapshot.work}/audit", report_flushes=True).load(
            input_df
        )
        received_dfs.append(sink.records.read().withColumn("load_no", F.lit(load_no)))
    return with_request_origin(
        _decode_broker_records(reduce(DataFrame.union, received_dfs), "load_no")
    ).select(
        *_EVENT_KEY_COLUMNS,
        "load_no",
        "correlation_id",
        "send_no",
        "size_bytes",
        "broker_key",
        "event_id",
        *PAYLOAD_COLUMNS,
    )


def republish_stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Republish stored events and return each written message with its decoded fields."""
    snapshot = Snapshot(spark, folder)
    topic = Topic(spark, f"{snapshot.work}/topic")
    republish(snapshot["event_logs"], topic, now=snapshot.now)
    return decode_messages(topic.messages(), snapshot.now).select(
        encoding.message_property("RowId").cast("long").alias("row_id"),
        encoding.correlation_id().alias("correlation_id"),
        "body",
        "event_id",
        *PAYLOAD_COLUMNS,
    )


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish stored events to a broker sink by partition key and return the records it received."""
    snapshot = Snapshot(spark, folder)
    sink = RecordingSink(spark, f"{snapshot.work}/records")
    republish(snapshot["event_logs"], sink, route_by_key=True)
    row_id = encoding.message_property("RowId").cast("long").alias("row_id")
    return _decode_broker_records(sink.records.read()).select(
        row_id, "correlation_id", "send_no", "broker_key", "event_id", *PAYLOAD_COLUMNS
    )
