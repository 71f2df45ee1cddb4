"""Explicit schemas for all of the library's inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A request to the ingestion API. `endpoint` is "single" or "batch", and `body` is raw JSON.
REQUEST_SCHEMA = build_schema(
    request_id=LONG,
    api_instance=STRING,
    endpoint=STRING,
    received_at=TIMESTAMP,
    body=STRING,
)

# A message delivered from the topic. Rows with the same partition and sequence number are duplicates.
MESSAGE_SCHEMA = build_schema(
    partition_id=LONG,
    sequence_number=LONG,
    broker_offset=LONG,
    broker_key=STRING,
    enqueued_at=TIMESTAMP,
    properties=MapType(STRING, STRING),
    body=STRING,
)

# A stored event with timestamps from the producer (`event_ts`), broker (`enqueued_at`) and store (`created_at`).
EVENT_LOG_SCHEMA = build_schema(
    row_id=LONG,
    event_id=STRING,
    source=STRING,
    level=STRING,
    message=STRING,
    partition_key=STRING,
    event_ts=TIMESTAMP,
    enqueued_at=TIMESTAMP,
    created_at=TIMESTAMP,
    sequence_number=LONG,
)

# The store's schema before business ids and broker metadata were added.
LEGACY_LOG_SCHEMA = build_schema(
    row_id=LONG,
    source=STRING,
    level=STRING,
    message=STRING,
    partition_key=STRING,
    event_ts=TIMESTAMP,
    created_at=TIMESTAMP,
)

# One attempt by a consumer to process an inclusive range of sequence numbers in one partition.
CONSUMER_BATCH_SCHEMA = build_schema(
    batch_id=LONG,
    consumer_group=STRING,
    partition_id=LONG,
    worker=STRING,
    first_sequence=LONG,
    last_sequence=LONG,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    checkpointed=BOOLEAN,
)

# A consumer worker heartbeat, sent at startup and then at least once a minute.
WORKER_HEARTBEAT_SCHEMA = build_schema(
    heartbeat_id=LONG, consumer_group=STRING, worker=STRING, seen_at=TIMESTAMP
)

# A load test run. `sources` lists the source tags of the events it sent.
LOAD_RUN_SCHEMA = build_schema(
    run_id=STRING,
    test_type=STRING,
    sources=ArrayType(STRING),
    started_at=TIMESTAMP,
    duration_s=INT,
    reported_at=TIMESTAMP,
    store_tier=STRING,
)

# A request recorded by the load client. Latency and status are null if it raised an exception.
REQUEST_SAMPLE_SCHEMA = build_schema(
    sample_id=LONG,
    run_id=STRING,
    endpoint=STRING,
    started_at=TIMESTAMP,
    n_events=LONG,
    latency_ms=LONG,
    status=INT,
)

# A utilisation reading for a pool of machines.
METRIC_SAMPLE_SCHEMA = build_schema(
    resource=STRING, tier=STRING, metric=STRING, sampled_at=TIMESTAMP, pct=DOUBLE
)

# The unique key of a message, and the sort order that decides which duplicate of an event is kept.
POSITION_COLUMNS = ("partition_id", "sequence_number")
ARRIVAL_ORDER_COLUMNS = ("enqueued_at", *POSITION_COLUMNS)

# The event payload, and the eight fields of a decoded record that are written to the store.
PAYLOAD_COLUMNS = ("source", "level", "message", "partition_key", "event_ts")
RECORD_COLUMNS = ("event_id", *PAYLOAD_COLUMNS, "enqueued_at", "sequence_number")
