"""Serialize events into broker messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import is_blank, utf8_length

# The broker's size limit for a single send.
MAX_SEND_BYTES = 1_048_576

# Per-message overhead from the broker's framing and properties.
MESSAGE_OVERHEAD_BYTES = 240

# Maps each message body field to its event column, in serialization order.
BODY_FIELDS = {
    "Id": "event_id",
    "Timestamp": "event_ts",
    "Source": "source",
    "Level": "level",
    "Message": "message",
    "PartitionKey": "partition_key",
    "Metadata": "metadata",
}

# By default `to_json` would drop null fields and microseconds.
_BODY_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}

CORRELATION_PROPERTY = "CorrelationId"


def message_property(name: str) -> Column:
    return F.try_element_at("properties", F.lit(name))


def correlation_id() -> Column:
    """Return the id of the producer flush that a message belongs to, or null if it is not set."""
    return message_property(CORRELATION_PROPERTY)


def record_bytes(body_column: str = "body") -> Column:
    """Return the bytes that an encoded event adds to a send, including per-message overhead."""
    return utf8_length(body_column) + MESSAGE_OVERHEAD_BYTES


def send_failure_reason(max_bytes: int = MAX_SEND_BYTES) -> Column:
    """Return the reason an event cannot be published ("blank_message" or "oversize"), or null if it can."""
    return F.when(is_blank("message"), "blank_message").when(
        utf8_length("message") > max_bytes, "oversize"
    )


def encode_envelopes(
    events: DataFrame, route_by_key: bool = False, **properties: str
) -> DataFrame:
    """Add the message `body`, `properties` and `broker_key` for each event.

    The properties include the event's `correlation_id` and any `Name=column` keyword arguments. Unless
    `route_by_key` is set, `broker_key` is null, which lets the broker balance load across partitions.
    """
    if "metadata" not in events.columns:
        events = events.withColumn("metadata", F.lit(None).cast("map<string,string>"))
    properties = {CORRELATION_PROPERTY: "correlation_id", **properties}
    values = F.array(*(F.col(column).cast("string") for column in properties.values()))
    document = F.struct(
        *(F.col(column).alias(name) for name, column in BODY_FIELDS.items())
    )
    return events.withColumns(
        {
            "body": F.to_json(document, _BODY_JSON_OPTIONS),
            "properties": F.map_from_arrays(F.lit(list(properties)), values),
            "broker_key": F.when(F.lit(route_by_key), F.col("partition_key")),
        }
    )


def summarize_publish_results(
    events: DataFrame,
    group_by: Sequence[str] = ("correlation_id",),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the success and failure counts, result text and any `extra_aggs` per group (by default, per flush)."""
    is_failed = send_failure_reason().isNotNull()
    return (
        events.groupBy(*group_by)
        .agg(
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
            F.count_if(~is_failed).alias("success_count"),
            F.count_if(is_failed).alias("failure_count"),
        )
        .withColumn(
            "result_text",
            F.format_string(
                "Published %d events, %d failed", "success_count", "failure_count"
            ),
        )
    )
