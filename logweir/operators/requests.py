"""Parse raw API requests into validated events.

Each request is validated as a whole before its events array is exploded, so validation needs no shuffle.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.documents import (
    is_well_formed,
    is_wrong_type,
    extract_object_fields,
    parse_framed,
    normalize_key_case,
    string_value,
)
from logweir.functions.text import deterministic_uuid, is_blank
from logweir.operators.hints import computed_once, repartition_if_small
from logweir.session import configure_session

# Maps each event column to its JSON field name in a request. Field names are case-insensitive.
EVENT_FIELDS = {
    "source": "source",
    "level": "level",
    "message": "message",
    "partition_key": "partitionKey",
}

# API defaults for null or missing fields. Empty strings are preserved.
REQUEST_DEFAULTS = {"source": "API", "level": "INFO", "message": ""}

ACCEPTED = 202
BAD_REQUEST = 400
SERVER_ERROR = 500


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace each request's `body` with its parsed `events`, HTTP `status` and `accepted` event count.

    The first matching rule applies:

    - A body that cannot be deserialized returns 400 and null `events`. This covers anything other than a single
      strict JSON object, a batch without events, a null message, or a value of the wrong type.
    - A null element returns 500 before any event is queued.
    - A single-event request with a blank message returns 400.
    - Any other blank message or source returns 500, and only the preceding events are accepted.
    - Otherwise, all events are accepted with 202.
    """
    configure_session(requests.sparkSession)
    events = F.col("events")
    reasons = F.col("events.reject_reason")
    is_parsable = (F.size("_events") > 0) & F.forall("_events", _is_parsable)
    first_rejected = F.array_position(
        F.transform(reasons, lambda reason: reason.isNotNull()), True
    )
    status = (
        F.when(events.isNull(), BAD_REQUEST)
        .when(~_is_batch() & (reasons[0] == "blank_message"), BAD_REQUEST)
        .when(first_rejected > 0, SERVER_ERROR)
        .otherwise(ACCEPTED)
    )
    accepted_count = (
        F.when(events.isNull() | F.array_contains(reasons, "null_event"), 0)
        .when(first_rejected > 0, first_rejected - 1)
        .otherwise(F.size(events))
    )
    return (
        repartition_if_small(requests, "request_id")
        .withColumn(
            "body", normalize_key_case("body", ["events", *EVENT_FIELDS.values()])
        )
        .transform(parse_framed, "body")
        .withColumn("_events", _parse_events(F.col("_frame"), F.col("body")))
        .withColumn(
            "events", F.when(is_parsable, F.transform("_events", _with_reject_reason))
        )
        .drop("body", "_frame", "_long_strings", "_events")
        .transform(computed_once, "events")
        .withColumns({"status": status, "accepted": accepted_count})
    )


def request_outcomes(parsed_requests: DataFrame) -> DataFrame:
    """Return one audit row per request."""
    return parsed_requests.select("request_id", "status", "accepted")


def validate_events(parsed_requests: DataFrame) -> DataFrame:
    """Explode successfully parsed requests into one row per event, with its `reject_reason` and `queued` flag.

    A valid event that was not queued was dropped because of an invalid event in the same request.
    """
    request_columns = [
        column for column in parsed_requests.columns if column != "events"
    ]
    return (
        parsed_requests.select(
            *request_columns, F.posexplode("events").alias("event_pos", "event")
        )
        .select(
            *request_columns,
            "event_pos",
            "event.*",
            (F.col("event_pos") < F.col("accepted")).alias("queued")
        )
        .transform(
            apply_request_defaults, ~F.col("reject_reason").eqNullSafe("null_event")
        )
    )


def get_accepted_events(
    parsed_requests: DataFrame, on_invalid: Literal["prefix", "skip"] = "prefix"
) -> DataFrame:
    """Return the events to publish: those before a request's first invalid event, or all valid ones with "skip"."""
    is_accepted = {"prefix": F.col("queued"), "skip": F.col("reject_reason").isNull()}[
        on_invalid
    ]
    return (
        validate_events(parsed_requests)
        .filter(is_accepted)
        .drop("reject_reason", "queued")
    )


def apply_request_defaults(events: DataFrame, where: Column | None = None) -> DataFrame:
    """Fill null fields with `REQUEST_DEFAULTS`, optionally only in rows matching `where`."""
    condition = F.lit(True) if where is None else where
    return events.withColumns(
        {
            field: F.coalesce(field, F.when(condition, default))
            for field, default in REQUEST_DEFAULTS.items()
        }
    )


def assign_event_id_and_time(events: DataFrame) -> DataFrame:
    """Assign each event's id and timestamp; clients cannot set either.

    The id is derived from the request id and event position, so the store deduplicates republished events.
    """
    return events.withColumns(
        {
            "event_id": deterministic_uuid("event", "request_id", "event_pos"),
            "event_ts": F.col("received_at"),
        }
    )


def ingest_single(requests: DataFrame) -> DataFrame:
    """Return accepted events from the single-event endpoint, with ids and timestamps assigned."""
    return assign_event_id_and_time(
        get_accepted_events(parse_requests(requests.filter(~_is_batch())))
    )


def ingest_batch(
    requests: DataFrame, on_invalid: Literal["prefix", "skip"] = "prefix"
) -> DataFrame:
    """Return accepted events from the batch endpoint, with ids and timestamps assigned."""
    return assign_event_id_and_time(
        get_accepted_events(parse_requests(requests.filter(_is_batch())), on_invalid)
    )


def _is_batch() -> Column:
    return F.col("endpoint") == "batch"


def _parse_events(frame: Column, body: Column) -> Column:
    """Parse each event in a body into a struct of an `is_null` flag, `raw` variant fields and their string values."""
    document = F.try_variant_get(frame, "$[0]", "variant")
    elements = (
        F.when(~is_well_formed(frame, body), None)
        .when(_is_batch(), F.try_variant_get(frame, "$[0].events", "array<variant>"))
        .when(~F.is_variant_null(document), F.array(document))
    )

    def extract_raw_fields(element: Column) -> Column:
        fields = extract_object_fields(element, "$", **EVENT_FIELDS)
        return F.struct(
            F.is_variant_null(element).alias("is_null"), fields.alias("raw")
        )

    def add_string_fields(event: Column) -> Column:
        string_fields = (
            string_value(event["raw"][field]).alias(field) for field in EVENT_FIELDS
        )
        return F.struct(
            event["is_null"].alias("is_null"), event["raw"].alias("raw"), *string_fields
        )

    return F.transform(F.transform(elements, extract_raw_fields), add_string_fields)


def _is_parsable(event: Column) -> Column:
    raw = event["raw"]
    matches_schema = raw.isNotNull() & ~F.is_variant_null(raw["message"])
    for field in EVENT_FIELDS:
        matches_schema &= ~is_wrong_type(raw[field], event[field])
    return event["is_null"] | matches_schema


def _with_reject_reason(event: Column) -> Column:
    reject_reason = (
        F.when(event["is_null"], "null_event")
        .when(is_blank(event["message"]), "blank_message")
        .when(event["source"].isNotNull() & is_blank(event["source"]), "blank_source")
    )
    return F.struct(
        *(event[field].alias(field) for field in EVENT_FIELDS),
        reject_reason.alias("reject_reason")
    )
