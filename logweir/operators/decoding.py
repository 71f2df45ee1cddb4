"""Permissive decoding of topic messages into records.

Every step is a projection, so decoding works on both batch and streaming DataFrames, keeps one row per delivery
and parses each body once. Unparseable messages are flagged as poison and never fail the job.
"""

from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.documents import (
    is_well_formed,
    is_wrong_type,
    extract_object_fields,
    parse_framed,
    string_value,
)
from logweir.functions.text import is_blank
from logweir.functions.times import timestamp_literal, parse_time
from logweir.operators.constraints import check_constraints
from logweir.operators.hints import computed_once, repartition_if_small
from logweir.schemas import POSITION_COLUMNS
from logweir.session import configure_session

# Accepted JSON keys for each body field. The first key present takes precedence, even if its value is null.
BODY_FIELD_ALIASES = {
    "event_id": ("id", "Id"),
    "source": ("source", "Source"),
    "level": ("level", "Level"),
    "message": ("message", "Message"),
    "partition_key": ("partitionKey", "PartitionKey"),
    "event_ts": ("timestamp", "Timestamp"),
}

# Defaults that the consumer applies to null or missing fields.
RECORD_DEFAULTS = {"source": "Unknown", "level": "INFO", "message": ""}

POISON = "poison"
REJECTED = "rejected"
STORABLE = "storable"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each body, adding `poison_reason` and the intermediate columns used by the other decoding steps.

    The reason is the first match among "blank_body", "malformed_json", "not_object", "blank_id" and
    "wrong_type". A missing id or an invalid timestamp does not make a message poison.
    """
    configure_session(messages.sparkSession)
    document, fields, poison_reason = _build_parsing_expressions()
    return (
        repartition_if_small(messages, *POSITION_COLUMNS)
        .transform(parse_framed, "body")
        .withColumn("_object", document)
        .withColumns(fields)
        .select(*messages.columns, *fields, poison_reason.alias("poison_reason"))
        .transform(computed_once, *fields, "poison_reason")
    )


def resolve_event_id(parsed: DataFrame, qualify_fallback: bool = False) -> DataFrame:
    """Add `event_id` from the body, falling back to `<broker key or "none">_<sequence>_<offset>` if it is missing.

    Fallback ids can collide across partitions. `qualify_fallback` appends the partition id to prevent this,
    but the resulting ids will not match unqualified ones that are already stored.
    """
    parts = [
        F.coalesce("broker_key", F.lit("none")),
        "sequence_number",
        "broker_offset",
    ]
    fallback_id = F.concat_ws(
        "_", *parts, *(["partition_id"] if qualify_fallback else [])
    )
    return parsed.withColumns(
        {
            "event_id": F.when(
                _has_field("event_id"), _field_text("event_id")
            ).otherwise(fallback_id),
            "id_origin": F.when(_has_field("event_id"), "body").otherwise("broker"),
        }
    )


def decode_fields(parsed: DataFrame) -> DataFrame:
    """Add the text fields. A missing partition key falls back to the broker key, but an explicit null does not."""
    fields = {
        field: F.coalesce(_field_text(field), F.lit(default))
        for field, default in RECORD_DEFAULTS.items()
    }
    partition_key = F.when(
        _has_field("partition_key"), _field_text("partition_key")
    ).otherwise(F.col("broker_key"))
    return parsed.withColumns({**fields, "partition_key": partition_key})


def resolve_event_time(parsed: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `event_ts` and `time_origin` ("parsed", "missing" or "invalid"). The last two fall back to `now`."""
    event_ts = F.col("event_ts")
    origin = (
        F.when(event_ts.isNotNull(), "parsed")
        .when(_has_field("event_ts"), "invalid")
        .otherwise("missing")
    )
    # In streaming, current_timestamp() is the micro-batch timestamp, which stays the same when the batch is replayed.
    fallback_ts = (
        F.current_timestamp()
        if now is None and parsed.isStreaming
        else timestamp_literal(now)
    )
    return parsed.withColumn(
        "event_ts", parse_time(_field_text("event_ts"))
    ).withColumns(
        {"event_ts": F.coalesce(event_ts, fallback_ts), "time_origin": origin}
    )


def decode_messages(
    messages: DataFrame, now: datetime | None = None, qualify_fallback: bool = False
) -> DataFrame:
    """Add `poison_reason` and the record fields to the broker columns. Record fields are undefined for poison rows."""
    parsed = parse_messages(messages)
    return (
        resolve_event_id(parsed, qualify_fallback)
        .transform(decode_fields)
        .transform(resolve_event_time, now)
        .drop(
            *(
                f"{prefix}_{field}"
                for prefix in ("_text", "_has")
                for field in BODY_FIELD_ALIASES
            )
        )
    )


def get_readable_records(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the decoded deliveries, excluding poison messages."""
    return decode_messages(messages, now).filter(F.col("poison_reason").isNull())


def validate_messages(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    """Decode messages, check the store's constraints and add a `verdict` per delivery: poison, rejected or storable."""
    verdict = (
        F.when(F.col("poison_reason").isNotNull(), POISON)
        .when(F.col("violation").isNotNull(), REJECTED)
        .otherwise(STORABLE)
    )
    return computed_once(
        check_constraints(decode_messages(messages, now)).withColumn(
            "verdict", verdict
        ),
        "verdict",
    )


def is_storable() -> Column:
    return F.col("verdict") == STORABLE


def get_storable_records(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the decoded deliveries that pass validation, including duplicates."""
    return validate_messages(messages, now).filter(is_storable())


@cache
def _build_parsing_expressions() -> tuple[Column, dict[str, Column], Column]:
    """Build the parsing expressions. Cached per process, because this takes several hundred JVM calls."""
    aliases = {
        f"{field}_{rank}": name
        for field, names in BODY_FIELD_ALIASES.items()
        for rank, name in enumerate(names)
    }
    values = {
        field: F.coalesce(f"_object.{field}_0", f"_object.{field}_1")
        for field in BODY_FIELD_ALIASES
    }
    text_columns = {
        f"_text_{field}": string_value(value) for field, value in values.items()
    }
    presence_flags = {
        f"_has_{field}": value.isNotNull() for field, value in values.items()
    }
    type_errors = (
        is_wrong_type(values[field], _field_text(field))
        for field in BODY_FIELD_ALIASES
        if field != "event_ts"
    )
    poison_reason = (
        F.when(
            ~is_well_formed("_frame", "body"),
            F.when(is_blank("body"), "blank_body").otherwise("malformed_json"),
        )
        .when(F.col("_object").isNull(), "not_object")
        .when(F.is_variant_null(values["event_id"]), "blank_id")
        .when(
            _field_text("event_id").isNotNull() & is_blank(_field_text("event_id")),
            "blank_id",
        )
        .when(reduce(or_, type_errors), "wrong_type")
    )
    return (
        extract_object_fields("_frame", "$[0]", **aliases),
        text_columns | presence_flags,
        poison_reason,
    )


def _field_text(field: str) -> Column:
    return F.col(f"_text_{field}")


def _has_field(field: str) -> Column:
    return F.col(f"_has_{field}")
