"""Test message decoding and column constraints. The corrupted bodies are synthetic test data."""

from datetime import UTC, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.operators.constraints import check_constraints, truncate_to_limits
from logweir.operators.decoding import decode_messages
from logweir.operators.encoding import encode_envelopes
from logweir.plans.snapshot import NOW
from logweir.schemas import EVENT_LOG_SCHEMA, MESSAGE_SCHEMA, PAYLOAD_COLUMNS
from logweir.sources import kafka
from logweir.sources.sinks import to_broker_records
from tests.support import (
    OVERSIZED_JSON_MEMBERS,
    T0,
    make_dataframe,
    log_row,
    make_message,
    collect_single_row,
    collect_sorted_rows,
)


def decode_bodies(spark, bodies, *columns: str, **options) -> list[tuple]:
    messages = [
        make_message(7, body, partition=n, broker_key="k")
        for n, body in enumerate(bodies)
    ]
    decoded_df = decode_messages(
        make_dataframe(spark, MESSAGE_SCHEMA, messages), NOW, **options
    )
    return [
        row[1:] for row in collect_sorted_rows(decoded_df, "partition_id", *columns)
    ]


def test_decodes_valid_oversized_json(spark):
    bodies = [
        f'{{"id":"x","id":"a","partitionKey":null,{member}}}'
        for member in OVERSIZED_JSON_MEMBERS
    ]
    expected_messages = ["", "", "", "é" + "m" * 20_000_001]
    result = decode_bodies(
        spark, bodies, "poison_reason", "event_id", "partition_key", "message"
    )
    assert result == [(None, "a", None, message) for message in expected_messages]


def test_validation_rules_apply_to_oversized_json(spark):
    nested, long_number, *_ = OVERSIZED_JSON_MEMBERS
    cases = {
        f'{{"source":"{"s" * 2_000}","level":0,{long_number}}}': "wrong_type",
        f'{{"id":null,{nested}}}': "blank_id",
        f"[{{{nested}}}]": "not_object",
        f"{{{nested}}} x": "malformed_json",
        f"{{{nested}": "malformed_json",
        f"{{{nested}}}".replace('"]"', "01"): "malformed_json",
        f'{{"a":NaN,{long_number}}}': "malformed_json",
        f'{{"a":"\t",{long_number}}}': "malformed_json",
    }
    assert decode_bodies(spark, cases, "poison_reason") == [
        (reason,) for reason in cases.values()
    ]


def test_poison_reasons(spark):
    cases = {
        None: "blank_body",
        "\t ": "blank_body",
        "{bad": "malformed_json",
        "{'id':'a'}": "malformed_json",
        '{"id":"a",}': "malformed_json",
        '{"id":"a"} x': "malformed_json",
        '{"id":"a"}]': "malformed_json",
        '{"id":"a"},0]': "malformed_json",
        "[1]": "not_object",
        "null": "not_object",
        '{"id":null,"Id":"b"}': "blank_id",
        '{"id":" ","level":5}': "blank_id",
        '{"id":5}': "wrong_type",
        '{"id":"a","partitionKey":{}}': "wrong_type",
        '{"id":"a","source":"s","Source":5}': None,
        '{"id":5,"id":"a","timestamp":5}': None,
        ' {"ID":5}\n': None,
    }
    assert decode_bodies(spark, cases, "poison_reason") == [
        (reason,) for reason in cases.values()
    ]


def test_distinguishes_missing_and_null_fields(spark):
    bodies = [
        "{}",
        {
            "id": "a",
            "Id": "b",
            "source": None,
            "Source": "s",
            "Level": "",
            "partitionKey": None,
        },
    ]
    assert decode_bodies(spark, bodies, "event_id", *PAYLOAD_COLUMNS) == [
        ("k_7_700", "Unknown", "INFO", "", "k", NOW),
        ("a", "Unknown", "", "", None, NOW),
    ]


def test_qualified_fallback_ids_are_unique_across_partitions(spark):
    assert decode_bodies(spark, ["{}", "{}"], "event_id", qualify_fallback=True) == [
        ("k_7_700_0",),
        ("k_7_700_1",),
    ]


def test_timestamp_formats(spark):
    valid = {
        "2026-02-13T12:00:00+02:00": T0,
        "2026-02-13 10:00:00": T0,
        "02/13/2026 10:00:00": T0,
        "2026-02-13T10:00:00.9999999Z": T0.replace(microsecond=999_999),
        "2026-02-13": T0.replace(hour=0),
    }
    invalid = [
        "2026",
        "2026-02-30",
        "2026-02-13 ",
        "2026-02-13T10:00:00+15:00",
        "٢٠٢٦-02-13",
        "now",
        None,
        1770976800,
    ]
    bodies = [{"timestamp": value} for value in [*valid, *invalid]] + [{}]
    expected = (
        [(timestamp, "parsed") for timestamp in valid.values()]
        + [(NOW, "invalid")] * len(invalid)
        + [(NOW, "missing")]
    )
    assert decode_bodies(spark, bodies, "event_ts", "time_origin") == expected


def test_length_limits_count_utf16_units_and_required_columns_reject_null(spark):
    rows = [
        log_row(1, source="é" * 100),
        log_row(2, source="x" * 100 + " "),
        log_row(3, source="😀" * 51, level="x" * 51),
        log_row(4, level=None),
        log_row(5, message=None),
    ]
    checked_df = check_constraints(make_dataframe(spark, EVENT_LOG_SCHEMA, rows))
    assert collect_sorted_rows(
        checked_df, "row_id", "violation", "actual_length", "max_length", "violations"
    ) == [
        (1, None, None, None, 0),
        (2, "source", 101, 100, 1),
        (3, "source", 102, 100, 2),
        (4, "level", None, 50, 1),
        (5, "message", None, None, 1),
    ]


def test_truncation_preserves_surrogate_pairs_and_event_id(spark):
    oversized_row = log_row(
        1, event_id="i" * 300, source="a" + "😀" * 60, level="x" * 51
    )
    truncated = collect_sorted_rows(
        truncate_to_limits(make_dataframe(spark, EVENT_LOG_SCHEMA, [oversized_row])),
        "event_id",
        "source",
        "level",
        "partition_key",
    )
    assert truncated == [("i" * 300, "a" + "😀" * 49, "x" * 50, None)]


EVENT_STRATEGY = st.fixed_dictionaries(
    {
        "event_id": st.text().map("id{}".format),
        "source": st.text(),
        "level": st.text(),
        "message": st.text(),
        "partition_key": st.none() | st.text(),
        "event_ts": st.datetimes(timezones=st.just(UTC)),
    }
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(EVENT_STRATEGY, min_size=30, max_size=60))
def test_events_round_trip_through_kafka_record_format(spark, rows):
    events_df = make_dataframe(spark, EVENT_LOG_SCHEMA, rows).withColumn(
        "correlation_id", F.lit("flush")
    )
    kafka_df = to_broker_records(
        encode_envelopes(events_df, route_by_key=True)
    ).withColumns(
        {
            "partition": F.lit(0),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.lit(T0),
        }
    )
    decoded_df = decode_messages(kafka.from_kafka(kafka_df), NOW).filter(
        F.col("properties.CorrelationId") == "flush"
    )
    assert collect_sorted_rows(
        decoded_df, "event_id", *PAYLOAD_COLUMNS
    ) == collect_sorted_rows(events_df, "event_id", *PAYLOAD_COLUMNS)


def test_duplicate_kafka_header_keeps_last_value(spark):
    headers = [("a", b"1"), ("b", None), ("a", b"2")]
    schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp, "
    )
    schema += "headers array<struct<key: string, value: binary>>"
    messages_df = kafka.from_kafka(
        spark.createDataFrame([(None, b"{}", 3, 9, T0, headers)], schema)
    )
    assert messages_df.dtypes == make_dataframe(spark, MESSAGE_SCHEMA, []).dtypes
    assert dict(collect_single_row(messages_df)["properties"]) == {"a": "2", "b": None}


def make_messages_with_headers(spark, *header_lists):
    schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp, "
    )
    schema += "headers array<struct<key: string, value: binary>>"
    records = [
        (None, b"{}", 0, offset, T0, headers)
        for offset, headers in enumerate(header_lists)
    ]
    return kafka.from_kafka(spark.createDataFrame(records, schema))


def test_tolerates_missing_null_key_and_non_utf8_kafka_headers(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    cases = [
        (None, None),
        ([], {}),
        ([None, ("a", b"1")], {"a": b"1"}),
        ([("a", b"1"), (None, b"2"), ("b", b"3")], {"b": b"3"}),
        ([("a", b"1"), ("a", None)], {"a": None}),
        ([("a", None), ("A", b"\xff"), ("", b"")], {"a": None, "A": b"\xff", "": b""}),
    ]
    messages_df = make_messages_with_headers(
        spark, *(headers for headers, _ in cases)
    ).orderBy("sequence_number")
    rows = messages_df.select(F.col("properties").cast("map<string,binary>")).collect()
    assert [row.properties for row in rows] == [properties for _, properties in cases]


def test_kafka_header_filter_runs_only_in_conditional_branch(spark):
    plan = (
        make_messages_with_headers(spark, [("a", b"1")])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("lambdafunction(") == plan.count("THEN filter(headers") == 1


def test_kafka_source_starts_from_timestamp_or_earliest_offset():
    assert kafka.source_options("broker", "logs", 10)["startingOffsets"] == "earliest"
    assert (
        kafka.source_options("broker", "logs", 10, datetime(1970, 1, 1, 0, 1))[
            "startingTimestamp"
        ]
        == "60000"
    )
