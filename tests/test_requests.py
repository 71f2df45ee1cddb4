"""Tests for request validation, batching, routing and publishing. Malformed bodies are synthetic test data."""

import json
import uuid
from collections import Counter, defaultdict
from functools import partial, partialmethod

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from logweir.jobs.end_to_end import StageCounts, run_end_to_end
from logweir.jobs.publish import Publisher, republish, with_request_origin
from logweir.operators import batching, joins, ordered, requests, routing
from logweir.plans.publishing import queries
from logweir.plans.snapshot import Snapshot
from logweir.schemas import EVENT_LOG_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from logweir.sources.sinks import RecordingSink
from logweir.sources.table import BatchId
from logweir.sources.topic import Topic
from tests.support import (
    OVERSIZED_JSON_MEMBERS,
    make_dataframe,
    log_row,
    make_message,
    make_request,
    collect_sorted_rows,
)

REQUEST_CASES = [
    ("single", '{"message":"m"}', 202, 1),
    ("single", '{"MESSAGE":"m","level":""}', 202, 1),
    ("single", '{"message":" "}', 400, 0),
    ("single", "{}", 400, 0),
    ("single", "null", 400, 0),
    ("single", '{"message":"m","source":""}', 500, 0),
    ("single", '{"message":"m","level":5}', 400, 0),
    ("single", '{"message":"m"} x', 400, 0),
    ("single", '{"message":5,"Message":"m"}', 202, 1),
    ("single", '{"Message":"m","message":5}', 400, 0),
    ("batch", '{"events":[]}', 400, 0),
    ("batch", '{"message":"m"}', 400, 0),
    (
        "batch",
        '{"events":[{"message":"a"},{"message":"\\u00a0"},{"message":"c"}]}',
        500,
        1,
    ),
    ("batch", '{"events":[{"message":"a"},null]}', 500, 0),
    ("batch", '{"events":[{"message":"a"},{"message":null}]}', 400, 0),
    ("batch", '{"events":[null,7]}', 400, 0),
    ("batch", '{"\\u0045vents":[{"message":"a"},{"message":"b","id":7}]}', 202, 2),
]


def make_batch_body(*messages: str) -> dict:
    return {"events": [{"message": message} for message in messages]}


def bind_request_rows(spark, *request_rows: dict):
    return requests.parse_requests(make_dataframe(spark, REQUEST_SCHEMA, request_rows))


def test_validation_rules_return_expected_status(spark):
    parsed_df = bind_request_rows(
        spark,
        *(
            make_request(n, body, endpoint)
            for n, (endpoint, body, _, _) in enumerate(REQUEST_CASES)
        ),
    )
    assert collect_sorted_rows(requests.request_outcomes(parsed_df)) == [
        (n, *case[2:]) for n, case in enumerate(REQUEST_CASES)
    ]


def test_accepts_valid_json_regardless_of_size(spark):
    events = [f'{{"Message":"m",{member}}}' for member in OVERSIZED_JSON_MEMBERS]
    request_rows = [make_request(n, body) for n, body in enumerate(events)]
    request_rows.append(
        make_request(9, f'{{"EVENTS":[{",".join(events[:3])}]}}', "batch")
    )
    assert collect_sorted_rows(
        bind_request_rows(spark, *request_rows), "status", "accepted"
    ) == [(202, 1)] * 4 + [(202, 3)]


def test_defaults_replace_nulls_but_not_empty_strings(spark):
    parsed_df = bind_request_rows(
        spark,
        make_request(1, {"message": "m", "source": None}),
        make_request(2, {"message": "m", "level": ""}),
    )
    fields = collect_sorted_rows(
        requests.get_accepted_events(parsed_df),
        "request_id",
        "source",
        "level",
        "partition_key",
    )
    assert fields == [(1, "API", "INFO", None), (2, "API", "", None)]


def test_preserves_case_of_field_names_inside_values(spark):
    text = 'saw {"Source": 1, "LEVEL": 2}'
    parsed_df = bind_request_rows(
        spark, make_request(1, {"Message": text, "Level": "Message"})
    )
    assert collect_sorted_rows(
        requests.get_accepted_events(parsed_df), "message", "level"
    ) == [(text, "Message")]


def test_skip_mode_keeps_valid_events_after_invalid_event(spark):
    requests_df = make_dataframe(
        spark,
        REQUEST_SCHEMA,
        [make_request(1, make_batch_body("a", " ", "c"), "batch")],
    )
    assert collect_sorted_rows(requests.ingest_batch(requests_df), "message") == [
        ("a",)
    ]
    assert collect_sorted_rows(
        requests.ingest_batch(requests_df, on_invalid="skip"), "message"
    ) == [("a",), ("c",)]


def test_size_triggered_flush_does_not_reset_flush_timer(spark):
    parsed_df = bind_request_rows(
        spark,
        make_request(2, make_batch_body(*"m" * 1000), "batch", seconds=0.01),
        make_request(1, {"message": "m"}, seconds=0.099999),
        make_request(3, {"message": "m"}, seconds=0.1),
    )
    flushes_df = (
        batching.assign_batches(parsed_df)
        .groupBy("request_id", "batch_no", "batch_size", "correlation_id")
        .count()
    )
    assert collect_sorted_rows(flushes_df.drop("correlation_id")) == [
        (1, 2, 1, 1),
        (2, 0, 500, 500),
        (2, 1, 500, 500),
        (3, 0, 1, 1),
    ]
    assert flushes_df.select("correlation_id").distinct().count() == 4


def test_pack_by_size_does_not_refill_earlier_packs(spark):
    flush_properties = {"CorrelationId": "c"}
    messages = [
        make_message(n, "x" * size, properties=flush_properties)
        for n, size in enumerate([6, 6, 11, 6, 4, 1])
    ]
    packed_df = batching.pack_by_size(
        make_dataframe(spark, MESSAGE_SCHEMA, messages), max_bytes=10, overhead=0
    )
    assert [
        pack_no
        for _, pack_no in collect_sorted_rows(packed_df, "sequence_number", "pack_no")
    ] == [0, 1, None, 2, 2, 3]


def test_key_routing_is_stable_and_preserves_order(
    spark, odd_folder, everything_is_large
):
    routed_rows = queries.route_by_key(spark, odd_folder).collect()
    assert len(
        {(row.target_partition, row.partition_pos) for row in routed_rows}
    ) == len(routed_rows)
    by_key = defaultdict(list)
    for row in sorted(routed_rows, key=lambda row: row.partition_pos):
        by_key[row.partition_key].append(row)
    assert len({row.target_partition for row in by_key.pop(None)}) > 12
    for rows in by_key.values():
        assert len({row.target_partition for row in rows}) == 1
        assert [row.key_order for row in rows] == list(range(1, len(rows) + 1))


def test_keys_are_distributed_across_all_partitions(spark):
    partitions_df = spark.range(1000).select(
        routing.partition_for(F.concat(F.lit("tenant-"), "id"), "id")
    )
    partition_counts = Counter(partition for (partition,) in partitions_df.collect())
    assert (
        set(partition_counts) == set(range(24))
        and max(partition_counts.values()) < 2 * 1000 / 24
    )


def test_published_ids_are_unique_deterministic_uuids(spark, odd_folder):
    first_run, second_run = (
        collect_sorted_rows(
            queries.ingest_requests_to_topic(spark, odd_folder),
            "event_id",
            "correlation_id",
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert (
        len({uuid.UUID(event_id) for event_id, _ in first_run}) == len(first_run) > 1000
    )


def test_bodies_are_strict_json_with_nulls_and_microseconds(spark, odd_folder):
    bodies = dict(
        collect_sorted_rows(
            queries.encode_envelopes(spark, odd_folder), "row_id", "body"
        )
    )
    for row in Snapshot(spark, odd_folder)["event_logs"].toArrow().to_pylist():
        assert json.loads(bodies[row["row_id"]]) == {
            "Id": row["event_id"],
            "Timestamp": row["event_ts"].strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            "Source": row["source"],
            "Level": row["level"],
            "Message": row["message"],
            "PartitionKey": row["partition_key"],
            "Metadata": None,
        }


def test_keyed_publishing_keeps_each_key_on_one_partition_and_in_order(
    spark, odd_folder, tmp_path
):
    topic = Topic(spark, f"{tmp_path}/topic")
    by_key = defaultdict(list)
    republish(
        Snapshot(spark, odd_folder)["event_logs"].repartition(5),
        topic,
        route_by_key=True,
    )
    for row in (
        topic.messages()
        .dropna(subset="broker_key")
        .orderBy("sequence_number")
        .collect()
    ):
        by_key[row.broker_key].append((row.partition_id, int(row.properties["RowId"])))
    assert len(by_key) > 5 and all(
        sent == sorted(sent) and sent[0][0] == sent[-1][0] for sent in by_key.values()
    )


def test_sequence_numbers_and_offsets_continue_after_existing_messages(spark, tmp_path):
    topic = Topic(spark, f"{tmp_path}/topic", partitions=1).import_messages(
        make_dataframe(spark, MESSAGE_SCHEMA, [make_message(7, "{}")])
    )
    logs_df = make_dataframe(
        spark, EVENT_LOG_SCHEMA, [log_row(1), log_row(2, message="\t"), log_row(3)]
    )
    assert republish(logs_df, topic) == republish(logs_df, topic) == (2, 1)
    for position_col in ("sequence_number", "broker_offset"):
        row_ids_by_position = dict(
            collect_sorted_rows(topic.messages(), position_col, "properties.RowId")
        )
        assert list(row_ids_by_position.values()) == [None, "1", "3", "1", "3"]


def test_republishing_empty_input_writes_no_files(spark, tmp_path):
    assert republish(
        make_dataframe(spark, EVENT_LOG_SCHEMA, []), Topic(spark, f"{tmp_path}/topic")
    ) == (0, 0)
    assert not any(tmp_path.iterdir())


def test_end_to_end_pipeline_is_idempotent(spark, tmp_path):
    request_rows = [
        make_request(1, make_batch_body("a", "a", "z" * 1_048_577), "batch"),
        make_request(2, {"message": "m", "level": "x" * 51}),
    ]
    make_dataframe(spark, REQUEST_SCHEMA, request_rows).write.parquet(
        f"{tmp_path}/requests"
    )
    paths = [
        f"{tmp_path}/{name}" for name in ("requests", "topic", "store", "quarantine")
    ]
    counts = StageCounts(
        requests=2,
        accepted=4,
        oversize=1,
        published=3,
        quarantined=1,
        duplicates=0,
        stored=2,
    )
    assert run_end_to_end(spark, *paths) == counts
    assert run_end_to_end(spark, *paths) == counts._replace(duplicates=2, stored=0)


def fail(*_, **__):
    raise OSError("the job is cut short here")


@pytest.mark.parametrize(("part", "step"), [("sink", "send"), ("audit", "commit")])
@pytest.mark.parametrize("streamed", [True, False])
def test_retry_completes_partial_publish(
    spark, tmp_path, monkeypatch, part, step, streamed
):
    publisher = Publisher.to_topic(spark, f"{tmp_path}/topic")
    requests_df = make_dataframe(
        spark,
        REQUEST_SCHEMA,
        [make_request(1, make_batch_body("a", "z" * 1_048_576, "b"), "batch")],
    )
    publish = (
        partial(publisher.publish_batch, batch=BatchId("query", 0))
        if streamed
        else publisher.load
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(getattr(publisher, part), step, fail)
        publish(requests_df)
    assert publisher.audit.read().isEmpty()
    for _ in range(2):
        publish(requests_df)
    assert (publisher.sink.messages().count(), publisher.unsent.read().count()) == (
        2,
        1,
    )
    assert collect_sorted_rows(
        publisher.audit.read(), "request_id", "status", "accepted"
    ) == [(1, 202, 3)]


def test_incremental_load_publishes_only_new_requests_and_rejects_conflicting_ids(
    spark, tmp_path
):
    publisher = Publisher.to_topic(spark, f"{tmp_path}/topic")
    request_rows = [
        make_request(1, {"message": "m"}),
        make_request(3, None),
        make_request(2, {"message": "m"}),
    ]
    assert [
        publisher.load(make_dataframe(spark, REQUEST_SCHEMA, request_rows[:size]))
        for size in (2, 3, 3)
    ] == [(1, 0), (1, 0), (0, 0)]
    with pytest.raises(
        ValueError, match="request 3 was published before with another body"
    ):
        publisher.load(
            make_dataframe(
                spark,
                REQUEST_SCHEMA,
                [make_request(3, ""), make_request(4, {"message": "m"})],
            )
        )
    assert (publisher.sink.messages().count(), publisher.audit.read().count()) == (2, 3)


@pytest.mark.parametrize("is_large", [False, True])
def test_incremental_load_handles_null_and_duplicate_ids(
    spark, tmp_path, monkeypatch, is_large
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0 if is_large else 100)
    monkeypatch.setattr(ordered, "SLICE_ROWS", 2 if is_large else 100)
    publisher = Publisher.to_topic(spark, f"{tmp_path}/topic")
    old, new, null_id = (
        make_request(request_id, {"message": "m"}) for request_id in (0, 2, None)
    )
    null_body = make_request(1, None)
    other_null_id = make_request(None, {"message": "n"})
    batches = (
        [old, old, null_body],
        [],
        [old, null_body, new, new, null_id],
        [other_null_id],
        [old, new],
    )
    assert [
        publisher.load(make_dataframe(spark, REQUEST_SCHEMA, batch)).success_count
        for batch in batches
    ] == [2, 0, 3, 1, 0]
    with pytest.raises(
        ValueError, match="request 0 was published before with another body"
    ):
        publisher.load(
            make_dataframe(
                spark,
                REQUEST_SCHEMA,
                [old, make_request(0, None), make_request(3, {"message": "m"})],
            )
        )
    sent_ids = collect_sorted_rows(
        with_request_origin(publisher.sink.messages()), "request_id"
    )
    assert sent_ids == [(None,), (None,), (0,), (0,), (2,), (2,)]
    assert publisher.audit.read().count() == 7


def test_load_reads_bodies_once_to_compare_and_once_to_send(spark, tmp_path):
    marker_dir = tmp_path / "reads"

    @F.udf("string")
    def record_read(body):
        (marker_dir / uuid.uuid4().hex).touch()
        return body

    marker_dir.mkdir()
    publisher = Publisher.to_topic(spark, f"{tmp_path}/topic")
    cumulative_reads = []
    for request_id in (1, 2, 2):
        publisher.load(
            make_dataframe(
                spark, REQUEST_SCHEMA, [make_request(request_id, {"message": "m"})]
            ).withColumn("body", record_read("body"))
        )
        cumulative_reads.append(len(list(marker_dir.iterdir())))
    # The first load has nothing to compare with, and the last has nothing to send.
    assert cumulative_reads == [1, 3, 4]


def test_load_gets_counts_from_writes_without_rescanning_cached_data(
    spark, tmp_path, monkeypatch
):
    requests_df = make_dataframe(
        spark,
        REQUEST_SCHEMA,
        [make_request(1, make_batch_body("a", "z" * 1_048_576, "b"), "batch")],
    )
    plans = []

    def record_plan(df, action):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return action(df)

    for name in ("count", "collect"):
        monkeypatch.setattr(
            type(requests_df),
            name,
            partialmethod(record_plan, getattr(type(requests_df), name)),
        )
    assert Publisher.to_topic(spark, f"{tmp_path}/topic").load(requests_df) == (2, 1)
    assert plans and not any("InMemoryRelation" in plan for plan in plans)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_oversize_counts_are_correct_for_null_duplicate_and_existing_ids(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    publisher = Publisher.to_topic(session, f"{tmp_path}/topic")
    requests_df = make_dataframe(
        session,
        REQUEST_SCHEMA,
        [
            make_request(request_id, {"message": "z" * 1_048_576})
            for request_id in (1, 1, None)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publisher.sink, "send", fail)
        publisher.load(requests_df)
    assert publisher.load(requests_df) == (0, 3)
    assert publisher.load(
        make_dataframe(
            session,
            REQUEST_SCHEMA,
            [make_request(2, {"message": "z" * 500_000}), make_request(3, None)],
        )
    ) == (1, 0)
    publisher.publish_batch(
        make_dataframe(session, REQUEST_SCHEMA, []), BatchId("query", 0)
    )
    # An event with a null request ID cannot be deduplicated on retry.
    assert collect_sorted_rows(publisher.unsent.read(), "request_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
    ]
    assert publisher.audit.read().count() == 5


def test_flush_is_split_into_sends_within_broker_size_limit(spark, tmp_path):
    overhead_bytes = (
        240
        + len('{"Id":"","Timestamp":"","Source":"API","Level":"INFO","Message":"",')
        + 36
        + 27
    )
    overhead_bytes += len('"PartitionKey":null,"Metadata":null}')
    sizes = [600_000, 1_048_577, 448_576, 500, 1_048_576, 500]
    publisher = Publisher(
        spark,
        RecordingSink(spark, f"{tmp_path}/sent"),
        f"{tmp_path}/audit",
        report_flushes=True,
    )
    request_rows = [
        make_request(
            1,
            make_batch_body(*("z" * (size - overhead_bytes) for size in sizes)),
            "batch",
        )
    ]
    assert publisher.load(make_dataframe(spark, REQUEST_SCHEMA, request_rows)) == (5, 1)
    sends = collect_sorted_rows(
        publisher.sink.records.read().select("send_no", F.length("value") + 240)
    )
    assert sends == [(0, 448_576), (0, 600_000), (1, 500), (2, 1_048_576), (3, 500)]
    assert collect_sorted_rows(
        publisher.flushes.read(), "success_count", "failure_count"
    ) == [(5, 1)]


def test_kafka_sink_passes_keys_values_and_headers_to_connector(
    spark, tmp_path, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df.first(), options)),
    )
    publisher = Publisher.to_topic(
        spark, "kafka://a:9092,b:9092/logs", f"{tmp_path}/audit"
    )
    publisher.load(
        make_dataframe(spark, REQUEST_SCHEMA, [make_request(1, {"message": "é"})])
    )
    ((record, options),) = save_calls
    assert (
        options["format"],
        options["kafka.bootstrap.servers"],
        options["topic"],
    ) == ("kafka", "a:9092,b:9092", "logs")
    assert list(record.asDict()) == ["key", "value", "headers"]
    assert (record.key, json.loads(record.value)["Message"], record.headers[0].key) == (
        None,
        "é",
        "CorrelationId",
    )
