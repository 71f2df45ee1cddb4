"""Test reports against hand-calculated results on a small dataset. The malformed message body is synthetic."""

import pytest

from logweir.jobs import reports
from logweir.plans.catalog import QUERIES
from logweir.plans.snapshot import Snapshot
from tests.odd_snapshot import write_snapshot
from tests.support import (
    timestamp_at,
    attempt,
    log_row,
    make_message,
    make_request,
    collect_sorted_rows,
    run,
    sample,
)

# The same event as the first event_logs row. This body is 81 bytes; one such as {"id": "E2"} is 12 bytes.
STORED_EVENT_JSON = (
    '{"id":"e1","source":"a","message":"m","timestamp":"2026-02-13T10:00:00.0000000Z"}'
)

INPUT_TABLES = {
    "topic_messages": [
        make_message(1, STORED_EVENT_JSON),
        make_message(2, {"id": "E2"}),
        make_message(2, {"id": "E2"}),
        make_message(3, "{bad"),
        make_message(5, {"id": "e2"}),
        make_message(6, {"id": "x" * 257}),
        make_message(7, {"id": "n1"}),
        make_message(8, {"id": "n2"}, seconds=7.5),
        make_message(1, {"id": "n3"}, partition=1),
    ],
    "consumer_batches": [
        attempt(1, 1, 3, 10, None, checkpointed=False),
        attempt(2, 1, 2, 20, 0.25),
        attempt(3, 3, 4, 30),
        attempt(4, 5, 7, 40, 2),
    ],
    "event_logs": [
        log_row(1, created=3, event=0, enqueued=1, source="a"),
        log_row(2, created=3.5, event=0, enqueued=1.5, source="A ", partition_key="k"),
        log_row(
            3,
            created=25.002,
            event=5,
            enqueued=12,
            source="a",
            partition_key="K",
            event_id="E2 ",
        ),
        log_row(4, created=63, event=60, source="b", partition_key=""),
    ],
    "load_runs": [run("r", duration=20, sources=["a", "B"])],
    "request_samples": [
        sample(1, "r", 0, 1000),
        sample(2, "r", 0.5, 1500, 500),
        sample(3, "r", 1, 500) | {"n_events": 4},
        sample(4, "r", 4, None, None) | {"n_events": 6},
    ],
    "ingest_requests": [
        make_request(2, {"events": [{"message": "m"}] * 23}, "batch"),
        make_request(
            1,
            {"events": [{"message": "m"}, {"message": "m"}, {"message": " "}]},
            "batch",
            seconds=1,
        ),
        make_request(3, {"message": "m"}, instance="api-1"),
    ],
}

EXPECTED_QUERY_ROWS = {
    "batch_metrics": [
        (2, 2, 2, 0, 0, 0, 250, False),
        (3, 1, 0, 0, 1, 0, 1000, True),
        (4, 3, 1, 1, 0, 1, 2000, False),
    ],
    "key_conflicts": [
        (0, 1, "e1", 1, 1, True),
        (0, 2, "E2", 2, 2, False),
        (0, 5, "e2", 2, 2, False),
    ],
    "publish_metrics": [
        ("api-0", timestamp_at(0), 0, 1, 23, 0, "Published 23 events, 0 failed"),
        ("api-0", timestamp_at(1), 0, 1, 2, 0, "Published 2 events, 0 failed"),
        ("api-1", timestamp_at(0), 0, 1, 1, 0, "Published 1 events, 0 failed"),
    ],
    "route_round_robin": [
        (1, 0, "api-0", 24, 0),
        (1, 1, "api-0", 25, 1),
        *((2, position, "api-0", position + 1, position + 1) for position in range(23)),
        (3, 0, "api-1", 1, 1),
    ],
    "queue_depth": [
        ("api", timestamp_at(0), 3, 2, 1),
        ("api", timestamp_at(10), 0, 1, 0),
        ("broker", timestamp_at(0), 2, 2, 0),
        ("broker", timestamp_at(10), 1, 0, 1),
        ("broker", timestamp_at(20), 0, 1, 0),
    ],
    "running_throughput": [
        ("r", timestamp_at(0), 2, 2, 1, 2, 2),
        ("r", timestamp_at(1), 6, 3, 1, 4, 3),
        ("r", timestamp_at(4), 12, 4, 2, 2, 2.4),
    ],
    "request_concurrency": [("r", 3, 2, timestamp_at(0.5), 1.5)],
    "run_scorecard": [
        ("r", 4, 2, 3 / 60, 60, 4 / 60, 2, 3 / 60, 11, 3 / 11, 49, 5667, 13_002)
    ],
    "source_mix": [("a", 3, 75, 1, 2), ("b", 1, 25, 1, 2)],
    "consumer_lag_per_minute": [
        (timestamp_at(0), 3, 3 / 60, 3, 5667, 13_002),
        (timestamp_at(60), 1, 1 / 60, 0, None, None),
    ],
    "enqueue_rate_per_minute": [(timestamp_at(0), 3, 3 / 60, 2)],
    "partition_load": [
        (0, 7, 400 / 7, 1.75, 2, 267, 0.2, 0, False),
        (1, 1, 12, 0.25, 1, 12, 0.1, 0, False),
    ],
    "delivery_reconciliation": [(0, 8, 1, 1, 1, 3, 1, 1), (1, 1, 0, 0, 0, 0, 0, 1)],
    "consumer_group_lag": [
        ("logs-consumer", 0, 7, 8, 1, 12, 7193),
        ("logs-consumer", 1, None, 1, 1, 12, 7199),
    ],
    "redelivery_audit": [("logs-consumer", 0, 4, 1, 6, 3, 3, 2)],
}

EXPECTED_BUCKETS = [
    ("r", timestamp_at(0), 2, 0.2),
    ("r", timestamp_at(20), 1, 0.1),
    ("r", timestamp_at(60), 1, 0.1),
]

EXPECTED_OUTPUT_TABLES = {
    reports.write_post_test_analysis: {
        "totals": [("r", 4, timestamp_at(0), timestamp_at(60), 60, 4 / 60)],
        "by_source": [
            ("r", "a", 3, timestamp_at(0), timestamp_at(5), 5, 0.6),
            ("r", "b", 1, timestamp_at(60), timestamp_at(60), 0, None),
        ],
        "throughput": EXPECTED_BUCKETS,
        "duplicates": [("r", 4, 3, 1)],
        # The latencies are 3000, 3000, 3500 and 20002 ms.
        "latency": [("r", 4, 7375, 3250, 3500 + 0.85 * 16_502, 3500 + 0.97 * 16_502)],
    },
    reports.write_drain_report: {
        "baseline": [("r", 0)],
        "landed": [("r", 4, timestamp_at(3), timestamp_at(63), 60)],
        "by_source": [
            ("r", "a", 3, timestamp_at(3), timestamp_at(25.002), 75),
            ("r", "b", 1, timestamp_at(63), timestamp_at(63), 25),
        ],
        "throughput": EXPECTED_BUCKETS,
        "duplicates": [("r", 1)],
        "drain": [("r", 40)],
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED_QUERY_ROWS)
def test_query_returns_expected_rows(spark, folder, name):
    assert collect_sorted_rows(QUERIES[name](spark, folder)) == approx_rows(
        EXPECTED_QUERY_ROWS[name]
    )


@pytest.mark.parametrize("job", EXPECTED_OUTPUT_TABLES)
def test_job_writes_expected_tables(spark, folder, tmp_path, job):
    snapshot = Snapshot(spark, folder)
    job(snapshot["event_logs"], snapshot["load_runs"], str(tmp_path))
    actual_tables = {
        table_dir.name: collect_sorted_rows(spark.read.parquet(str(table_dir)))
        for table_dir in tmp_path.iterdir()
    }
    assert actual_tables == {
        name: approx_rows(rows) for name, rows in EXPECTED_OUTPUT_TABLES[job].items()
    }
