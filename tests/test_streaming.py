"""Tests for streaming failures, restarts and out-of-order data. Malformed bodies are synthetic test data."""

import itertools
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweir.schemas import (
    EVENT_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
    REQUEST_SAMPLE_SCHEMA,
)
from logweir.sources.table import BatchId
from logweir.streaming import monitors
from logweir.streaming.bursts import Bursts
from logweir.streaming.landing import LandingTracker
from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_dataframe,
    log_row,
    make_message,
    reading,
    collect_sorted_rows,
    sample,
)

SECONDS_PER_DAY = 86_400


class FileBackedTopic:
    """A directory-backed topic that writes one Parquet file per delivery."""

    def __init__(self, directory: Path):
        self.path = str(directory)
        self._clock = itertools.count(int(time.time()) - 100)
        directory.mkdir()

    def deliver(self, *messages: dict) -> None:
        mtime = next(self._clock)
        pq.write_table(
            make_arrow_table(MESSAGE_SCHEMA, messages), f"{self.path}/{mtime}.parquet"
        )
        os.utime(f"{self.path}/{mtime}.parquet", (mtime, mtime))


@pytest.fixture
def feed(tmp_path) -> FileBackedTopic:
    return FileBackedTopic(tmp_path / "topic")


def fail(*_, **__):
    raise OSError("the job is cut short here")


def update(monitor: monitors.Monitor, batch_number: int, schema, *rows: dict) -> None:
    monitor.update(
        monitor.project(make_dataframe(monitor.results.spark, schema, rows)),
        BatchId("query", batch_number),
    )


def test_duplicate_in_later_batch_counts_as_delivery_but_not_distinct_message(
    spark, tmp_path
):
    monitor = monitors.ThroughputMonitor(spark, str(tmp_path))
    update(
        monitor,
        0,
        MESSAGE_SCHEMA,
        make_message(63, "abc", seconds=1),
        make_message(64, None, seconds=2),
    )
    update(
        monitor,
        1,
        MESSAGE_SCHEMA,
        make_message(63, "abc", seconds=1),
        make_message(63, "é", partition=1, seconds=9.999999),
    )
    assert collect_sorted_rows(monitor.read()) == [(timestamp_at(0), 4, 3, 5, 2, 0.3)]


def test_retry_recovers_from_crash_between_state_and_result_writes(
    spark, tmp_path, monkeypatch
):
    monitor = monitors.LatencyMonitor(spark, str(tmp_path))
    update(
        monitor,
        0,
        EVENT_LOG_SCHEMA,
        log_row(1, created=1),
        log_row(2, created=7200, event=7200),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(monitor.results, "commit", fail)
        update(monitor, 1, EVENT_LOG_SCHEMA, log_row(3, created=3))
    update(monitor, 1, EVENT_LOG_SCHEMA, log_row(3, created=3))
    minute_stats = collect_sorted_rows(
        monitor.read(), "minute_start", "n_rows", "slow_rows", "p50_ms"
    )
    assert minute_stats == [
        (timestamp_at(0), 2, 1, 2000),
        (timestamp_at(7200), 1, 0, 0),
    ]
    assert len(monitor.results.latest().select(commits=[1]).folders) == 1


def test_later_successes_retract_error_alert(spark, tmp_path):
    monitor = monitors.ErrorRateMonitor(spark, str(tmp_path))
    update(monitor, 0, REQUEST_SAMPLE_SCHEMA, sample(0, "r", status=500))
    assert collect_sorted_rows(monitor.read(), "error_pct") == [(100,)]
    update(monitor, 1, REQUEST_SAMPLE_SCHEMA, *(sample(n, "r") for n in range(1, 100)))
    assert monitor.read().isEmpty()


def test_late_metric_sample_updates_alerts_in_next_period(spark, tmp_path):
    monitor = monitors.ThresholdMonitor(spark, str(tmp_path))
    update(monitor, 0, METRIC_SAMPLE_SCHEMA, reading(60, 80))
    assert collect_sorted_rows(monitor.read(), "minute_start", "rule") == [
        (timestamp_at(60), "high")
    ]
    update(monitor, 1, METRIC_SAMPLE_SCHEMA, reading(-60, 50))
    assert monitor.read().isEmpty()


def test_late_row_merges_two_bursts_across_midnight(spark, tmp_path):
    midnight = 14 * 3600
    tracker = Bursts(spark, str(tmp_path))

    def process_batch(batch_number: int, *offsets_seconds: float) -> list[tuple]:
        logs_df = make_dataframe(
            spark,
            EVENT_LOG_SCHEMA,
            [
                log_row(0, midnight + offset, enqueued=midnight - 70)
                for offset in offsets_seconds
            ],
        )
        tracker.update(
            logs_df.withColumn("source_key", F.col("source")),
            BatchId("query", batch_number),
        )
        return collect_sorted_rows(tracker.read(), "drain_seconds", "n_rows")

    assert process_batch(0, -50, 70, 130.000001) == [(20, 1), (140, 1), (200, 1)]
    assert process_batch(1, 10) == process_batch(1, 10) == [(140, 3), (200, 1)]


@pytest.mark.parametrize("topic_first", [True, False])
def test_landing_outcomes_are_independent_of_stream_arrival_order(
    spark, tmp_path, topic_first
):
    lags = {
        "a": [2],
        "b": [2.001, 9],
        "c": [-SECONDS_PER_DAY, -SECONDS_PER_DAY - 1],
        "d": [SECONDS_PER_DAY + 0.000001],
        "e": [],
    }
    messages_df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [
            make_message(n, {"id": event_id}, seconds=0)
            for n, event_id in enumerate(lags)
        ],
    )
    logs_df = make_dataframe(
        spark,
        EVENT_LOG_SCHEMA,
        [
            log_row(0, lag, event_id=event_id.upper())
            for event_id in lags
            for lag in lags[event_id]
        ],
    )
    batches = [(messages_df, logs_df.limit(0)), (messages_df.limit(0), logs_df)]
    for batch_number, batch in enumerate(batches if topic_first else reversed(batches)):
        tracker = LandingTracker(spark, str(tmp_path))
        tracker.update(tracker.sightings_of(*batch), BatchId("query", batch_number))
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            tracker.read(), "sequence_number", "outcome"
        )
    ]
    assert outcomes == ["on_time", "slow", "earlier", "missing", "missing"]


def test_batch_upserts_only_affected_periods(spark, tmp_path):
    tracker = LandingTracker(spark, str(tmp_path))
    messages_df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [
            make_message(0, {"id": "a"}, seconds=0),
            make_message(1, {"id": "b"}, seconds=7200),
        ],
    )
    logs_df = make_dataframe(spark, EVENT_LOG_SCHEMA, [log_row(0, 7201, event_id="b")])
    tracker.update(
        tracker.sightings_of(messages_df, logs_df.limit(0)), BatchId("query", 0)
    )
    assert collect_sorted_rows(tracker.read(), "outcome") == [
        ("missing",),
        ("missing",),
    ]
    tracker.update(
        tracker.sightings_of(messages_df.limit(0), logs_df), BatchId("query", 1)
    )
    assert collect_sorted_rows(
        tracker.outcomes.scan(), "sequence_number", "outcome", "commit"
    ) == [(0, "missing", 1), (1, "on_time", 2)]
