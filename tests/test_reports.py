"""Test reports with worked examples, including reports that cannot be expressed in SQL."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logweir.operators.lookups import filter_sources
from logweir.reports import (
    client,
    duplicates,
    latency,
    runs,
    throughput,
    topic,
    utilisation,
)
from logweir.reports.diagnosis import diagnose_runs
from logweir.reports.forecast import forecast_lag
from logweir.schemas import (
    CONSUMER_BATCH_SCHEMA,
    EVENT_LOG_SCHEMA,
    LOAD_RUN_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
    REQUEST_SAMPLE_SCHEMA,
    WORKER_HEARTBEAT_SCHEMA,
)
from tests.support import (
    timestamp_at,
    attempt,
    make_dataframe,
    log_row,
    make_message,
    collect_single_row,
    reading,
    collect_sorted_rows,
    run,
    sample,
)


def test_time_differences_count_unit_boundaries_crossed(spark):
    summary = collect_single_row(
        latency.latency_summary(
            make_dataframe(
                spark, EVENT_LOG_SCHEMA, [log_row(1, created=1.0001, event=0.9999)]
            )
        )
    )
    assert (summary["avg_ms"], summary["wall_seconds"], summary["avg_consume_ms"]) == (
        1,
        1,
        None,
    )


def test_rate_is_null_when_all_rows_fall_in_same_second(spark):
    logs_df = make_dataframe(
        spark,
        EVENT_LOG_SCHEMA,
        [log_row(1, created=0.9), log_row(2, created=0.5, event=0.4)],
    )
    assert (
        collect_single_row(latency.latency_summary(logs_df))["events_per_sec"] is None
    )
    assert (
        collect_single_row(throughput.ingest_totals(logs_df))["events_per_sec"] is None
    )


def test_overall_reports_handle_empty_input(spark):
    empty_df = make_dataframe(spark, EVENT_LOG_SCHEMA, [])
    assert collect_sorted_rows(latency.latency_profile(empty_df)) == [
        (0, None, None, None, None)
    ]
    assert collect_sorted_rows(
        client.request_latency_stats(
            make_dataframe(spark, REQUEST_SAMPLE_SCHEMA, []), by=[]
        )
    ) == [(0,) * 6]
    assert latency.latency_percentiles(empty_df).isEmpty()


@pytest.mark.parametrize(("inserts", "drain"), [([0, 149], 0), ([0, 229], 79), ([], 0)])
def test_drain_time_is_ingest_time_beyond_test_duration(spark, inserts, drain):
    totals_df = throughput.landed_totals(
        make_dataframe(
            spark, EVENT_LOG_SCHEMA, [log_row(0, second) for second in inserts]
        )
    )
    assert (
        collect_single_row(throughput.drain_estimate(totals_df))["drain_seconds"]
        == drain
    )


def test_duplicate_row_count_differs_from_duplicate_key_count(spark):
    logs_df = make_dataframe(
        spark,
        EVENT_LOG_SCHEMA,
        [
            log_row(n, event_id=event_id)
            for n, event_id in enumerate(["a", "A", "a ", "á"])
        ],
    )
    assert collect_sorted_rows(duplicates.duplicate_rows(logs_df)) == [(4, 2, 2)]
    assert collect_sorted_rows(duplicates.duplicate_keys(logs_df)) == [(1,)]


def test_source_filter_ignores_case_and_trailing_spaces(spark):
    logs_df = make_dataframe(
        spark,
        EVENT_LOG_SCHEMA,
        [
            log_row(n, source=source)
            for n, source in enumerate(["run", "RUN  ", " run", "rún"])
        ],
    )
    assert collect_sorted_rows(filter_sources(logs_df, ["Run "]), "row_id") == [
        (0,),
        (1,),
    ]
    assert filter_sources(logs_df, []).isEmpty()


def test_slo_passes_when_value_equals_limit(spark):
    samples_df = make_dataframe(
        spark,
        REQUEST_SAMPLE_SCHEMA,
        [sample(n, "r", latency=40, status=202 if n else 500) for n in range(20)],
    )
    limits = {"steady": {"avg_ms": 39, "error_pct": 5}}
    slo_df = client.slo_check(
        samples_df, make_dataframe(spark, LOAD_RUN_SCHEMA, [run("r")]), limits
    )
    outcomes = collect_sorted_rows(slo_df, "criterion", "breached", "run_failed")
    assert outcomes == [("avg_ms", True, True), ("error_pct", False, True)]


def test_20k_messages_per_second_require_24_partitions(spark):
    messages_df = make_dataframe(
        spark, MESSAGE_SCHEMA, [make_message(n, "{}", seconds=0) for n in range(20_000)]
    )
    capacity = collect_single_row(topic.partition_capacity(messages_df))
    assert (
        capacity["partitions_needed"],
        capacity["throughput_units"],
        capacity["bound_by"],
    ) == (24, 20, "messages")


def test_floating_point_error_does_not_flag_mean_equal_to_threshold(spark):
    values = [70.2, 69.9, 69.9]
    assert (values[0] + values[1] + values[2]) / 3 > 70
    metrics_df = make_dataframe(
        spark,
        METRIC_SAMPLE_SCHEMA,
        [reading(second, pct) for second, pct in enumerate(values)],
    ).coalesce(1)
    assert collect_sorted_rows(
        utilisation.sustained_threshold(metrics_df), "is_high"
    ) == [(False,)]


def test_twelve_minutes_of_high_utilisation_trigger_three_alerts(spark):
    alerts_df = utilisation.scaling_alerts(
        make_dataframe(
            spark, METRIC_SAMPLE_SCHEMA, [reading(60 * n, 90) for n in range(12)]
        )
    )
    assert collect_sorted_rows(alerts_df, "alert_no", "minute_start") == [
        (1, timestamp_at(0)),
        (2, timestamp_at(300)),
        (3, timestamp_at(600)),
    ]


def test_required_consumer_rate_matches_brute_force(spark):
    rng = random.Random(0)
    arrival_times = (
        rng.choice([rng.uniform(0, 200), rng.gauss(60, 3), rng.gauss(150, 15)])
        for _ in range(3000)
    )
    arrivals = Counter(map(int, arrival_times))

    def simulate_peak_backlog(rate: int) -> int:
        return max(
            itertools.accumulate(
                range(300),
                lambda backlog, t: max(0, backlog + arrivals[t] - rate),
                initial=0,
            )
        )

    expected = []
    for target_lag in (2, 30):
        rate = next(
            rate
            for rate in itertools.count(1)
            if simulate_peak_backlog(rate) <= rate * target_lag
        )
        expected.append(("s", target_lag, 3000, rate, simulate_peak_backlog(rate)))
    logs_df = make_dataframe(
        spark,
        EVENT_LOG_SCHEMA,
        [log_row(0, enqueued=second) for second in arrivals.elements()],
    )
    assert (
        collect_sorted_rows(
            runs.required_consumer_rate(
                logs_df, make_dataframe(spark, LOAD_RUN_SCHEMA, [run("s")])
            )
        )
        == expected
    )


def run_diagnostics(spark, *tables: list[dict]):
    schemas = (
        LOAD_RUN_SCHEMA,
        REQUEST_SAMPLE_SCHEMA,
        EVENT_LOG_SCHEMA,
        CONSUMER_BATCH_SCHEMA,
        METRIC_SAMPLE_SCHEMA,
        WORKER_HEARTBEAT_SCHEMA,
    )
    return diagnose_runs(
        *(
            make_dataframe(spark, schema, rows)
            for schema, rows in zip(schemas, tables, strict=True)
        )
    )


def test_diagnosis_identifies_each_injected_bottleneck(spark):
    # Response time (ms), lag (seconds), consumer and store utilisation, and worker start times.
    scenarios = {
        "api": (900, 30, 90, 90, [0]),
        "store": (20, 30, 40, 95, [0, 50, 60]),
        "consumer_cold_scaling": (20, 30, 40, 45, [0, 50, 60]),
        "too_little_load": (20, 0.1, 15, 20, [0]),
        "nothing": (20, 0.1, 60, 65, [0, 50, 60]),
    }
    load_runs = [run("silent", -5000)]
    samples = []
    logs = []
    batches = []
    metrics = []
    for n, (
        name,
        (response_ms, lag, consumer_pct, store_pct, worker_starts),
    ) in enumerate(scenarios.items()):
        start = n * 1000
        load_runs.append(run(name, start))
        samples.append(sample(n, name, start, response_ms))
        logs.append(log_row(n, start + lag, start, start, source=name))
        batches += [
            attempt(start + second, 0, 0, start + second, worker=f"w{second}")
            for second in worker_starts
        ]
        metrics += [
            reading(start + 9, consumer_pct, "consumer"),
            reading(start + 9, store_pct, "store", "log_io"),
        ]

    findings_df = run_diagnostics(
        spark, load_runs, samples, logs, batches, metrics, []
    ).filter("conclusive")
    assert dict(collect_sorted_rows(findings_df, "run_id", "bottleneck")) == {
        "silent": "too_little_load",
        **{n: n for n in scenarios},
    }
    assert collect_sorted_rows(
        findings_df.dropna(subset="next_bottleneck"), "run_id", "next_bottleneck"
    ) == [("api", "store")]


def test_diagnosis_reports_bottleneck_only_with_supporting_metrics(spark):
    # Worker start times, store utilisation during the send and drain phases, and the expected bottleneck.
    scenarios = {
        "grew": ([-120, 30, 70], (40, 40), "consumer_cold_scaling"),
        "hardly grew": ([-120] * 5 + [30] * 4, (40, 40), "undetermined"),
        "no worker data": ([], (40, 40), "undetermined"),
        "saturated late": ([-120], (30, 95), "store"),
    }
    load_runs = []
    logs = []
    metrics = []
    heartbeats = []
    for n, (name, (worker_starts, store_pcts, _)) in enumerate(scenarios.items()):
        start = n * 1000
        load_runs.append(run(name, start))
        logs.append(log_row(n, start + 200, start, start, source=name))
        metrics += [
            reading(start + second, pct, "store")
            for second, pct in zip((50, 150), store_pcts)
        ]
        heartbeats += [
            {
                "consumer_group": "logs-consumer",
                "worker": f"w{worker}",
                "seen_at": timestamp_at(start + second),
            }
            for worker, worker_start in enumerate(worker_starts)
            for second in range(worker_start, 200, 55)
        ]
    findings = collect_sorted_rows(
        run_diagnostics(spark, load_runs, [], logs, [], metrics, heartbeats),
        "run_id",
        "bottleneck",
    )
    assert dict(findings) == {
        name: expected for name, (*_, expected) in scenarios.items()
    }


def test_forecast_matches_holdout_data(spark):
    # Ten messages arrive per second. Each consumer group has a processing rate and start and stop times in seconds.
    now, end = 1800, 3600
    groups = {
        "live": (50, 0, end),
        "slow": (6, 0, end),
        "restarted": (25, 1200, end),
        "stopped": (50, 0, 900),
    }
    batches, backlog = [], {}
    for group, (rate, start, stop) in groups.items():
        consumed = 0
        for second in range(0, end + 1, 10):
            backlog[group, second] = 10 * second - consumed
            batch_size = (
                min(backlog[group, second], 10 * rate) if start <= second < stop else 0
            )
            if batch_size:
                batches.append(
                    attempt(
                        len(batches),
                        consumed,
                        consumed + batch_size - 1,
                        second,
                        batch_size / rate,
                        consumer_group=group,
                    )
                )
                consumed += batch_size

    logs_df = make_dataframe(spark, EVENT_LOG_SCHEMA, [])
    metrics_df = make_dataframe(
        spark, METRIC_SAMPLE_SCHEMA, [reading(now - 5, 50, "consumer")]
    )
    batches_df = make_dataframe(spark, CONSUMER_BATCH_SCHEMA, batches)
    forecast_df = forecast_lag(
        logs_df,
        batches_df,
        metrics_df,
        timestamp_at(now),
        timedelta(minutes=5),
        horizons=(0, 2, 30),
    ).cache()
    assert forecast_df.count() == 12
    for group, minutes, predicted_backlog in collect_sorted_rows(
        forecast_df, "consumer_group", "horizon_minutes", "backlog"
    ):
        assert predicted_backlog == pytest.approx(
            backlog[group, now + 60 * minutes], rel=0.03, abs=100
        )

    current_by_group = {
        row.consumer_group: row
        for row in forecast_df.filter(F.col("horizon_minutes") == 0).collect()
    }
    expected_outlooks = {
        "live": "draining",
        "slow": "falling_behind",
        "restarted": "draining",
        "stopped": "stalled",
    }
    assert {
        group: row.outlook for group, row in current_by_group.items()
    } == expected_outlooks
    drained_at = next(
        second for second in range(now, end, 10) if backlog["restarted", second] <= 100
    )
    assert current_by_group["restarted"].drain_seconds == pytest.approx(
        drained_at - now, abs=15
    )
    assert current_by_group["slow"].drain_seconds is None


def test_unconsumed_partition_backlog_is_not_forecast_to_drain(spark):
    assignments = [
        ("logs-consumer", 0),
        ("archive-consumer", 0),
        ("archive-consumer", 1),
    ]
    batches = [
        attempt(
            0,
            60 * minute,
            60 * minute + 59,
            60 * minute,
            consumer_group=group,
            partition_id=partition,
        )
        for minute in range(20)
        for group, partition in assignments
    ]
    tables = (
        make_dataframe(spark, EVENT_LOG_SCHEMA, []),
        make_dataframe(spark, CONSUMER_BATCH_SCHEMA, batches),
        make_dataframe(spark, METRIC_SAMPLE_SCHEMA, []),
    )
    forecast_df = forecast_lag(*tables, timestamp_at(1190), horizons=[10])
    assert collect_sorted_rows(
        forecast_df, "consumer_group", "outlook", "backlog", "stranded"
    ) == [
        ("archive-consumer", "caught_up", 0, 0),
        ("logs-consumer", "partly_stalled", 1800, 1800),
    ]
    assert collect_sorted_rows(
        forecast_df, "consumer_group", "lag_seconds", "backlog_known"
    )[1] == ("logs-consumer", 1790, True)


def test_backlog_is_estimated_from_store_and_flagged_when_sole_group_stalls(spark):
    # Two messages arrive per second. The only consumer group stores one per second and stops after two hours.
    batches = [
        attempt(minute, 60 * minute, 60 * minute + 59, 60 * minute + 60)
        for minute in range(120)
    ]
    logs = [log_row(n, created=n + 1, enqueued=n / 2) for n in range(7_200)]
    tables = (
        make_dataframe(spark, EVENT_LOG_SCHEMA, logs),
        make_dataframe(spark, CONSUMER_BATCH_SCHEMA, batches),
        make_dataframe(spark, METRIC_SAMPLE_SCHEMA, []),
    )
    for row in forecast_lag(*tables, timestamp_at(9_000), horizons=[0, 30]).collect():
        forecast_time = 9_000 + 60 * row.horizon_minutes
        assert (row.backlog, row.lag_seconds) == pytest.approx(
            (2 * forecast_time - 7_200, forecast_time - 3_600), abs=5
        )
        assert (row.outlook, row.backlog_known, row.drain_seconds) == (
            "stalled",
            False,
            None,
        )


def test_backlog_keeps_growing_on_long_stalled_partition(spark):
    batches = [
        attempt(
            0, 60 * minute, 60 * minute + 59, 60 * minute + 60, partition_id=partition
        )
        for partition, minutes in ((0, 300), (1, 60))
        for minute in range(minutes)
    ]
    tables = (
        make_dataframe(spark, EVENT_LOG_SCHEMA, []),
        make_dataframe(spark, CONSUMER_BATCH_SCHEMA, batches),
        make_dataframe(spark, METRIC_SAMPLE_SCHEMA, []),
    )
    forecast = collect_single_row(
        forecast_lag(*tables, timestamp_at(18_010), horizons=[0])
    )
    assert [
        forecast[column] for column in ("backlog", "stranded", "unseen", "lag_seconds")
    ] == [14_410] * 4
    assert (
        forecast["outlook"],
        forecast["backlog_known"],
        forecast["service_rate"],
    ) == ("partly_stalled", False, 4)
