"""Load test queries for request volume, ingestion, latency, throughput and bottlenecks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import reports
from logweir.plans.snapshot import Snapshot
from logweir.reports import client, duplicates, latency, runs, throughput, utilisation
from logweir.reports.client import RUN_KEY_COLUMNS
from logweir.reports.diagnosis import diagnose_runs


def _load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    snapshot = Snapshot(spark, folder)
    return [snapshot[name] for name in names]


def _load_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.join_logs_to_runs(
        *_load_tables(spark, folder, "event_logs", "load_runs")
    )


def post_test_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write the post-test analysis and return each run's totals, duplicates and latency."""
    snapshot = Snapshot(spark, folder)
    return reports.write_post_test_analysis(
        snapshot["event_logs"], snapshot["load_runs"], snapshot.work
    )


def spike_drain_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the drain report and return each run's baseline, inserted row count and drain time."""
    snapshot = Snapshot(spark, folder)
    return reports.write_drain_report(
        snapshot["event_logs"], snapshot["load_runs"], snapshot.work
    )


def load_client_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each run's request and error counts, rates and response times."""
    snapshot = Snapshot(spark, folder)
    return reports.write_client_report(
        snapshot["request_samples"], snapshot["load_runs"], snapshot.work
    )


def slo_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SLO results for each steady and spike test."""
    snapshot = Snapshot(spark, folder)
    return reports.write_slo_verdicts(
        snapshot["request_samples"], snapshot["load_runs"], snapshot.work
    )


def run_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's stored event count, mean latency and wall-clock duration in seconds."""
    return latency.run_check(_load_run_logs(spark, folder), RUN_KEY_COLUMNS)


def latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's mean latency and exact percentiles."""
    return latency.latency_profile(_load_run_logs(spark, folder), RUN_KEY_COLUMNS)


def ingest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's event count, time span and rate, based on event time."""
    return throughput.ingest_totals(_load_run_logs(spark, folder), RUN_KEY_COLUMNS)


def landed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's row count and time span, based on insert time."""
    return throughput.landed_totals(_load_run_logs(spark, folder), RUN_KEY_COLUMNS)


def landed_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted rows by run and source."""
    return throughput.landed_by_source(_load_run_logs(spark, folder))


def throughput_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's inserts per ten-second bucket until its backlog was drained."""
    return throughput.throughput_buckets(
        _load_run_logs(spark, folder), RUN_KEY_COLUMNS
    ).orderBy(*RUN_KEY_COLUMNS, "bucket_start")


def drain_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how long each run's inserts continued beyond the test duration."""
    totals_df = throughput.landed_totals(
        _load_run_logs(spark, folder), ["run_id", "duration_s"]
    )
    return throughput.drain_estimate(totals_df, F.col("duration_s"))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows per run, excluding first occurrences."""
    return duplicates.duplicate_rows(_load_run_logs(spark, folder), RUN_KEY_COLUMNS)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the IDs stored more than once in each run."""
    return duplicates.duplicate_keys(_load_run_logs(spark, folder), RUN_KEY_COLUMNS)


def request_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's request, event and error counts, with request and event rates."""
    return client.request_totals(
        *_load_tables(spark, folder, "request_samples", "load_runs")
    )


def request_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return response time statistics by run and endpoint."""
    return client.request_latency_stats(
        Snapshot(spark, folder)["request_samples"], ["run_id", "endpoint"]
    )


def running_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's cumulative totals and throughput by second."""
    return client.running_throughput(Snapshot(spark, folder)["request_samples"])


def request_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's observed peak and mean request concurrency."""
    return client.request_concurrency(Snapshot(spark, folder)["request_samples"])


def run_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's peak and mean producer and consumer rates, drain time and lag."""
    return runs.run_scorecard(*_load_tables(spark, folder, "event_logs", "load_runs"))


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run with the previous run of the same test type."""
    return runs.run_comparison(
        *_load_tables(spark, folder, "event_logs", "request_samples", "load_runs")
    )


def run_loss_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether every acknowledged event in each run was stored."""
    return runs.run_loss_check(
        *_load_tables(spark, folder, "event_logs", "request_samples", "load_runs")
    )


def lag_growth_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the growth rate of consumer lag during each run."""
    return runs.lag_growth_fit(*_load_tables(spark, folder, "event_logs", "load_runs"))


def required_consumer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the consumer rate required to meet each lag target in each run."""
    return runs.required_consumer_rate(
        *_load_tables(spark, folder, "event_logs", "load_runs")
    )


def run_resource_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return resource utilisation per tier during each run's send and drain phases."""
    return utilisation.run_resource_usage(
        *_load_tables(spark, folder, "metric_samples", "event_logs", "load_runs")
    )


def run_bottleneck_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each run's bottleneck, with the reason and supporting metrics."""
    table_names = (
        "load_runs",
        "request_samples",
        "event_logs",
        "consumer_batches",
        "metric_samples",
        "worker_heartbeats",
    )
    return diagnose_runs(*_load_tables(spark, folder, *table_names))
