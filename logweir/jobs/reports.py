"""Report jobs that run after a load test.

Each job writes its tables as Parquet directories under `output`, never overwriting existing ones, and returns an
overview built from the written tables.
"""

from collections.abc import Collection, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import join_summaries
from logweir.operators.lookups import LOOKBACK, filter_sources, add_source_key
from logweir.operators.percentiles import LATENCY_PERCENTILES
from logweir.reports.client import RUN_KEY_COLUMNS, SLO_LIMITS, client_report, slo_check
from logweir.reports.duplicates import duplicate_keys, duplicate_rows
from logweir.reports.latency import (
    latency_percentiles,
    latency_profile,
    latency_summary,
)
from logweir.reports.runs import baseline_row_counts, join_logs_to_runs
from logweir.reports.throughput import (
    drain_estimate,
    ingest_totals,
    landed_by_source,
    landed_totals,
    throughput_buckets,
    throughput_per_second,
)
from logweir.session import cached, run_concurrently
from logweir.sources.scratch import write_and_read

# Columns that a report's tables need from each run's logs, which are read from the store once and shared.
_RUN_COLUMNS = ("run_id", "source_key", "event_id", "created_at")


def write_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the named tables concurrently and return DataFrames that read from the written files."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_and_read, df, f"{output}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_latency_report(
    logs: DataFrame, output: str, sources: Collection[str] | None = None
) -> DataFrame:
    """Write the latency summary, exact percentiles and inserts per second for `sources` (default: all)."""
    logs = add_source_key(logs) if sources is None else filter_sources(logs, sources)
    group_cols = ["source_key"]
    tables = write_tables(
        output,
        summary=latency_summary(logs, group_cols),
        percentiles=latency_percentiles(logs, group_cols),
        per_second=throughput_per_second(logs, group_cols),
    )
    columns = tables["summary"].columns
    split_index = columns.index("max_ms") + 1
    overview = tables["summary"].join(tables["percentiles"], group_cols)
    return overview.select(
        *columns[:split_index], *LATENCY_PERCENTILES, *columns[split_index:]
    )


def write_post_test_analysis(
    logs: DataFrame, runs: DataFrame, output: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Write overall and per-source totals, throughput, duplicates and latency for each run's lookback window."""
    with cached(
        join_logs_to_runs(logs, runs, lookback).select(
            *_RUN_COLUMNS, "event_ts", "enqueued_at"
        )
    ) as recent_logs:
        tables = write_tables(
            output,
            totals=ingest_totals(recent_logs, RUN_KEY_COLUMNS),
            by_source=ingest_totals(recent_logs, ["run_id", "source_key"]),
            throughput=throughput_buckets(recent_logs, RUN_KEY_COLUMNS),
            duplicates=duplicate_rows(recent_logs, RUN_KEY_COLUMNS),
            latency=latency_profile(recent_logs, RUN_KEY_COLUMNS),
        )
    overview = join_summaries(
        RUN_KEY_COLUMNS,
        runs.select("run_id"),
        tables["totals"],
        tables["duplicates"],
        tables["latency"],
    )
    return overview.drop("total_rows", "sample_size").fillna(
        0, subset=["n_rows", "distinct_ids", "duplicate_rows"]
    )


def write_drain_report(logs: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Write landed event counts, duplicate counts and backlog drain time for each run."""
    with cached(join_logs_to_runs(logs, runs).select(*_RUN_COLUMNS)) as run_logs:
        tables = write_tables(
            output,
            baseline=baseline_row_counts(logs, runs),
            landed=landed_totals(run_logs, RUN_KEY_COLUMNS).withColumnRenamed(
                "n_rows", "landed_rows"
            ),
            by_source=landed_by_source(run_logs),
            throughput=throughput_buckets(run_logs, RUN_KEY_COLUMNS),
            duplicates=duplicate_keys(run_logs, RUN_KEY_COLUMNS),
        )
    estimates = drain_estimate(
        runs.join(tables["landed"], "run_id", "left"), F.col("duration_s")
    )
    drain = write_and_read(
        estimates.select("run_id", "drain_seconds"), f"{output}/drain"
    )
    overview = join_summaries(
        RUN_KEY_COLUMNS,
        tables["baseline"],
        tables["landed"],
        tables["duplicates"],
        drain,
    )
    return overview.fillna(0, subset=["landed_rows", "repeated_ids"])


def write_client_report(samples: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Write request counts, errors, rates and response times for each run."""
    return write_and_read(client_report(samples, runs), f"{output}/client")


def write_slo_verdicts(
    samples: DataFrame,
    runs: DataFrame,
    output: str,
    limits: Mapping[str, Mapping[str, float]] = SLO_LIMITS,
) -> DataFrame:
    """Write a pass/fail result for each run and SLO criterion."""
    return write_and_read(slo_check(samples, runs, limits), f"{output}/verdicts")
