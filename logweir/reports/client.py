"""Client-side load test metrics. Failed requests still count as sent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero, percent, ratio
from logweir.functions.times import SECOND, bucket_start, seconds_between
from logweir.operators.joins import join_summaries
from logweir.operators.ordered import GroupOrder, max_before, min_before, sum_before
from logweir.operators.percentiles import LATENCY_PERCENTILES, indexed_percentiles

# Maximum passing value of each metric, by test type.
SLO_LIMITS = {
    "steady": {"avg_ms": 500, "p90_ms": 1000, "error_pct": 5},
    "spike": {"avg_ms": 1000, "p90_ms": 3000, "error_pct": 10},
}

RUN_KEY_COLUMNS = ("run_id",)


def is_error() -> Column:
    """Return a predicate matching requests that raised an exception or received a non-2xx status."""
    return ~F.coalesce(F.col("status").between(200, 299), F.lit(False))


def per_test_second(count_column: str) -> Column:
    return F.when(F.col("duration_s") > 0, F.col(count_column) / F.col("duration_s"))


def request_totals(samples_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's request, event and error counts, with request and event rates."""
    totals_df = samples_df.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.sum("n_events").alias("events_sent"),
        F.count_if(is_error()).alias("errors"),
    )
    return (
        runs_df.select("run_id", "duration_s")
        .join(totals_df, "run_id", "left")
        .fillna(0)
        .withColumns(
            {
                "requests_per_sec": per_test_second("requests"),
                "events_per_sec": per_test_second("events_sent"),
            }
        )
        .drop("duration_s")
    )


def request_latency_stats(
    samples_df: DataFrame,
    by: Sequence[str] = RUN_KEY_COLUMNS,
    percentiles: Mapping[str, float] = LATENCY_PERCENTILES,
) -> DataFrame:
    """Compute non-interpolated percentiles, minimum, maximum and mean of response times.

    All statistics are 0 for a group with no responses.
    """
    stats_df = samples_df.groupBy(*by).agg(
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
        F.avg("latency_ms").alias("avg_ms"),
    )
    return join_summaries(
        by, indexed_percentiles(samples_df, by, "latency_ms", percentiles), stats_df
    ).fillna(0)


def client_report(samples_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return request totals and response time statistics for each run."""
    latency_df = request_latency_stats(samples_df)
    return (
        request_totals(samples_df, runs_df)
        .join(latency_df, "run_id", "left")
        .fillna(0, subset=latency_df.columns[1:])
    )


def service_level_indicators(samples_df: DataFrame) -> DataFrame:
    """Return the request count, mean and p90 latency, and error percentage for each run with samples."""
    metrics_df = samples_df.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.avg("latency_ms").alias("avg_ms"),
        percent(F.count_if(is_error()), F.count("*")).alias("error_pct"),
    )
    return join_summaries(
        RUN_KEY_COLUMNS,
        metrics_df,
        indexed_percentiles(samples_df, RUN_KEY_COLUMNS, "latency_ms", {"p90_ms": 0.9}),
    )


def slo_check(
    samples_df: DataFrame,
    runs_df: DataFrame,
    limits: Mapping[str, Mapping[str, float]] = SLO_LIMITS,
) -> DataFrame:
    """Check each run against the SLOs for its test type, returning one row per run and criterion.

    Only a value strictly above its limit is a breach.
    """
    checks = [
        F.struct(
            F.lit(test_type).alias("applies_to"),
            F.lit(criterion).alias("criterion"),
            F.col(criterion).cast("double").alias("observed"),
            F.lit(float(limit)).alias("limit_value"),
        )
        for test_type, criteria in limits.items()
        for criterion, limit in criteria.items()
    ]
    return (
        runs_df.join(service_level_indicators(samples_df), "run_id", "left")
        .select("run_id", "test_type", F.inline(F.array(*checks)))
        .filter(F.col("test_type") == F.col("applies_to"))
        .drop("test_type", "applies_to")
        .withColumn(
            "breached",
            F.coalesce(F.col("observed") > F.col("limit_value"), F.lit(False)),
        )
        .withColumn("run_failed", F.max("breached").over(Window.partitionBy("run_id")))
    )


def running_throughput(samples_df: DataFrame) -> DataFrame:
    """Compute each run's cumulative totals, interval rate and running mean rate for every second with requests."""
    per_second_df = samples_df.groupBy(
        "run_id", bucket_start("started_at", SECOND).alias("second_start")
    ).agg(
        F.sum("n_events").alias("events"),
        F.count("*").alias("requests"),
        F.count_if(is_error()).alias("errors"),
    )
    counters = ("events", "requests", "errors")
    cumulative_df = GroupOrder.by_day(RUN_KEY_COLUMNS, "second_start").scan(
        per_second_df,
        first=min_before("second_start"),
        previous=max_before("second_start"),
        **{f"total_{counter}": sum_before(counter) for counter in counters},
    )
    running_totals = {
        f"total_{counter}": F.col(f"total_{counter}") + F.col(counter)
        for counter in counters
    }
    interval_seconds = F.coalesce(seconds_between("previous", "second_start"), F.lit(1))
    elapsed_seconds = coalesce_zero(seconds_between("first", "second_start")) + 1
    return cumulative_df.withColumns(running_totals).select(
        "run_id",
        "second_start",
        *running_totals,
        (F.col("events") / interval_seconds).alias("interval_rate"),
        (F.col("total_events") / elapsed_seconds).alias("avg_rate"),
    )


def request_concurrency(samples_df: DataFrame) -> DataFrame:
    """Return each run's peak and mean request concurrency, and when the peak was first reached.

    A cumulative sum of starts minus ends per timestamp avoids comparing requests pairwise.
    """
    completed_df = samples_df.filter(F.col("latency_ms") > 0)
    start_micros = F.unix_micros("started_at")
    end_micros = start_micros + F.col("latency_ms") * 1000
    deltas_df = completed_df.select(
        "run_id",
        F.stack(F.lit(2), start_micros, F.lit(1), end_micros, F.lit(-1)).alias(
            "micros", "change"
        ),
    )
    net_deltas_df = deltas_df.groupBy("run_id", "micros").agg(
        F.sum("change").alias("change")
    )
    peak = F.max(
        F.struct(
            (F.col("before") + F.col("change")).alias("level"),
            (-F.col("micros")).alias("earliness"),
        )
    )
    peaks_df = (
        GroupOrder.sampled(deltas_df, RUN_KEY_COLUMNS, ["micros"])
        .scan(net_deltas_df, before=sum_before("change"))
        .groupBy("run_id")
        .agg(
            peak["level"].alias("peak_in_flight"),
            F.timestamp_micros(-peak["earliness"]).alias("peak_at"),
        )
    )
    averages_df = completed_df.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        ratio(
            F.sum("latency_ms") * 1000.0, F.max(end_micros) - F.min(start_micros)
        ).alias("avg_in_flight"),
    )
    return averages_df.join(peaks_df, "run_id").select(
        "run_id", "requests", "peak_in_flight", "peak_at", "avg_in_flight"
    )
