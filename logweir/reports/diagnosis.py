"""Bottleneck diagnosis for load tests, with supporting metrics."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import truncated_mean
from logweir.functions.times import MINUTE, bucket_number, add_seconds
from logweir.operators.joins import join_summaries
from logweir.reports.client import RUN_KEY_COLUMNS, SLO_LIMITS, service_level_indicators
from logweir.reports.latency import LATENCY_LIMIT_MS, lag_ms
from logweir.reports.runs import join_logs_to_runs, send_end_time
from logweir.reports.utilisation import (
    HIGH_THRESHOLD,
    join_to_periods,
    get_run_periods,
    get_valid_readings,
)
from logweir.sources.positions import STORE_GROUP
from logweir.sources.scratch import materialize

# If every tier's utilisation stays below this, the load was too low to reveal a bottleneck.
IDLE_PCT = 50

# The consumer had a cold start if its worker count at the start of the test was at most this share of its peak.
COLD_WORKER_SHARE = 0.5

UNDETERMINED = "undetermined"
TIERS = ("api", "consumer", "store")


def diagnose_runs(
    runs: DataFrame,
    samples: DataFrame,
    logs: DataFrame,
    batches: DataFrame,
    readings: DataFrame,
    heartbeats: DataFrame,
    limits: Mapping[str, Mapping[str, float]] = SLO_LIMITS,
    group: str = STORE_GROUP,
) -> DataFrame:
    """Identify each run's `bottleneck`: api, consumer_cold_scaling, store, too_little_load or nothing.

    Tiers are checked from upstream to downstream, because an upstream bottleneck masks downstream ones.
    Test types without an entry in `limits` use the strictest limits. A tier's utilisation is the higher of its
    send-phase and drain-phase values. Cold scaling is reported only if a scale-out was observed.
    If lag is high without a measured cause, the bottleneck is "undetermined" and `conclusive` is false.
    If the API breached its SLO and lag is also high, `next_bottleneck` is what fixing the API would expose, if known.
    """
    send_end_times = runs.select("run_id", send_end_time().alias("sending_end"))
    periods = materialize(get_run_periods(logs, runs).join(send_end_times, "run_id"))
    worker_activity = heartbeats.select("consumer_group", "worker", "seen_at").union(
        batches.select("consumer_group", "worker", "started_at")
    )
    logs_by_run = join_logs_to_runs(logs, runs).groupBy("run_id")
    metrics = join_summaries(
        RUN_KEY_COLUMNS,
        service_level_indicators(samples),
        logs_by_run.agg(
            F.count("*").alias("landed_rows"),
            truncated_mean(lag_ms()).alias("avg_lag_ms"),
        ),
        _get_peak_tier_utilisation(readings, periods),
        _count_workers(
            worker_activity.filter(F.col("consumer_group") == group), periods
        ),
    )
    runs_with_metrics = runs.join(metrics, "run_id", "left").fillna(
        0, subset=["requests", "landed_rows"]
    )
    return runs_with_metrics.select(
        "run_id", *_diagnosis_columns(limits), *metrics.columns[1:]
    )


def _finding_when(condition: Column, bottleneck: str, reason: str) -> Column:
    fields = {
        "bottleneck": bottleneck,
        "reason": reason,
        "conclusive": bottleneck != UNDETERMINED,
    }
    return F.when(
        condition,
        F.struct(*(F.lit(value).alias(name) for name, value in fields.items())),
    )


def _diagnosis_columns(limits: Mapping[str, Mapping[str, float]]) -> list[Column]:
    has_no_traffic = (F.col("landed_rows") == 0) & (F.col("requests") == 0)
    is_idle = F.greatest(*(f"{tier}_pct" for tier in TIERS)) < IDLE_PCT
    slo_breached = _breaches_slo(limits)
    downstream = _downstream_finding()
    finding = F.coalesce(
        _finding_when(has_no_traffic, "too_little_load", "nothing was sent"),
        _finding_when(
            slo_breached,
            "api",
            "requests were slower or failed more often than allowed",
        ),
        downstream,
        _finding_when(
            is_idle, "too_little_load", "everything kept up and no tier was half used"
        ),
        _finding_when(F.lit(True), "nothing", "everything kept up under load"),
    )
    columns = [
        finding[name].alias(name) for name in ("bottleneck", "reason", "conclusive")
    ]
    return [
        *columns,
        F.when(slo_breached & downstream["conclusive"], downstream["bottleneck"]).alias(
            "next_bottleneck"
        ),
    ]


def _downstream_finding() -> Column:
    """Return the finding that explains consumer lag, or null if the consumer kept up."""
    is_lagging = F.col("avg_lag_ms") > LATENCY_LIMIT_MS
    is_cold_start = F.col("early_workers").between(
        1, F.col("workers") * COLD_WORKER_SHARE
    )
    is_store_saturated = F.col("store_pct") > HIGH_THRESHOLD.limit_pct
    is_store_busier = F.col("store_pct") >= F.coalesce("consumer_pct", F.lit(0))
    return F.coalesce(
        _finding_when(
            F.col("landed_rows") == 0,
            UNDETERMINED,
            "no consumer has stored any event yet",
        ),
        _finding_when(
            is_lagging & is_store_saturated & is_store_busier,
            "store",
            "events waited on a saturated store",
        ),
        _finding_when(
            is_lagging & is_cold_start,
            "consumer_cold_scaling",
            "events waited while workers were still being added",
        ),
        _finding_when(
            is_lagging & is_store_saturated,
            "store",
            "events waited on a saturated store",
        ),
        _finding_when(
            is_lagging,
            UNDETERMINED,
            "events waited, but neither was the store saturated nor did the workers double",
        ),
    )


def _breaches_slo(limits: Mapping[str, Mapping[str, float]]) -> Column:
    def get_limit(metric: str) -> Column:
        limit_by_type = {
            test_type: slo[metric] for test_type, slo in limits.items() if metric in slo
        }
        cases = (
            F.when(F.col("test_type") == test_type, limit)
            for test_type, limit in limit_by_type.items()
        )
        return F.coalesce(*cases, F.lit(min(limit_by_type.values())))

    metrics = sorted({metric for slo in limits.values() for metric in slo})
    return reduce(or_, (F.col(metric) > get_limit(metric) for metric in metrics))


def _get_peak_tier_utilisation(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the highest mean of any metric in either the send or the drain phase, per run and tier."""
    return (
        join_to_periods(get_valid_readings(readings), "sampled_at", periods)
        .groupBy("run_id", "tier", "metric", F.col("sampled_at") > F.col("sending_end"))
        .agg(F.avg("pct").alias("pct"))
        .groupBy("run_id")
        .agg(
            *(
                F.max(F.when(F.col("tier") == tier, F.col("pct"))).alias(f"{tier}_pct")
                for tier in TIERS
            )
        )
    )


def _count_workers(worker_activity: DataFrame, periods: DataFrame) -> DataFrame:
    """Count workers active in the minute up to each run's start, and the per-minute peak until the run drained."""
    start = F.col("period_start")
    extended_periods = periods.withColumns(
        {"run_start": start, "period_start": add_seconds(start, -MINUTE)}
    )
    minute = F.when(
        F.col("seen_at") > F.col("run_start"), bucket_number("seen_at", MINUTE)
    )
    initial_workers = F.when(F.col("minute").isNull(), F.col("alive"))
    return (
        join_to_periods(worker_activity, "seen_at", extended_periods)
        .groupBy("run_id", minute.alias("minute"))
        .agg(F.count_distinct("worker").alias("alive"))
        .groupBy("run_id")
        .agg(
            F.max(initial_workers).alias("early_workers"),
            F.max("alive").alias("workers"),
        )
    )
