"""Load test reports computed from the event store."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import ceil_div, percent, ratio, truncated_mean
from logweir.functions.text import folded
from logweir.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    bucket_start,
    millis_between,
    add_seconds,
    seconds_between,
)
from logweir.operators.hints import broadcast_if_small
from logweir.operators.joins import join_summaries
from logweir.operators.lookups import filter_recent, is_recent, add_source_key
from logweir.operators.ordered import GroupOrder, min_before, sum_before
from logweir.operators.regression import fit_linear_regression
from logweir.reports.client import (
    RUN_KEY_COLUMNS,
    is_error,
    per_test_second,
    service_level_indicators,
)
from logweir.reports.duplicates import duplicate_audit
from logweir.reports.latency import lag_ms
from logweir.reports.throughput import landed_totals
from logweir.sources.scratch import materialize

LAG_TARGET_SECONDS = (2, 30)

# Above this many sources, skip the filter pushdown and rely on the join.
MAX_PUSHED_SOURCES = 1_000


def send_end_time() -> Column:
    return add_seconds("started_at", F.col("duration_s"))


def join_logs_to_runs(
    logs: DataFrame, runs: DataFrame, lookback: timedelta | None = None
) -> DataFrame:
    """Join each log row to every run that lists its source.

    If `lookback` is set, keep only events within that window of the run's report time. A join cannot prune a scan,
    so the runs' sources and their earliest cutoff are first pushed down to `logs` as filters.
    """
    run_sources = runs.withColumn(
        "source_key", F.explode(F.array_distinct(F.transform("sources", folded)))
    ).drop("sources")
    if "source_key" in logs.columns:
        keys = [
            key
            for (key,) in run_sources.select("source_key")
            .distinct()
            .take(MAX_PUSHED_SOURCES + 1)
        ]
        logs = (
            logs.filter(F.col("source_key").isin(keys))
            if len(keys) <= MAX_PUSHED_SOURCES
            else logs
        )
    if lookback is not None:
        logs = filter_recent(
            logs, runs.agg(F.min("reported_at")).toArrow()[0][0].as_py(), lookback
        )
    run_logs = add_source_key(logs).join(broadcast_if_small(run_sources), "source_key")
    return (
        run_logs
        if lookback is None
        else run_logs.filter(is_recent(F.col("reported_at"), lookback))
    )


def baseline_row_counts(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the store's row count at the start of each run.

    Rows are counted per interval, split at run starts and at midnight, and the counts are summed cumulatively,
    so each row is only compared with the runs that started on the same day.
    """
    starts = runs.groupBy(bucket_start("started_at", DAY).alias("day")).agg(
        F.collect_set("started_at").alias("starts")
    )
    last_start = F.array_max(
        F.filter("starts", lambda start: start <= F.col("created_at"))
    )
    interval_counts = (
        logs.withColumn("day", bucket_start("created_at", DAY))
        .join(broadcast_if_small(starts), "day", "left")
        .groupBy(F.coalesce(last_start, "day").alias("started_at"))
        .count()
    )
    timeline = join_summaries(
        ["started_at"], interval_counts, runs.select("started_at")
    )
    cumulative_counts = GroupOrder.by_day([], "started_at").scan(
        timeline, baseline_rows=sum_before("count")
    )
    return runs.join(cumulative_counts, "started_at").select("run_id", "baseline_rows")


def run_scorecard(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's peak and mean consumer (insert) and producer (enqueue) rates, drain time and lag."""
    run_logs = join_logs_to_runs(logs, runs)
    sides = {"insert": "created_at", "enqueue": "enqueued_at"}
    side_times = F.create_map(
        *(
            expr
            for side, time_col in sides.items()
            for expr in (F.lit(side), F.col(time_col))
        )
    )
    span = seconds_between(F.min("first"), F.max("last"))
    metrics = {
        "peak_second": F.max("peak"),
        "peak_minute_rate": F.max("count") / MINUTE,
        "span_s": span,
        "avg_rate": ratio(F.sum("count"), span),
    }
    rates = (
        run_logs.select("run_id", F.explode(side_times).alias("side", "time"))
        .filter(F.col("time").isNotNull())
        .groupBy("run_id", "side", bucket_start("time", SECOND).alias("second"))
        .count()
        .groupBy("run_id", "side", bucket_start("second", MINUTE))
        .agg(
            F.sum("count").alias("count"),
            F.max("count").alias("peak"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .groupBy("run_id", "side")
        .agg(
            F.struct(*(metric.alias(name) for name, metric in metrics.items())).alias(
                "figures"
            )
        )
        .select(
            "run_id",
            *(
                F.when(F.col("side") == side, F.col("figures")).alias(side)
                for side in sides
            ),
        )
    )
    lag_stats = run_logs.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        truncated_mean(lag_ms()).alias("avg_lag_ms"),
        F.max(lag_ms()).alias("max_lag_ms"),
    )
    return join_summaries(RUN_KEY_COLUMNS, lag_stats, rates).select(
        "run_id",
        "n_rows",
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in sides
            for name in metrics
        ),
        (F.col("insert.span_s") - F.col("enqueue.span_s")).alias("drain_s"),
        "avg_lag_ms",
        "max_lag_ms",
    )


def run_comparison(logs: DataFrame, samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run with the previous run of the same test type, skipping runs that sent no requests."""
    insert_totals = landed_totals(join_logs_to_runs(logs, runs), RUN_KEY_COLUMNS)
    insert_rates = insert_totals.select(
        "run_id", ratio("n_rows", "span_seconds").alias("insert_rate")
    )
    # This window stays small: one row per load test, regardless of traffic volume.
    history_window = Window.partitionBy("test_type").orderBy("started_at", "run_id")

    def pct_change(metric: str) -> Column:
        previous = F.lag(metric).over(history_window)
        return percent(F.col(metric) - previous, previous)

    return (
        runs.join(service_level_indicators(samples), "run_id")
        .join(insert_rates, "run_id", "left")
        .withColumn("request_rate", per_test_second("requests"))
        .select(
            "run_id",
            F.lag("run_id").over(history_window).alias("previous_run_id"),
            "store_tier",
            "request_rate",
            "p90_ms",
            "insert_rate",
            pct_change("request_rate").alias("request_rate_change_pct"),
            pct_change("p90_ms").alias("p90_change_pct"),
            pct_change("insert_rate").alias("insert_rate_change_pct"),
        )
    )


def run_loss_check(logs: DataFrame, samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile acknowledged and stored event counts. Events from unanswered requests may or may not be stored."""
    sent = samples.groupBy("run_id").agg(
        F.sum("n_events").alias("sent"),
        F.sum(F.when(~is_error(), F.col("n_events"))).alias("acknowledged"),
        F.sum(F.when(F.col("status").isNull(), F.col("n_events"))).alias("unanswered"),
    )
    stored = duplicate_audit(join_logs_to_runs(logs, runs), RUN_KEY_COLUMNS).select(
        "run_id", F.col("distinct_ids").alias("stored")
    )
    shortfall = F.col("acknowledged") - F.col("stored")
    verdict = (
        F.when(shortfall > 0, "short")
        .when(-shortfall > F.col("unanswered"), "surplus")
        .otherwise("complete")
    )
    return (
        runs.select("run_id")
        .join(sent, "run_id", "left")
        .join(stored, "run_id", "left")
        .fillna(0)
        .withColumns({"missing": F.greatest(shortfall, F.lit(0)), "verdict": verdict})
    )


def lag_growth_fit(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Regress lag on enqueue time over each run's send period. A zero slope means the consumer kept up."""
    enqueued_at = F.col("enqueued_at")
    run_logs = join_logs_to_runs(logs, runs).filter(
        (enqueued_at >= F.col("started_at")) & (enqueued_at < send_end_time())
    )
    fits = fit_linear_regression(
        run_logs,
        ["run_id", "duration_s"],
        millis_between("started_at", enqueued_at) / 1000,
        lag_ms(),
    )
    metrics = {
        "start_lag_ms": F.col("intercept"),
        "growth_ms_per_s": F.col("slope"),
        "rmse_ms": F.col("rmse"),
        "end_lag_ms": F.col("intercept") + F.col("slope") * F.col("duration_s"),
    }
    metric_cols = (
        F.when(F.col("x_values") >= 3, metric).alias(name)
        for name, metric in metrics.items()
    )
    return fits.select("run_id", F.col("points").alias("n_rows"), *metric_cols)


def required_consumer_rate(
    logs: DataFrame, runs: DataFrame, targets: Sequence[int] = LAG_TARGET_SECONDS
) -> DataFrame:
    """Find the minimum constant consumer rate that keeps each run's backlog within `target_seconds` of work.

    Any interval of s seconds with a arrivals needs a rate of at least a / (s + target). Evaluating a candidate
    rate finds the intervals in which backlog accumulates, and the highest rate they need is the next candidate.
    This converges from below to the exact answer, in very few iterations because the first tries every power of two.
    """
    counts_per_second = materialize(
        join_logs_to_runs(logs, runs)
        .filter(F.col("enqueued_at").isNotNull())
        .groupBy("run_id", F.unix_seconds("enqueued_at").alias("second"))
        .count()
    )
    time_order = GroupOrder.sampled(counts_per_second, RUN_KEY_COLUMNS, ["second"])
    arrivals = time_order.scan(counts_per_second, before=sum_before("count"))

    exponents = F.sequence(F.lit(0), F.length(F.bin(F.max("count"))) - 1)
    candidates = (
        counts_per_second.groupBy("run_id")
        .agg(
            F.transform(
                exponents, lambda exponent: F.pow(2, exponent).cast("long")
            ).alias("rates")
        )
        .select("run_id", F.explode("rates").alias("rate"))
        .withColumn("target_seconds", F.explode(F.lit(list(targets))))
    )
    results = materialize(_evaluate_candidate_rates(arrivals, time_order, candidates))
    lower_bound = F.col("needed")
    while True:
        candidates = results.select(
            "run_id", "target_seconds", lower_bound.alias("rate")
        )
        results = materialize(
            _evaluate_candidate_rates(arrivals, time_order, candidates)
        )
        lower_bound = F.greatest("rate", "needed")
        if results.filter(F.col("needed") > F.col("rate")).isEmpty():
            return results.drop("needed").withColumnRenamed("rate", "required_rate")


def _evaluate_candidate_rates(
    arrivals: DataFrame, time_order: GroupOrder, candidates: DataFrame
) -> DataFrame:
    """Return the candidates' peak backlog and a lower bound (`needed`) on the required rate, per run and target."""
    # The backlog at any second has accumulated since the earlier second with the minimum slack.
    slack = F.col("before") - F.col("second").cast("decimal(12,0)") * F.col("rate")
    current = F.struct(slack.alias("slack"), "second", "before")
    backlog_start = F.least("emptiest", current)
    running_total = F.col("before") + F.col("count")
    arrival_count = running_total - backlog_start["before"]
    duration = F.col("second") - backlog_start["second"] + 1
    return (
        time_order.within("target_seconds", "rate")
        .scan(
            arrivals.join(broadcast_if_small(candidates), "run_id"),
            emptiest=min_before(current),
        )
        .groupBy("run_id", "target_seconds")
        .agg(
            F.max(running_total).alias("n_rows"),
            F.max("rate").alias("rate"),
            F.greatest(F.max(arrival_count - duration * F.col("rate")), F.lit(0)).alias(
                "peak_backlog"
            ),
            F.max(ceil_div(arrival_count, duration + F.col("target_seconds"))).alias(
                "needed"
            ),
        )
    )
