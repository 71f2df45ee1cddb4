"""Resource utilisation reports and scaling alerts for the API, consumer and store tiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import MINUTE, bucket_number, bucket_start, add_seconds
from logweir.operators.chains import greedy_chain
from logweir.operators.hints import broadcast_if_small
from logweir.operators.ranges import (
    CELL_COLUMNS,
    explode_point_cells,
    explode_range_cells,
)
from logweir.reports.client import RUN_KEY_COLUMNS
from logweir.reports.runs import join_logs_to_runs, send_end_time
from logweir.reports.throughput import landed_totals
from logweir.schemas import METRIC_SAMPLE_SCHEMA
from logweir.sources.scratch import materialize


class Threshold(NamedTuple):
    """An alert threshold on a moving average, with a per-resource cooldown after each alert."""

    limit_pct: float
    window_minutes: int
    cooldown_minutes: int

    @property
    def mean_column(self) -> str:
        return f"avg_{self.window_minutes}m"


HIGH_THRESHOLD = Threshold(limit_pct=70, window_minutes=5, cooldown_minutes=5)
LOW_THRESHOLD = Threshold(limit_pct=30, window_minutes=10, cooldown_minutes=10)

_SERIES_MINUTE_COLUMNS = ("resource", "metric", "minute_start")
_FLOAT_TOLERANCE = 1e-11


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Drop null and NaN readings and deduplicate the rest."""
    return (
        readings.filter(F.col("pct").isNotNull() & ~F.isnan("pct"))
        .select(*METRIC_SAMPLE_SCHEMA.names)
        .distinct()
    )


def sustained_threshold(
    readings: DataFrame,
    high: Threshold = HIGH_THRESHOLD,
    low: Threshold = LOW_THRESHOLD,
) -> DataFrame:
    """Compute both moving averages and flag threshold breaches, per resource, metric and minute with a reading."""
    means = {
        high.mean_column: F.col("high.window_avg"),
        low.mean_column: F.col("low.window_avg"),
    }
    flags = {"is_high": F.col("high.fires"), "is_low": F.col("low.fires")}
    return (
        _evaluate_trailing_windows(readings, high, low)
        .withColumns({**means, **flags})
        .drop("high", "low")
    )


def threshold_firings(
    readings: DataFrame,
    high: Threshold = HIGH_THRESHOLD,
    low: Threshold = LOW_THRESHOLD,
) -> DataFrame:
    """Return one row per resource, metric and minute for each `rule` ("high" or "low") that fires."""
    windows = _evaluate_trailing_windows(readings, high, low)
    return (
        windows.select(*_SERIES_MINUTE_COLUMNS, F.inline(F.array("high", "low")))
        .filter("fires")
        .drop("fires")
    )


def scaling_alerts(
    readings: DataFrame,
    metric: str = "cpu",
    high: Threshold = HIGH_THRESHOLD,
    low: Threshold = LOW_THRESHOLD,
) -> DataFrame:
    """Generate scale-out and scale-in alerts with a per-resource cooldown. Suppressed alerts do not extend it."""
    is_high = F.col("high.fires")
    breaches = (
        _evaluate_trailing_windows(
            readings.filter(F.col("metric") == metric), high, low
        )
        .filter(is_high | F.col("low.fires"))
        .select(
            "resource",
            bucket_number("minute_start", MINUTE).alias("minute"),
            F.when(is_high, "scale_out").otherwise("scale_in").alias("alert"),
            F.when(is_high, F.col("high.window_avg"))
            .otherwise(F.col("low.window_avg"))
            .alias("window_avg"),
            F.when(is_high, high.cooldown_minutes)
            .otherwise(low.cooldown_minutes)
            .alias("cooldown"),
        )
    )
    minute = F.col("minute")
    cooldown_end = minute + F.greatest("cooldown", F.lit(1))
    return (
        greedy_chain(
            breaches,
            ["resource"],
            minute,
            cooldown_end,
            max(high.cooldown_minutes, low.cooldown_minutes, 1),
        )
        .filter("picked")
        .select(
            "resource",
            F.timestamp_seconds(minute * MINUTE).alias("minute_start"),
            "alert",
            "window_avg",
            F.col("picks").alias("alert_no"),
        )
    )


def get_run_periods(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's period, from its start to the later of its send end time and its last insert."""
    return runs.join(
        landed_totals(join_logs_to_runs(logs, runs), RUN_KEY_COLUMNS), "run_id", "left"
    ).select(
        "run_id",
        F.col("started_at").alias("period_start"),
        F.greatest(send_end_time(), "last_created_at").alias("period_end"),
    )


def join_to_periods(df: DataFrame, time_col: str, periods: DataFrame) -> DataFrame:
    """Range-join each row to every period containing its `time_col`, bounds inclusive. Reads `periods` twice."""
    ranges = periods.withColumns(
        {
            "_first": bucket_number("period_start", MINUTE),
            "_last": bucket_number("period_end", MINUTE),
        }
    )
    return (
        explode_point_cells(
            df.withColumn("_minute", bucket_number(time_col, MINUTE)),
            "_minute",
            ranges,
            "_first",
            "_last",
        )
        .join(
            broadcast_if_small(explode_range_cells(ranges, "_first", "_last")),
            list(CELL_COLUMNS),
        )
        .filter(F.col(time_col).between(F.col("period_start"), F.col("period_end")))
        .drop("_minute", "_first", "_last", *CELL_COLUMNS)
    )


def resource_usage(
    readings: DataFrame, periods: DataFrame, busy_pct: float = HIGH_THRESHOLD.limit_pct
) -> DataFrame:
    """Aggregate utilisation per run period, tier and metric, and count the resources averaging above `busy_pct`."""
    return (
        join_to_periods(get_valid_readings(readings), "sampled_at", periods)
        .groupBy("run_id", "tier", "metric", "resource")
        .agg(
            F.count("*").alias("readings"),
            F.sum("pct").alias("sum_pct"),
            F.max("pct").alias("max_pct"),
        )
        .groupBy("run_id", "tier", "metric")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("resources"),
            (F.sum("sum_pct") / F.sum("readings")).alias("avg_pct"),
            F.max("max_pct").alias("max_pct"),
            F.count_if(_exceeds(F.col("sum_pct") / F.col("readings"), busy_pct)).alias(
                "busy_resources"
            ),
        )
    )


def run_resource_usage(
    readings: DataFrame, logs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute `resource_usage` over each load test, including its drain time."""
    return resource_usage(readings, materialize(get_run_periods(logs, runs)))


def _exceeds(mean: Column, limit: float) -> Column:
    """Check `mean > limit` with a tolerance, so floating-point summation order cannot cause a false breach."""
    return mean > limit + _FLOAT_TOLERANCE


def _evaluate_trailing_windows(
    readings: DataFrame, high: Threshold, low: Threshold
) -> DataFrame:
    """Compute each minute's mean and evaluate both rules over the trailing windows ending at that minute.

    Each minute is exploded into the few windows that contain it, which avoids sorting a series in a single task.
    Minutes without readings are skipped and do not extend a window.
    """
    age = F.col("age")

    def evaluate_rule(rule: str, threshold: Threshold) -> Column:
        in_window = F.when(age < threshold.window_minutes, F.col("minute_avg"))
        mean = F.avg(in_window)
        fires = (
            _exceeds(mean, threshold.limit_pct)
            if rule == "high"
            else _exceeds(-mean, -threshold.limit_pct)
        )
        n_minutes = F.count(in_window).cast("int")
        fields = {
            "rule": F.lit(rule),
            "window_avg": mean,
            "n_minutes": n_minutes,
            "fires": fires,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            rule
        )

    return (
        get_valid_readings(readings)
        .groupBy(
            "resource",
            "metric",
            bucket_start("sampled_at", MINUTE).alias("minute_start"),
        )
        .agg(F.avg("pct").alias("minute_avg"))
        .withColumn(
            "age",
            F.explode(
                F.sequence(
                    F.lit(0), F.lit(max(high.window_minutes, low.window_minutes) - 1)
                )
            ),
        )
        .withColumn("minute_start", add_seconds("minute_start", age * MINUTE))
        .groupBy(*_SERIES_MINUTE_COLUMNS)
        .agg(
            F.max(F.when(age == 0, F.col("minute_avg"))).alias("minute_avg"),
            evaluate_rule("high", high),
            evaluate_rule("low", low),
        )
        .filter(F.col("minute_avg").isNotNull())
    )
