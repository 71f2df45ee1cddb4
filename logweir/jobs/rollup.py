"""Hourly latency rollup, updated incrementally by insert date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from logweir.functions.numbers import int_div, overflow_safe_sum
from logweir.functions.times import HOUR, bucket_start, is_on_date, utc_date
from logweir.operators.lookups import add_source_key
from logweir.reports.latency import latency_ms
from logweir.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from logweir.session import cached
from logweir.sources.table import Table, retry_on_conflict

HOURLY_LATENCY = build_schema(
    source_key=STRING,
    hour_start=TIMESTAMP,
    n_rows=LONG,
    sum_ms=DecimalType(28),
    min_ms=LONG,
    max_ms=LONG,
    avg_ms=LONG,
    last_load_date=DATE,
    event_date=DATE,
)


class LatencyRollup(Table):
    """Latency aggregates per source and event-time hour. Late-arriving events update their original hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HOURLY_LATENCY, ["event_date"])

    def catch_up(self, logs: DataFrame, before: date | None = None) -> list[date]:
        """Backfill missing insert dates, oldest first. On a live store, pass today's date as `before`."""
        insert_dates = sorted(
            logs.agg(F.collect_set(utc_date("created_at"))).first()[0]
        )
        return [
            day
            for day in insert_dates
            if (before is None or day < before) and self.load(logs, day)
        ]

    def load(self, logs: DataFrame, day: date) -> bool:
        """Merge the rows inserted on `day` into the rollup. Return False if that date was already loaded.

        Only the affected `event_date` partitions are rewritten. The load date is recorded in the same commit, so
        rerunning after an interruption cannot double-count rows.
        """
        hourly_stats = (
            add_source_key(logs.filter(is_on_date("created_at", day)))
            .groupBy("source_key", bucket_start("event_ts", HOUR).alias("hour_start"))
            .agg(
                F.count("*").alias("n_rows"),
                overflow_safe_sum(latency_ms()).alias("sum_ms"),
                F.min(latency_ms()).alias("min_ms"),
                F.max(latency_ms()).alias("max_ms"),
            )
            .withColumns(
                {"last_load_date": F.lit(day), "event_date": utc_date("hour_start")}
            )
        )

        def try_merge() -> bool:
            base = self.latest()
            loaded_dates = base.notes.get("loads", [])
            if day.isoformat() in loaded_dates:
                return False
            affected = base.select(
                hourly_stats.agg(
                    F.collect_set(F.col("event_date").cast("string"))
                ).first()[0]
            )
            merged = _merge(
                self.read(affected).drop("avg_ms").unionByName(hourly_stats)
            )
            self.rewrite(
                merged,
                base,
                replacing=affected,
                notes={"loads": [*loaded_dates, day.isoformat()]},
            )
            return True

        with cached(hourly_stats):
            return retry_on_conflict(try_merge)


def _merge(hourly_stats: DataFrame) -> DataFrame:
    return hourly_stats.groupBy("event_date", "source_key", "hour_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("sum_ms").alias("sum_ms"),
        F.min("min_ms").alias("min_ms"),
        F.max("max_ms").alias("max_ms"),
        int_div(F.sum("sum_ms"), F.sum("n_rows")).alias("avg_ms"),
        F.max("last_load_date").alias("last_load_date"),
    )
