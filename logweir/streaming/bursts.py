"""Detect when inserts from a source stop, so that reporting on a test run can begin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import (
    bucket_number,
    add_seconds,
    seconds_between,
    utc_date,
)
from logweir.operators.lookups import add_source_key
from logweir.operators.ordered import GroupOrder, max_before, sum_before
from logweir.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from logweir.session import cached
from logweir.sources.table import BatchId, Table
from logweir.streaming.runner import start_stream

BURST_GAP_SECONDS = 60

BURST_SCHEMA = build_schema(
    source_key=STRING,
    first_created_at=TIMESTAMP,
    last_created_at=TIMESTAMP,
    n_rows=LONG,
    drain_seconds=LONG,
    last_enqueued_at=TIMESTAMP,
    end_date=DATE,
)


class Bursts(Table):
    """Sessionizes each source's inserts into bursts, split on gaps longer than `quiet_seconds`.

    The output table also serves as the state store: new rows extend open bursts, and a late-arriving row can
    merge two closed ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, quiet_seconds: int = BURST_GAP_SECONDS
    ):
        super().__init__(spark, path, BURST_SCHEMA, ["end_date"])
        self.quiet_seconds = quiet_seconds

    def start(
        self, logs: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        timestamps = add_source_key(logs).select(
            "source_key", "enqueued_at", "created_at"
        )
        return start_stream(timestamps, self.update, checkpoint, interval)

    def update(self, logs: DataFrame, batch: BatchId) -> None:
        snapshot = self.latest()
        if snapshot.includes(batch):
            return
        # Buckets are as wide as the session gap, so a source's rows in one bucket always belong to the same burst.
        partial_bursts = logs.groupBy(
            "source_key",
            bucket_number("created_at", self.quiet_seconds).alias("bucket"),
        ).agg(
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.count("*").alias("n_rows"),
            F.max("enqueued_at").alias("last_enqueued_at"),
        )
        with cached(partial_bursts.drop("bucket")) as partial_bursts:
            cutoff_expr = utc_date(
                add_seconds(F.min("first_created_at"), -self.quiet_seconds)
            )
            cutoff_date = partial_bursts.agg(cutoff_expr.cast("string")).first()[0]
            if cutoff_date is None:
                return
            affected = snapshot.select(
                [day for day in snapshot.partitions if day >= cutoff_date]
            )
            merged = self._merge(
                self.read(affected)
                .select(*partial_bursts.columns)
                .unionByName(partial_bursts)
            )
            self.rewrite(merged, snapshot, replacing=affected, batch=batch)

    def _merge(self, partial_bursts: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max("last_created_at").alias("last_created_at"),
            F.sum("n_rows").alias("n_rows"),
            F.max("last_enqueued_at").alias("last_enqueued_at"),
        ]
        time_order = GroupOrder.sampled(
            partial_bursts, ["source_key"], [F.unix_micros("first_created_at")]
        )
        partial_bursts = partial_bursts.groupBy("source_key", "first_created_at").agg(
            *agg_exprs
        )
        start_flag = F.when(
            F.col("first_created_at") <= add_seconds("busy_until", self.quiet_seconds),
            0,
        ).otherwise(1)
        with_previous_end = time_order.scan(
            partial_bursts, busy_until=max_before("last_created_at")
        )
        return (
            time_order.scan(with_previous_end, opened=sum_before(start_flag))
            .groupBy("source_key", F.col("opened") + start_flag)
            .agg(F.min("first_created_at").alias("first_created_at"), *agg_exprs)
            .withColumn(
                "drain_seconds", seconds_between("last_enqueued_at", "last_created_at")
            )
            .withColumn("end_date", utc_date("last_created_at"))
        )
