"""Reconcile the topic stream with the stream of stored rows to track each message's ingestion status and lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import (
    DAY,
    HOUR,
    bucket_number,
    millis_between,
    add_seconds,
)
from logweir.operators.decoding import get_storable_records
from logweir.operators.dedup import id_hash, prefilter_by_ids, with_id_key
from logweir.operators.ordered import GroupOrder, min_before
from logweir.reports.latency import LATENCY_LIMIT_MS
from logweir.schemas import INT, LONG, POSITION_COLUMNS, STRING, TIMESTAMP, build_schema
from logweir.session import cached
from logweir.sources.table import BatchId, Table
from logweir.streaming.runner import start_stream

# One observation of an id, from the topic or the store. The position columns are null for store observations.
OBSERVATION_SCHEMA = build_schema(
    id_key=STRING,
    id_hash=LONG,
    seen_at=TIMESTAMP,
    partition_id=LONG,
    sequence_number=LONG,
    period=INT,
)
LANDING_SCHEMA = build_schema(
    partition_id=LONG,
    sequence_number=LONG,
    landed_at=TIMESTAMP,
    lag_ms=LONG,
    outcome=STRING,
)
_STORED_LANDING_SCHEMA = build_schema(LANDING_SCHEMA, enqueued_at=TIMESTAMP, period=INT)


class LandingTracker:
    """Matches each storable message to the earliest insert of its id within +/- `horizon_seconds` of its enqueue time.

    Observations are persisted in a state table, so either stream may run arbitrarily far ahead. Each micro-batch
    looks up the observations for its ids in a single scan and upserts outcomes only for the periods in which the
    matching messages were enqueued.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizon_seconds: int = DAY,
        limit_ms: int = LATENCY_LIMIT_MS,
        period_seconds: int = HOUR,
    ):
        self.horizon_seconds = horizon_seconds
        self.limit_ms = limit_ms
        self.period_seconds = period_seconds
        self.sightings = Table(
            spark, f"{path}/sightings", OBSERVATION_SCHEMA, ["period"]
        )
        self.outcomes = Table(
            spark, f"{path}/outcomes", _STORED_LANDING_SCHEMA, ["period"]
        )

    def start(
        self,
        messages: DataFrame,
        logs: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        return start_stream(
            self.sightings_of(messages, logs), self.update, checkpoint, interval
        )

    def sightings_of(self, messages: DataFrame, logs: DataFrame) -> DataFrame:
        records = get_storable_records(messages)
        enqueued = with_id_key(records).select(
            "id_key", F.col("enqueued_at").alias("seen_at"), *POSITION_COLUMNS
        )
        stored = with_id_key(logs).select(
            "id_key", F.col("created_at").alias("seen_at")
        )
        combined = enqueued.unionByName(stored, allowMissingColumns=True)
        return combined.withColumns(
            {
                "id_hash": id_hash(),
                "period": bucket_number("seen_at", self.horizon_seconds),
            }
        )

    def update(self, observations: DataFrame, batch: BatchId) -> None:
        """Append observations and upsert outcomes, including any left pending by a crash between the two writes."""
        snapshot = self.sightings.append(observations.distinct(), batch)
        outcomes_snapshot = self.outcomes.latest()
        pending = self.sightings.appended_between(
            outcomes_snapshot.notes.get("matched", 0), snapshot.number
        )
        if not pending.folders:
            return
        lookup_range = snapshot.select(
            {
                int(period) + offset
                for period in pending.partitions
                for offset in (-1, 0, 1)
            }
        )
        new_observations = self.sightings.read(pending)
        candidates = prefilter_by_ids(
            self.sightings.read(lookup_range),
            new_observations,
            new_observations.count(),
        )
        with cached(candidates), cached(self._match(candidates)) as matches:
            affected = outcomes_snapshot.select(
                matches.agg(F.collect_set("period")).first()[0]
            )
            combined = (
                self.outcomes.read(affected).select(matches.columns).union(matches)
            )
            self.outcomes.rewrite(
                self._judged(combined),
                outcomes_snapshot,
                affected,
                notes={"matched": snapshot.number},
            )

    def read(self) -> DataFrame:
        """Return each message's current outcome: "missing", "earlier", "on_time" or "slow"."""
        return self.outcomes.read().select(LANDING_SCHEMA.names)

    def _judged(self, matches: DataFrame) -> DataFrame:
        lag = F.col("lag_ms")
        outcome = (
            F.when(lag.isNull(), "missing")
            .when(lag < 0, "earlier")
            .when(lag <= self.limit_ms, "on_time")
        )
        return (
            matches.groupBy(*POSITION_COLUMNS, "enqueued_at", "period")
            .agg(F.min("landed_at").alias("landed_at"))
            .withColumn("lag_ms", millis_between("enqueued_at", "landed_at"))
            .withColumn("outcome", outcome.otherwise("slow"))
        )

    def _match(self, observations: DataFrame) -> DataFrame:
        """As-of join messages to inserts without materializing every pair.

        Scans each id in descending time order, keeping a running minimum of the insert time.
        """
        is_message = F.col("partition_id").isNotNull()
        seen_at = F.col("seen_at")
        sort_time = F.when(
            is_message, add_seconds(seen_at, -self.horizon_seconds)
        ).otherwise(seen_at)
        descending_order = GroupOrder.sampled(
            observations, ["id_key"], [-F.unix_micros(sort_time), *POSITION_COLUMNS]
        )
        within_horizon = F.col("landed_at") <= add_seconds(
            seen_at, self.horizon_seconds
        )
        return (
            descending_order.scan(
                observations, landed_at=min_before(F.when(~is_message, seen_at))
            )
            .filter(is_message)
            .select(
                *POSITION_COLUMNS,
                seen_at.alias("enqueued_at"),
                F.when(within_horizon, F.col("landed_at")).alias("landed_at"),
            )
            .withColumn("period", bucket_number("enqueued_at", self.period_seconds))
        )
