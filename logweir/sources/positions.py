"""Checkpoint positions per consumer group and partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.schemas import LONG, STRING, build_schema
from logweir.sources.table import Table, retry_on_conflict

STORE_GROUP = "logs-consumer"
MONITOR_GROUP = "monitoring-consumer"
ARCHIVE_GROUP = "archive-consumer"

CHECKPOINT_POSITION_SCHEMA = build_schema(
    consumer_group=STRING, partition_id=LONG, checkpoint_sequence=LONG
)


def get_checkpoint_positions(batches: DataFrame) -> DataFrame:
    """Return the highest checkpointed sequence number for each consumer group and partition."""
    return (
        batches.filter("checkpointed")
        .groupBy("consumer_group", "partition_id")
        .agg(F.max("last_sequence").alias("checkpoint_sequence"))
    )


def get_group_positions(positions: DataFrame, group: str) -> DataFrame:
    return positions.filter(F.col("consumer_group") == group).drop("consumer_group")


class PositionTable(Table):
    """Checkpoint position table with one row per consumer group and partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CHECKPOINT_POSITION_SCHEMA)

    def advance(self, positions: DataFrame) -> None:
        """Upsert `positions`, keeping the highest sequence number for each consumer group and partition."""

        def try_upsert() -> None:
            base = self.latest()
            merged_df = (
                self.read(base)
                .unionByName(positions)
                .groupBy("consumer_group", "partition_id")
                .agg(F.max("checkpoint_sequence").alias("checkpoint_sequence"))
            )
            self.rewrite(merged_df, base, replacing=base)

        retry_on_conflict(try_upsert)
