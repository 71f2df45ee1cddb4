"""Fan out one topic to three independent consumer groups: store, monitor and archive."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import HOUR
from logweir.sources.messages import Archive
from logweir.sources.positions import ARCHIVE_GROUP, MONITOR_GROUP, STORE_GROUP
from logweir.streaming.archiver import start_archiver
from logweir.streaming.consumer import Consumer
from logweir.streaming.monitors import PartitionMonitor

CONSUMER_GROUPS = (STORE_GROUP, MONITOR_GROUP, ARCHIVE_GROUP)


class Fanout:
    """Runs each consumer group independently, with its own query, checkpoint and output under `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        now: datetime | None = None,
        period_seconds: int = HOUR,
    ):
        self.folder = folder
        self.consumer = Consumer.in_folder(spark, folder, now)
        self.monitor = PartitionMonitor(spark, f"{folder}/monitor", period_seconds)
        self.archive = Archive(spark, f"{folder}/archive")

    def start(
        self, group: str, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query for one of `CONSUMER_GROUPS`, resuming from its checkpoint."""
        checkpoint = f"{self.folder}/checkpoints/{group}"
        if group == STORE_GROUP:
            return self.consumer.start(messages, checkpoint, interval)
        if group == MONITOR_GROUP:
            return self.monitor.start(messages, checkpoint, interval)
        if group == ARCHIVE_GROUP:
            return start_archiver(messages, self.archive, checkpoint, interval)
        raise ValueError(
            f"unknown consumer group {group!r}; expected one of {CONSUMER_GROUPS}"
        )

    def progress(self) -> DataFrame:
        """Return the last sequence number read and the output row count per consumer group and partition."""
        row_count = F.count("*").alias("output_rows")

        def summarise_output(df: DataFrame, sequence_col: str) -> DataFrame:
            return df.groupBy("partition_id").agg(
                F.max(sequence_col).alias("last_sequence"), row_count
            )

        store_counts = self.consumer.store.read().groupBy("partition_id").agg(row_count)
        progress_by_group = {
            STORE_GROUP: self.consumer.batch_log.positions()
            .join(store_counts, "partition_id", "left")
            .fillna(0),
            MONITOR_GROUP: summarise_output(self.monitor.read(), "last_sequence"),
            ARCHIVE_GROUP: summarise_output(self.archive.read(), "sequence_number"),
        }
        labelled = (
            df.select(F.lit(group).alias("consumer_group"), "*")
            for group, df in progress_by_group.items()
        )
        return reduce(DataFrame.unionByName, labelled)
