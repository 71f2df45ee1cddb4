"""Streaming job that archives raw topic messages to files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.session import cached
from logweir.sources.messages import Archive
from logweir.sources.table import BatchId
from logweir.streaming.runner import start_stream


def start_archiver(
    messages: DataFrame, archive: Archive, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that archives each message exactly once, including poison messages.

    Late messages are still assigned to the window of their enqueue time.
    """

    def archive_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df):
            archive.add(batch_df)

    return start_stream(messages, archive_batch, checkpoint, interval)
