"""Streaming producer that publishes requests to a topic."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.jobs.publish import Publisher
from logweir.schemas import REQUEST_SCHEMA
from logweir.streaming.runner import read_stream, start_stream


def start_producer(
    spark: SparkSession,
    requests_path: str,
    topic: str,
    checkpoint: str,
    max_files: int | None = None,
    interval: str | None = None,
    audit: str | None = None,
) -> StreamingQuery:
    """Stream requests from `requests_path` to a file-based topic or a broker.

    Delivery is at-least-once across restarts, and exactly-once for a file-based topic. The size limit applies
    per message, so any message small enough to be sent on its own is accepted.
    """
    publisher = Publisher.to_topic(spark, topic, audit, limit_on="message")
    requests = read_stream(spark, requests_path, REQUEST_SCHEMA, checkpoint, max_files)
    return start_stream(requests, publisher.publish_batch, checkpoint, interval)
