"""End-to-end job that publishes requests to a topic and loads the topic into the store."""

import logging
from contextlib import ExitStack
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero
from logweir.jobs.load import load_messages
from logweir.jobs.publish import Publisher
from logweir.schemas import REQUEST_SCHEMA
from logweir.sources.messages import Quarantine
from logweir.sources.store import EventStore
from logweir.sources.topic import Topic

log = logging.getLogger(__name__)


class StageCounts(NamedTuple):
    """Per-stage counts, where accepted = oversize + published and published = quarantined + duplicates + stored."""

    requests: int
    accepted: int
    oversize: int
    published: int
    quarantined: int
    duplicates: int
    stored: int


def run_end_to_end(
    spark: SparkSession,
    requests_path: str,
    topic_path: str,
    store_path: str,
    quarantine_path: str,
    now: datetime | None = None,
    caches: ExitStack | None = None,
) -> StageCounts:
    """Publish the requests, load the topic into the store, and raise if the event counts do not reconcile.

    `caches` keeps the decoded topic cached for subsequent loads, as in `load_messages`.
    """
    publisher = Publisher.to_topic(spark, topic_path, limit_on="message")
    publisher.load(spark.read.schema(REQUEST_SCHEMA).parquet(requests_path), now)
    messages = Topic(spark, topic_path).messages()
    load_result = load_messages(
        messages,
        EventStore(spark, store_path),
        Quarantine(spark, quarantine_path),
        now,
        caches,
    )
    counts = StageCounts(
        *publisher.audit.read()
        .agg(F.count("*"), coalesce_zero(F.sum("accepted")))
        .first(),
        oversize=publisher.unsent.read().count(),
        published=load_result.received,
        quarantined=load_result.errors,
        duplicates=load_result.duplicates,
        stored=load_result.persisted,
    )
    log.info("%s", counts)
    if counts.accepted != counts.oversize + counts.published:
        raise RuntimeError(
            f"the topic does not hold exactly the accepted events: {counts}"
        )
    return counts
