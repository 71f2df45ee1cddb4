"""Publish events to a sink, from API requests or from the store."""

import logging
from contextlib import ExitStack
from datetime import datetime
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import floor_div, coalesce_zero
from logweir.functions.text import deterministic_uuid, is_blank, utf8_length
from logweir.operators.batching import MAX_FLUSH_EVENTS, rank_in_ticks, explode_flushes
from logweir.operators.encoding import (
    MAX_SEND_BYTES,
    encode_envelopes,
    message_property,
    record_bytes,
)
from logweir.operators.joins import prefilter_by_keys, semi_join
from logweir.operators.requests import (
    EVENT_FIELDS,
    parse_requests,
    assign_event_id_and_time,
)
from logweir.schemas import INT, LONG, REQUEST_SCHEMA, STRING, TIMESTAMP, build_schema
from logweir.session import cached, run_concurrently
from logweir.sources.kafka import KafkaSink, parse_kafka_address
from logweir.sources.scratch import materialize
from logweir.sources.sinks import Sink
from logweir.sources.table import BatchId, StagedWrite, Table
from logweir.sources.topic import Topic

log = logging.getLogger(__name__)

REQUEST_OUTCOME = build_schema(
    request_id=LONG, status=INT, accepted=LONG, body_hash=LONG
)
FLUSH_RESULT = build_schema(
    correlation_id=STRING, success_count=LONG, failure_count=LONG
)

UNSENT_EVENT = build_schema(
    request_id=LONG,
    event_pos=INT,
    reason=STRING,
    correlation_id=STRING,
    event_id=STRING,
    source=STRING,
    level=STRING,
    message=STRING,
    partition_key=STRING,
    event_ts=TIMESTAMP,
)

# Escaping expands text by at most 6x, so an event whose text is below this size always fits the send limit.
_SAFE_EVENT_BYTES = MAX_SEND_BYTES // 7

SizeLimit = Literal["record", "message"]


class PublishResult(NamedTuple):
    success_count: int = 0
    failure_count: int = 0


class Publisher:
    """Sends request events to `sink` and records one row per request in the audit table at `audit`.

    An event is oversize if its full record (or just its message, with `limit_on="message"`) exceeds the send limit.
    Oversize events go to the dead-letter table `<audit>_unsent` instead. With `report_flushes`, per-flush counts
    are written to `<audit>_flushes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: Sink,
        audit: str,
        limit_on: SizeLimit = "record",
        report_flushes: bool = False,
    ):
        self.sink, self.limit_on = sink, limit_on
        self.audit = Table(spark, audit, REQUEST_OUTCOME)
        self.unsent = Table(spark, f"{self.audit.path}_unsent", UNSENT_EVENT)
        self.flushes = (
            Table(spark, f"{self.audit.path}_flushes", FLUSH_RESULT)
            if report_flushes
            else None
        )

    @classmethod
    def to_topic(
        cls,
        spark: SparkSession,
        topic: str,
        audit: str | None = None,
        limit_on: SizeLimit = "record",
    ) -> "Publisher":
        """Create a publisher for `topic`, which is either `kafka://servers/name` or a directory.

        For a directory, the audit table defaults to `<topic>_audit`. A broker always limits the full record size,
        so `limit_on` only applies to directories.
        """
        if not (address := parse_kafka_address(topic)):
            return cls(
                spark,
                Topic(spark, topic),
                audit or f"{topic.rstrip('/')}_audit",
                limit_on,
            )
        if not audit:
            raise ValueError(
                "publishing to a broker needs a location for the audit table"
            )
        return cls(spark, KafkaSink(*address), audit, report_flushes=True)

    def load(self, requests: DataFrame, now: datetime | None = None) -> PublishResult:
        """Publish the `requests` not yet in the audit table, so a growing table can be loaded incrementally.

        If a published id reappears with a different body, the load fails before anything is sent.
        Do not run concurrent loads against the same audit table.
        """
        new_requests, arrivals, count = self._unhandled(with_body_hash(requests))
        if not count:
            return PublishResult()
        return self._publish(
            rank_in_ticks(parse_requests(new_requests), arrivals, count=count), now=now
        )

    def publish_batch(self, requests: DataFrame, batch: BatchId) -> None:
        """Publish a micro-batch. On redelivery, only output missing after an earlier failure is written."""
        if not self.audit.latest().includes(batch):
            self._publish(
                rank_in_ticks(parse_requests(with_body_hash(requests)), requests), batch
            )

    def _unhandled(self, requests: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the `requests` not in the audit table, a projection of them that is cheap to sample, and their count.

        A single join with the audit table finds both new and reused ids. It shuffles body hashes rather than bodies.
        """
        if not self.audit.latest().folders:
            return requests, requests, requests.count()
        count, min_id, max_id = requests.agg(
            F.count("*"), F.min("request_id"), F.max("request_id")
        ).first()
        if not count:
            return requests, requests, 0
        audit_in_range = self.audit.read().filter(
            F.col("request_id").between(min_id, max_id)
        )
        audit_candidates = prefilter_by_keys(
            audit_in_range, "request_id", requests, count
        )
        handled = audit_candidates.select(
            "request_id", F.col("body_hash").alias("handled_hash")
        )
        observation = Observation()
        arrivals = materialize(
            requests.select("request_id", "api_instance", "received_at", "body_hash")
            .join(handled, "request_id", "left")
            .filter(~F.col("body_hash").eqNullSafe(F.col("handled_hash")))
            .observe(
                observation,
                F.count("*").alias("rows"),
                F.count_if(F.col("request_id").isNull()).alias("without_id"),
                F.min(
                    F.when(F.col("handled_hash").isNotNull(), F.col("request_id"))
                ).alias("reused_id"),
            )
            .drop("body_hash", "handled_hash")
        )
        metrics = observation.get
        if metrics["reused_id"] is not None:
            raise ValueError(
                f"request {metrics['reused_id']} was published before with another body"
            )
        unhandled = semi_join(requests, "request_id", arrivals, metrics["rows"])
        if metrics["without_id"]:
            unhandled = unhandled.unionByName(
                requests.filter(F.col("request_id").isNull())
            )
        return unhandled, arrivals, metrics["rows"]

    def _publish(
        self,
        ranked: DataFrame,
        batch: BatchId | None = None,
        now: datetime | None = None,
    ) -> PublishResult:
        """Send the events and record each request's outcome.

        The audit write is staged first but committed last, so a failure leaves the requests eligible for retry.
        """
        spark = ranked.sparkSession
        is_oversize = F.col("is_oversize")
        with cached(
            ranked.withColumn("has_large", F.exists("events", _may_exceed_send_limit))
        ) as ranked, ExitStack() as stack:

            def stage_write(table: Table, df: DataFrame) -> tuple[Table, StagedWrite]:
                return table, stack.enter_context(table.stage(df))

            # Collect metrics in the write stage, where Spark counts each task once even if it is retried.
            observation = Observation()
            outcomes = ranked.select(*REQUEST_OUTCOME.names, "has_large").observe(
                observation,
                coalesce_zero(F.sum("accepted")).alias("accepted"),
                F.count_if("has_large").alias("n_large"),
                F.bit_xor(F.xxhash64("request_id", "body_hash")).alias("content_hash"),
            )
            audit_write, events = run_concurrently(
                spark,
                partial(stage_write, self.audit, outcomes),
                lambda: self._encoded(ranked),
            )
            metrics = observation.get
            # A content-based batch id lets a topic detect the rerun of a load that failed right after sending.
            sink_batch_id = batch or BatchId(self.audit.path, metrics["content_hash"])
            writes = [
                lambda: self.sink.send(
                    events.filter(~is_oversize), metrics["accepted"], now, sink_batch_id
                ),
                lambda: metrics["n_large"]
                and self._set_aside(events.filter(F.col("has_large") & is_oversize)),
            ]
            if self.flushes:
                counts = F.count_if(~is_oversize).alias("success_count"), F.count_if(
                    is_oversize
                ).alias("failure_count")
                writes.append(
                    partial(
                        stage_write,
                        self.flushes,
                        events.groupBy("correlation_id").agg(*counts),
                    )
                )

            _, n_oversize, *flush_writes = run_concurrently(spark, *writes)
            for table, staged in [*flush_writes, audit_write]:
                table.merge_small_folders()
                table.commit_on_latest(staged, batch=batch)
        result = PublishResult(metrics["accepted"] - n_oversize, n_oversize)
        log.info("%s", result)
        return result

    def _encoded(self, ranked: DataFrame) -> DataFrame:
        events = assign_event_id_and_time(explode_flushes(ranked))
        size = record_bytes() if self.limit_on == "record" else utf8_length("message")
        is_oversize = F.when(F.col("has_large"), size).otherwise(0) > MAX_SEND_BYTES
        envelopes = encode_envelopes(
            events, RequestId="request_id", EventPosition="event_pos"
        )
        return envelopes.withColumn("is_oversize", is_oversize)

    def _set_aside(self, oversize_events: DataFrame) -> int:
        """Append new oversize events to `unsent` and return the total count, including those already recorded."""
        join_keys = ["request_id", "event_pos"]
        observation = Observation()
        existing_keys = (
            self.unsent.read()
            .select(join_keys)
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        joined = oversize_events.join(existing_keys, join_keys, "left").observe(
            observation, F.count("*").alias("rows")
        )
        self.unsent.append(
            joined.filter(F.col("is_known").isNull()).withColumn(
                "reason", F.lit("oversize")
            )
        )
        return observation.get["rows"]


def ingest_requests(
    spark: SparkSession,
    requests_path: str,
    topic: str,
    audit: str | None = None,
    now: datetime | None = None,
) -> Publisher:
    """Publish new requests from the Parquet table at `requests_path` to a directory or a broker."""
    publisher = Publisher.to_topic(spark, topic, audit)
    publisher.load(spark.read.schema(REQUEST_SCHEMA).parquet(requests_path), now)
    return publisher


def with_body_hash(requests: DataFrame) -> DataFrame:
    return requests.withColumn("body_hash", F.xxhash64("body"))


def with_request_origin(messages: DataFrame) -> DataFrame:
    """Add `request_id` and `event_pos` columns from the message properties set by `Publisher`."""
    return messages.withColumns(
        {
            "request_id": message_property("RequestId").cast("long"),
            "event_pos": message_property("EventPosition").cast("int"),
        }
    )


def with_flush_columns(logs: DataFrame) -> DataFrame:
    """Assign stored rows to flushes by row id, without a shuffle."""
    flush_id = deterministic_uuid("republish", floor_div("row_id", MAX_FLUSH_EVENTS))
    return logs.withColumns(
        {"correlation_id": flush_id, "slot": F.pmod("row_id", F.lit(MAX_FLUSH_EVENTS))}
    )


def republish(
    logs: DataFrame, sink: Sink, route_by_key: bool = False, now: datetime | None = None
) -> PublishResult:
    """Publish stored events with their original ids. Blank messages are skipped and count as failures.

    Each message carries its source row id in the `RowId` property. Rows are only shuffled with `route_by_key`,
    which preserves insertion order within each key.
    """
    is_skipped = is_blank("message")
    result = PublishResult(
        *logs.agg(F.count_if(~is_skipped), F.count_if(is_skipped)).first()
    )
    events = (
        logs.filter(~is_skipped).orderBy("row_id")
        if route_by_key
        else logs.filter(~is_skipped)
    )
    sink.send(
        encode_envelopes(with_flush_columns(events), route_by_key, RowId="row_id"),
        result.success_count,
        now,
    )
    log.info("%s", result)
    return result


def _may_exceed_send_limit(event: Column) -> Column:
    return sum(utf8_length(event[field]) for field in EVENT_FIELDS) > _SAFE_EVENT_BYTES
