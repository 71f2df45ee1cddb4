"""Command-line interface: one subcommand per job, with arguments derived from the matching function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir.jobs import load, maintenance, publish, reports
from logweir.jobs.rollup import LatencyRollup
from logweir.plans.catalog import QUERIES
from logweir.schemas import (
    EVENT_LOG_SCHEMA,
    LEGACY_LOG_SCHEMA,
    LOAD_RUN_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
    REQUEST_SAMPLE_SCHEMA,
)
from logweir.session import build_session
from logweir.sources.database import SqlEventTable
from logweir.sources.dialects import DIALECTS
from logweir.sources.messages import Archive, Quarantine
from logweir.sources.store import EventStore, RemovedEvents
from logweir.sources.topic import Topic
from logweir.streaming import monitors
from logweir.streaming.archiver import start_archiver
from logweir.streaming.bursts import Bursts
from logweir.streaming.consumer import start_consumer
from logweir.streaming.producer import start_producer
from logweir.streaming.runner import read_stream

_MONITORS = {
    "throughput": (monitors.ThroughputMonitor, MESSAGE_SCHEMA),
    "latency": (monitors.LatencyMonitor, EVENT_LOG_SCHEMA),
    "errors": (monitors.ErrorRateMonitor, REQUEST_SAMPLE_SCHEMA),
    "utilisation": (monitors.ThresholdMonitor, METRIC_SAMPLE_SCHEMA),
    "bursts": (Bursts, EVENT_LOG_SCHEMA),
}


def ingest(
    spark: SparkSession, requests: str, topic: str, audit: str | None = None
) -> None:
    """Publish new rows from a table of API requests to a topic (a folder or kafka://servers/name)."""
    publish.ingest_requests(spark, requests, topic, audit).audit.read().groupBy(
        "status"
    ).count().show()


def produce(
    spark: SparkSession,
    requests: str,
    topic: str,
    checkpoint: str,
    audit: str | None = None,
    interval: str | None = None,
) -> None:
    """Publish a stream of API requests to a topic (a folder or kafka://servers/name)."""
    start_producer(
        spark, requests, topic, checkpoint, interval=interval, audit=audit
    ).awaitTermination()


def consume(
    spark: SparkSession,
    topic: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    start: datetime | None = None,
    max_files: int | None = None,
    interval: str | None = None,
    table: str = "event_logs",
    dialect: Literal["standard", "postgresql", "tsql"] = "standard",
    connections: int | None = None,
) -> None:
    """Stream a topic (a folder or kafka://servers/name) into a store (a folder or a JDBC URL), one row per event."""
    if store.startswith("jdbc:"):
        store = SqlEventTable(
            spark, store, table, connections=connections, dialect=DIALECTS[dialect]
        )
    start_consumer(
        spark, topic, store, quarantine, checkpoint, start, None, max_files, interval
    ).awaitTermination()


def archive(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Capture a topic's raw messages to an archive."""
    messages = read_stream(spark, topic, MESSAGE_SCHEMA, checkpoint)
    start_archiver(
        messages, Archive(spark, output), checkpoint, interval
    ).awaitTermination()


def monitor(
    spark: SparkSession,
    kind: Literal["throughput", "latency", "errors", "utilisation", "bursts"],
    source: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update a monitoring table by streaming from a topic, a store, request samples or utilisation metrics."""
    monitor_cls, schema = _MONITORS[kind]
    table = monitor_cls(spark, output)
    table.start(
        read_stream(spark, source, schema, checkpoint), checkpoint, interval
    ).awaitTermination()
    table.read().show()


def republish(spark: SparkSession, store: str, topic: str) -> None:
    """Publish a store's events to a topic, preserving their ids."""
    print(publish.republish(_read_logs(spark, store), Topic(spark, topic)))


def restore(spark: SparkSession, source: str, store: str, quarantine: str) -> None:
    """Rebuild a store from an archive."""
    print(
        load.restore_store(
            Archive(spark, source),
            EventStore(spark, store),
            Quarantine(spark, quarantine),
        )
    )


def redrive(spark: SparkSession, quarantine: str, store: str) -> None:
    """Reprocess events that were quarantined only because their labels exceeded the length limits."""
    result = maintenance.redrive(
        Quarantine(spark, quarantine), EventStore(spark, store)
    )
    print(f"inserted {result.inserted}, dropped {result.duplicates} duplicates")


def migrate(spark: SparkSession, legacy: str, current: str, store: str) -> None:
    """Merge a legacy-schema table and a current-schema table into a new store."""
    tables = _read_table(spark, legacy, LEGACY_LOG_SCHEMA), _read_logs(spark, current)
    print(maintenance.migrate_store(EventStore(spark, store), *tables))


def deduplicate(spark: SparkSession, store: str, removed: str) -> None:
    """Deduplicate a store, keeping the first write of each event and moving duplicates to a separate table."""
    print(
        f"removed {maintenance.deduplicate_store(EventStore(spark, store), RemovedEvents(spark, removed))} rows"
    )


def compact(
    spark: SparkSession,
    store: str,
    target_file_bytes: int = maintenance.TARGET_FILE_BYTES,
    target_file_rows: int = maintenance.TARGET_FILE_ROWS,
) -> None:
    """Compact a store's small files and list the obsolete folders."""
    table = EventStore(spark, store)
    maintenance.compact_store(table, target_file_bytes, target_file_rows)
    print(*table.obsolete_folders(), sep="\n")


def expire(
    spark: SparkSession, topic: str, days: float = 1, now: datetime | None = None
) -> None:
    """Remove expired messages from a topic and list the obsolete folders."""
    table = Topic(spark, topic)
    maintenance.expire_messages(table, now or datetime.now(UTC), timedelta(days=days))
    print(*table.obsolete_folders(), sep="\n")


def rollup(spark: SparkSession, store: str, output: str) -> None:
    """Update the hourly latency rollup through yesterday."""
    print(
        *LatencyRollup(spark, output).catch_up(
            _read_logs(spark, store), datetime.now(UTC).date()
        ),
        sep="\n",
    )


def report_latency(
    spark: SparkSession, store: str, output: str, sources: str | None = None
) -> None:
    """Write the latency report for all sources, or for a comma-separated list of sources."""
    reports.write_latency_report(
        _read_logs(spark, store), output, sources.split(",") if sources else None
    ).show()


def report_runs(
    spark: SparkSession, store: str, runs: str, samples: str, output: str
) -> None:
    """Write the post-test, drain, client and SLO reports for all load tests."""
    logs_df = _read_logs(spark, store)
    runs_df = _read_table(spark, runs, LOAD_RUN_SCHEMA)
    samples_df = _read_table(spark, samples, REQUEST_SAMPLE_SCHEMA)
    reports.write_post_test_analysis(logs_df, runs_df, f"{output}/post_test").show()
    reports.write_drain_report(logs_df, runs_df, f"{output}/drain").show()
    reports.write_client_report(samples_df, runs_df, output).show()
    reports.write_slo_verdicts(samples_df, runs_df, output).filter("breached").show()


def queries(_: SparkSession) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")


def query(
    spark: SparkSession, name: str, snapshot: str, output: str | None = None
) -> None:
    """Run a built-in query on a snapshot folder, and show its result or write it as Parquet."""
    if name not in QUERIES:
        raise SystemExit(
            f"there is no query named {name}; `logweir queries` lists them"
        )
    result = QUERIES[name](spark, snapshot)
    if output:
        result.write.parquet(output)
    else:
        result.show()


COMMANDS = (
    *(ingest, produce, consume, archive, monitor),
    *(republish, restore, redrive, migrate, deduplicate, compact, expire),
    *(rollup, report_latency, report_runs, queries, query),
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="logweir", description="Log ingestion and delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_parameters(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add the command's required parameters as positional arguments and those with defaults as options."""
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        type_args = [
            arg
            for arg in get_args(parameter.annotation) or [parameter.annotation]
            if arg is not NoneType
        ]
        if get_origin(parameter.annotation) is Literal:
            kwargs = {"choices": type_args}
        else:
            kwargs = {
                "type": (
                    datetime.fromisoformat if type_args == [datetime] else type_args[0]
                )
            }
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **kwargs,
            )


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read an event store, falling back to a plain Parquet table with the event log schema."""
    store = EventStore(spark, path)
    return (
        store.read() if store.exists() else _read_table(spark, path, EVENT_LOG_SCHEMA)
    )
