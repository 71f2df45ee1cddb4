"""Access to snapshot tables and scratch storage for the jobs that use them."""

import uuid
from datetime import UTC, datetime, timedelta
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas
from logweir.functions.times import as_utc
from logweir.session import configure_session
from logweir.sources.database import SqlEventTable, create_embedded_database
from logweir.sources.dialects import DIALECTS
from logweir.sources.messages import Quarantine
from logweir.sources.scratch import create_scratch_folder
from logweir.sources.store import EventStore

# Default snapshot timestamp, unless overridden in the session config.
NOW = datetime(2026, 2, 13, 12, tzinfo=UTC)
NOW_SETTING = "spark.logweir.snapshot.time"

# Config prefix for the `url`, `dialect` and `connections` settings of the database used by SQL queries.
DATABASE_SETTINGS = "spark.logweir.database"

# Initial lookback for a consumer with no checkpoint.
INITIAL_BACKLOG = timedelta(hours=2)

TABLE_SCHEMAS = {
    "ingest_requests": schemas.REQUEST_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "consumer_batches": schemas.CONSUMER_BATCH_SCHEMA,
    "event_logs": schemas.EVENT_LOG_SCHEMA,
    "legacy_logs": schemas.LEGACY_LOG_SCHEMA,
    "load_runs": schemas.LOAD_RUN_SCHEMA,
    "request_samples": schemas.REQUEST_SAMPLE_SCHEMA,
    "metric_samples": schemas.METRIC_SAMPLE_SCHEMA,
    "worker_heartbeats": schemas.WORKER_HEARTBEAT_SCHEMA,
}


class Snapshot:
    """Reader for the tables in a snapshot folder.

    `snapshot["event_logs"]` reads `<folder>/event_logs.parquet` with its declared schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self.now = as_utc(
            datetime.fromisoformat(spark.conf.get(NOW_SETTING, NOW.isoformat()))
        )
        self.initial_start = self.now - INITIAL_BACKLOG

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    @cached_property
    def work(self) -> str:
        """Scratch folder on shared storage for job output, created on first access."""
        return create_scratch_folder(self.spark, "work")

    def empty_store(self) -> EventStore:
        return EventStore(self.spark, f"{self.work}/store")

    def store_copy(self) -> EventStore:
        return self.empty_store().import_logs(self["event_logs"])

    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, f"{self.work}/quarantine")

    def empty_sql_table(self) -> SqlEventTable:
        """Create a table in the configured database, or in a process-local embedded database if none is set."""
        url, dialect, connections = (
            self.spark.conf.get(f"{DATABASE_SETTINGS}.{name}", None)
            for name in ("url", "dialect", "connections")
        )
        scratch_uri = urlparse(self.work)
        if not url and (
            scratch_uri.scheme not in ("", "file")
            or not self.spark.sparkContext._jsc.isLocal()
        ):
            raise ValueError(
                f"set {DATABASE_SETTINGS}.url to the JDBC URL of a database that all executors can reach"
            )
        table = SqlEventTable(
            self.spark,
            url or create_embedded_database(self.spark, scratch_uri.path),
            f"event_logs_{uuid.uuid4().hex[:12]}",
            connections=connections and int(connections),
            dialect=DIALECTS[dialect or "standard"],
        )
        table.create_if_missing()
        return table
