"""Event store backed by a SQL database table, with bulk writes over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.dedup import new_rows_only, with_id_key
from logweir.schemas import RECORD_COLUMNS
from logweir.session import cached
from logweir.sources.dialects import Dialect
from logweir.sources.store import AppendResult

MAX_WRITE_ATTEMPTS = 10
DEFAULT_MAX_CONNECTIONS = 32

# Roughly how many stored ids can be read in the time it takes to stage one and look it up.
_READS_PER_LOOKUP = 10

_EXISTING_STAGED_IDS_SQL = """(
SELECT known."row_id", known."id_key" FROM "{staging}" batch JOIN "{table}" known ON known."id_key" = batch."id_key"
) matches"""


def create_embedded_database(spark: SparkSession, directory: str) -> str:
    """Configure a temporary embedded Derby database in `directory` and return its URL. It is in-process only."""
    settings = {
        "derby.stream.error.file": f"{directory}/database.log",
        # The defaults cache 1,000 pages and preallocate 100 row ids at a time, which throttles bulk inserts.
        "derby.storage.pageCacheSize": "20000",
        "derby.language.sequence.preallocator": "10000",
        "derby.system.durability": "test",
    }
    for name, value in settings.items():
        spark._jvm.System.setProperty(name, value)
    return f"jdbc:derby:{directory}/database;create=true"


class SqlEventTable:
    """The event table `name` in the database at `url`, using at most `connections` concurrent connections.

    The default is one connection per core, up to `DEFAULT_MAX_CONNECTIONS`. `properties`, such as credentials,
    are passed to JDBC. JDBC writes timestamps in the JVM's time zone, so run Spark with `-Duser.timezone=UTC`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "event_logs",
        properties: Mapping[str, str] | None = None,
        connections: int | None = None,
        batch_rows: int = 2_000,
        dialect: Dialect = Dialect(),
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.properties = dict(properties or {})
        self.connections = connections or min(
            spark.sparkContext.defaultParallelism, DEFAULT_MAX_CONNECTIONS
        )
        self.batch_rows = batch_rows
        self.dialect = dialect

    def create_if_missing(self) -> None:
        with self._connection() as connection:
            exists = (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), self.name, None)
                .next()
            )
        if not exists:
            self._execute(self.dialect.statement(self.dialect.event_table, self.name))

    def read(self, after_row_id: int = 0) -> DataFrame:
        """Read the rows after `after_row_id` in parallel, partitioned by `row_id` range."""
        df = self._read_in_ranges(f'"{self.name}"', after_row_id, self._last_row_id())
        return df.filter(F.col("row_id") > after_row_id)

    def append_new(
        self, records: DataFrame, record_count: int | None = None
    ) -> AppendResult:
        """Insert the first record for each id not already in the table, and count the rest as duplicates.

        The unique constraint is the final guard against duplicates. If it is violated, because a concurrent writer
        or an earlier attempt of a lost task has since inserted an id, the write is retried with the records that
        are still missing. Any other error is raised.
        """
        record_count = records.count() if record_count is None else record_count
        if record_count == 0:
            return AppendResult()
        previous_max_row_id = self._last_row_id()
        load_id = uuid.uuid4().int >> 65
        for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
            try:
                with self._stored_ids(records, record_count) as existing_ids:
                    self._insert(
                        new_rows_only(records, existing_ids).withColumn(
                            "load_id", F.lit(load_id)
                        )
                    )
                break
            except Py4JJavaError as error:
                if not attempts_left or not self._is_key_conflict(error):
                    raise
        inserted_count = (
            self.read(previous_max_row_id).filter(F.col("load_id") == load_id).count()
        )
        return AppendResult(inserted_count, record_count - inserted_count)

    @contextmanager
    def _stored_ids(self, records: DataFrame, record_count: int) -> Iterator[DataFrame]:
        """Yield existing ids, including at least every id in `records` that is already stored.

        A bulk load scans every id. A batch that is small relative to the table writes its ids to a staging
        table instead, so the database can use index lookups.
        """
        max_row_id = self._last_row_id()
        if max_row_id <= record_count * _READS_PER_LOOKUP:
            yield self.read()
            return
        staging = f"{self.name}_ids_{uuid.uuid4().hex}"
        self._execute(self.dialect.statement(self.dialect.id_table, staging))
        try:
            self._write(with_id_key(records).select("id_key").distinct(), staging)
            yield self._read_in_ranges(
                _EXISTING_STAGED_IDS_SQL.format(staging=staging, table=self.name),
                0,
                max_row_id,
            )
        finally:
            self._execute(f'DROP TABLE "{staging}"')

    def _insert(self, df: DataFrame) -> None:
        # Spark binds a null string as long text, which some databases reject for a length-limited column.
        has_key = F.col("partition_key").isNotNull()
        with cached(df.select("id_key", *RECORD_COLUMNS, "load_id")) as new_records:
            # Counting also fills the cache, completing all table reads so their locks cannot block the inserts.
            if new_records.count() == 0:
                return
            self._write(new_records.filter(has_key), self.name)
            self._write(new_records.filter(~has_key).drop("partition_key"), self.name)

    def _write(self, df: DataFrame, table: str) -> None:
        # Range-partition and sort so each connection writes its own range of the id index, avoiding contention.
        sorted_df = df.repartitionByRange(
            self.connections, "id_key"
        ).sortWithinPartitions("id_key")
        writer = sorted_df.write.format("jdbc").mode("append")
        writer.options(
            **self._options(), dbtable=f'"{table}"', batchsize=self.batch_rows
        ).save()

    def _read_in_ranges(
        self, relation: str, min_row_id: int, max_row_id: int
    ) -> DataFrame:
        partitioning = {
            "partitionColumn": "row_id",
            "lowerBound": min_row_id,
            "upperBound": max(min_row_id, max_row_id) + 1,
        }
        reader = self.spark.read.format("jdbc")
        return reader.options(
            **self._options(),
            **partitioning,
            dbtable=relation,
            fetchsize=self.batch_rows,
        ).load()

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def _is_key_conflict(self, error: Py4JJavaError) -> bool:
        sql_error = self.spark._jvm.java.lang.Class.forName("java.sql.SQLException")
        states = self.dialect.conflict_states
        codes = self.dialect.conflict_codes
        cause = error.java_exception
        while cause is not None:
            if sql_error.isInstance(cause) and (
                cause.getSQLState() in states or cause.getErrorCode() in codes
            ):
                return True
            cause = cause.getCause()
        return False

    def _last_row_id(self) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f'SELECT MAX("row_id") FROM "{self.name}"'
            )
            result.next()
            return result.getLong(1)

    def _options(self) -> dict[str, Any]:
        return {**self.properties, "url": self.url, "numPartitions": self.connections}

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
