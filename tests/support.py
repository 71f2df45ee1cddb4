"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.plans.snapshot import TABLE_SCHEMAS

T0 = datetime(2026, 2, 13, 10, tzinfo=UTC)

# Valid JSON object members that each exceed one of Spark's JSON parser limits.
OVERSIZED_JSON_MEMBERS = (
    '"other":' + '[{"a":' * 50_000 + '"]"' + "}]" * 50_000,
    '"other":-' + "7" * 5_000 + ".5e3",
    f'"{"n" * 50_001}":1',
    f'"message":"\\u00e9{"m" * 20_000_001}"',
)


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def _serialize_body(body) -> str | None:
    return json.dumps(body) if isinstance(body, dict) else body


def make_request(
    request_id: int,
    body,
    endpoint: str = "single",
    seconds: float = 0,
    instance: str = "api-0",
) -> dict:
    return {
        "request_id": request_id,
        "api_instance": instance,
        "endpoint": endpoint,
        "received_at": timestamp_at(seconds),
        "body": _serialize_body(body),
    }


def make_message(
    sequence: int, body, partition: int = 0, seconds: float | None = None, **overrides
) -> dict:
    return {
        "partition_id": partition,
        "sequence_number": sequence,
        "broker_offset": sequence * 100,
        "enqueued_at": timestamp_at(sequence if seconds is None else seconds),
        "body": _serialize_body(body),
        **overrides,
    }


def log_row(
    row_id: int,
    created: float = 0,
    event: float = 0,
    enqueued: float | None = None,
    **overrides,
) -> dict:
    return {
        "row_id": row_id,
        "event_id": f"e{row_id}",
        "source": "s",
        "level": "INFO",
        "message": "m",
        "event_ts": timestamp_at(event),
        "enqueued_at": None if enqueued is None else timestamp_at(enqueued),
        "created_at": timestamp_at(created),
        **overrides,
    }


def attempt(
    batch_id: int,
    first_seq: int,
    last_seq: int,
    seconds: float = 0,
    duration: float | None = 1,
    **overrides,
) -> dict:
    return {
        "batch_id": batch_id,
        "consumer_group": "logs-consumer",
        "partition_id": 0,
        "worker": "w0",
        "first_sequence": first_seq,
        "last_sequence": last_seq,
        "started_at": timestamp_at(seconds),
        "finished_at": None if duration is None else timestamp_at(seconds + duration),
        "checkpointed": True,
        **overrides,
    }


def run(run_id: str, seconds: float = 0, duration: int = 100, **overrides) -> dict:
    return {
        "run_id": run_id,
        "test_type": "steady",
        "sources": [run_id],
        "started_at": timestamp_at(seconds),
        "duration_s": duration,
        "reported_at": timestamp_at(seconds + 1800),
        **overrides,
    }


def sample(
    sample_id: int,
    run_id: str,
    seconds: float = 0,
    latency: int | None = 10,
    status: int | None = 202,
) -> dict:
    return {
        "sample_id": sample_id,
        "run_id": run_id,
        "endpoint": "single",
        "started_at": timestamp_at(seconds),
        "n_events": 1,
        "latency_ms": latency,
        "status": status,
    }


def reading(
    seconds: float, pct: float | None, tier: str = "api", metric: str = "cpu"
) -> dict:
    return {
        "resource": f"{tier}-pool",
        "tier": tier,
        "metric": metric,
        "sampled_at": timestamp_at(seconds),
        "pct": pct,
    }


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = Path(snapshot_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got!r:.600} instead of {wanted!r:.600}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_sort_key(row: Sequence) -> list[tuple]:
        ordered_cells = sorted(
            zip(table.schema.types, row), key=lambda cell: pa.types.is_floating(cell[0])
        )
        return [(value is not None, value) for _, value in ordered_cells]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_sort_key
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
