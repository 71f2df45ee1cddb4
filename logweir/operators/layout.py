"""Conform new records and legacy rows to the event store schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import timestamp_literal
from logweir.schemas import EVENT_LOG_SCHEMA

LEGACY_ID_PREFIX = "legacy_"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def increasing_ids(last_id: int, max_rows: int) -> Column:
    """Generate unique, increasing ids above `last_id` for up to `max_rows` rows. The ids may have gaps.

    Each partition uses its own id range, which avoids a shuffle or a second pass.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        F.spark_partition_id().cast("long") * min(max_rows, 1 << _ROW_BITS)
        + row_index
        + (last_id + 1)
    )


def assign_store_columns(
    records: DataFrame, last_row_id: int, max_rows: int, now: datetime | None = None
) -> DataFrame:
    """Add a unique `row_id` above `last_row_id` and the insert time, which is also the default for `event_ts`."""
    created_at = timestamp_literal(now)
    return records.withColumns(
        {
            "row_id": increasing_ids(last_row_id, max_rows),
            "event_ts": F.coalesce("event_ts", created_at),
            "created_at": created_at,
        }
    )


def backfill_legacy_ids(logs: DataFrame) -> DataFrame:
    """Add columns missing from a legacy schema and backfill null business ids from the row id.

    This is idempotent: rows that are already up to date are unchanged.
    """
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in EVENT_LOG_SCHEMA
        if field.name not in logs.columns
    }
    derived_id = F.concat(F.lit(LEGACY_ID_PREFIX), F.col("row_id").cast("string"))
    return (
        logs.withColumns(missing)
        .withColumn("event_id", F.coalesce("event_id", derived_id))
        .select(*EVENT_LOG_SCHEMA.names)
    )
