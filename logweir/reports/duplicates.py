"""Reports that detect duplicate events in the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero
from logweir.functions.times import millis_between, add_seconds
from logweir.operators.dedup import with_id_key
from logweir.operators.joins import salted_join
from logweir.operators.ordered import GroupOrder, max_before
from logweir.operators.requests import parse_requests
from logweir.schemas import PAYLOAD_COLUMNS
from logweir.sources.scratch import materialize

RETRY_SECONDS = 60


def duplicate_audit(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact counts of rows and business ids. Three copies of an id count as 2 surplus rows and 1 repeated id.

    Duplicates are identified by business id, because `row_id` is always unique.
    """
    copies = F.col("copies")
    return (
        with_id_key(logs)
        .groupBy(*by, "id_key")
        .agg(F.count("*").alias("copies"))
        .groupBy(*by)
        .agg(
            coalesce_zero(F.sum(copies)).alias("total_rows"),
            F.count("*").alias("distinct_ids"),
            coalesce_zero(F.sum(copies - 1)).alias("surplus_rows"),
            F.count_if(copies > 1).alias("repeated_ids"),
            coalesce_zero(F.max(copies)).alias("max_copies"),
        )
    )


def duplicate_rows(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows that deduplicating by id would remove."""
    audit = duplicate_audit(logs, by)
    return audit.select(
        *by, "total_rows", "distinct_ids", F.col("surplus_rows").alias("duplicate_rows")
    )


def duplicate_keys(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ids that are stored more than once."""
    return duplicate_audit(logs, by).select(*by, "repeated_ids")


def find_content_duplicates(logs: DataFrame) -> DataFrame:
    """Find rows that duplicate an earlier row's exact payload, for stores without a business id."""
    originals = (
        logs.groupBy(*PAYLOAD_COLUMNS)
        .agg(
            F.min(F.struct("created_at", "row_id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        salted_join(logs, originals, PAYLOAD_COLUMNS, ["row_id"], "inner")
        .filter(F.col("row_id") != F.col("original.row_id"))
        .select(
            "row_id",
            F.col("original.row_id").alias("original_row_id"),
            "copies",
            millis_between("original.created_at", "created_at").alias("delay_ms"),
        )
    )


def find_client_retries(
    requests: DataFrame, within_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Find requests that repeat an endpoint and body within `within_seconds`, and count the events they duplicate.

    Ids are assigned per request, so downstream duplicate checks do not catch these events.
    """
    hashed = requests.filter(F.col("body").isNotNull()).withColumn(
        "digest", F.unhex(F.sha2("body", 256))
    )
    parsed = materialize(
        parse_requests(hashed).select(
            "endpoint", "digest", "received_at", "request_id", "accepted"
        )
    )
    arrival_order = GroupOrder.sampled(
        parsed, ["endpoint", "digest"], [F.unix_micros("received_at"), "request_id"]
    )
    return (
        arrival_order.scan(
            parsed, previous=max_before(F.struct("received_at", "request_id"))
        )
        .filter(
            F.col("received_at") <= add_seconds("previous.received_at", within_seconds)
        )
        .select(
            "request_id",
            F.col("previous.request_id").alias("previous_request_id"),
            millis_between("previous.received_at", "received_at").alias("delay_ms"),
            F.col("accepted").alias("doubled_events"),
        )
    )
