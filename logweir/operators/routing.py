"""Assign events to topic partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column
from logweir.operators.ordered import GroupOrder, count_before, sum_before
from logweir.operators.requests import get_accepted_events
from logweir.sources.scratch import materialize

PARTITIONS = 24


def partition_for(
    key: ColumnOrName, fallback: ColumnOrName, num_partitions: int = PARTITIONS
) -> Column:
    """Return the hash partition for `key`, or for `fallback` when the key is null."""
    key_hash = F.when(as_column(key).isNotNull(), F.xxhash64(key)).otherwise(
        F.xxhash64(fallback)
    )
    return F.pmod(key_hash, F.lit(num_partitions)).cast("int")


def route_by_key(events: DataFrame, num_partitions: int = PARTITIONS) -> DataFrame:
    """Route events with the same `partition_key` to one `target_partition`, ordered by `event_ts` and `row_id`.

    `key_order` and `partition_pos` are 1-based sequence numbers within the key and the partition. Keys are
    compared exactly, as on the broker. Events without a key are distributed evenly and have a null `key_order`.
    """
    routed = events.withColumn(
        "target_partition", partition_for("partition_key", "row_id", num_partitions)
    )
    order = [F.unix_micros("event_ts"), "row_id"]
    by_key = GroupOrder.sampled(routed, ["partition_key"], order)
    by_partition = GroupOrder.sampled(routed, ["target_partition"], order)
    numbered = by_partition.scan(
        by_key.scan(routed, key_order=count_before()), partition_pos=count_before()
    )
    return numbered.withColumns(
        {
            "key_order": F.when(
                F.col("partition_key").isNotNull(), F.col("key_order") + 1
            ),
            "partition_pos": F.col("partition_pos") + 1,
        }
    )


def route_round_robin(
    parsed_requests: DataFrame,
    requests: DataFrame | None = None,
    num_partitions: int = PARTITIONS,
) -> DataFrame:
    """Route each API instance's accepted events round-robin. `turn` is 1-based, so partition 1 is used first.

    Unless `parsed_requests` is cached, also pass the raw `requests`, which are much cheaper to sample.
    """
    by_instance = GroupOrder.sampled(
        parsed_requests if requests is None else requests,
        ["api_instance"],
        [F.unix_micros("received_at"), "request_id"],
    )
    if by_instance.cut:
        # Sliced groups are read twice and cover nearly every request here. Materializing is cheaper than reparsing.
        parsed_requests = materialize(parsed_requests)
    return (
        get_accepted_events(
            by_instance.scan(parsed_requests, turn=sum_before("accepted"))
        )
        .withColumn("turn", F.col("turn") + F.col("event_pos") + 1)
        .withColumn("target_partition", (F.col("turn") % num_partitions).cast("int"))
    )
