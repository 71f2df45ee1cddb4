"""Group events into flush batches, and split flushes into sends within the broker's size limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import int_div
from logweir.functions.text import deterministic_uuid, utf8_length
from logweir.functions.times import bucket_start
from logweir.operators.chains import greedy_chain
from logweir.operators.dedup import deduplicate_deliveries
from logweir.operators.encoding import (
    MAX_SEND_BYTES,
    MESSAGE_OVERHEAD_BYTES,
    correlation_id,
    record_bytes,
)
from logweir.operators.ordered import GroupOrder, group_sum, sum_before
from logweir.operators.requests import get_accepted_events
from logweir.schemas import POSITION_COLUMNS
from logweir.sources.scratch import materialize

# A flush is triggered at this many events or on the next timer tick. Size-triggered flushes do not reset the timer.
MAX_FLUSH_EVENTS = 500
FLUSH_TICK_MS = 100

FLUSH_KEYS = ("api_instance", "tick_start", "batch_no")


def assign_batches(
    parsed: DataFrame,
    requests: DataFrame | None = None,
    max_events: int = MAX_FLUSH_EVENTS,
    tick_ms: int = FLUSH_TICK_MS,
) -> DataFrame:
    """Return the accepted events of `parsed` requests with flush keys, `slot`, `batch_size` and `correlation_id`."""
    return explode_flushes(rank_in_ticks(parsed, requests, tick_ms), max_events)


def rank_in_ticks(
    parsed: DataFrame,
    requests: DataFrame | None = None,
    tick_ms: int = FLUSH_TICK_MS,
    count: int | None = None,
) -> DataFrame:
    """Add to each request the preceding and total counts of accepted events for its API instance and tick.

    This is the only shuffle, and it runs before requests are exploded into events. Unless `parsed` is cached, also
    pass the raw `requests` so that skewed ticks can be detected without parsing bodies. `count` is the number of
    requests, if known.
    """
    tick_start = bucket_start("received_at", tick_ms / 1000)
    sampling_input = (parsed if requests is None else requests).withColumn(
        "tick_start", tick_start
    )
    tick_order = GroupOrder.sampled(
        sampling_input,
        ["api_instance", "tick_start"],
        [F.unix_micros("received_at"), "request_id"],
        count,
    )
    return tick_order.scan(
        parsed.withColumn("tick_start", tick_start),
        _earlier=sum_before("accepted"),
        _in_tick=group_sum("accepted"),
    )


def explode_flushes(ranked: DataFrame, max_events: int = MAX_FLUSH_EVENTS) -> DataFrame:
    """Explode requests into accepted events and assign flushes. Accepts any subset of the `rank_in_ticks` output."""
    event_index = F.col("_earlier") + F.col("event_pos")
    remaining = F.col("_in_tick") - F.col("batch_no") * max_events
    return (
        get_accepted_events(ranked)
        .withColumns(
            {
                "batch_no": int_div(event_index, max_events),
                "slot": (event_index % max_events).cast("int"),
            }
        )
        .withColumn("batch_size", F.least(remaining, F.lit(max_events)).cast("int"))
        .withColumn(
            "correlation_id",
            deterministic_uuid(
                "flush", F.unix_millis("tick_start"), "batch_no", "api_instance"
            ),
        )
        .drop("_earlier", "_in_tick")
    )


def assign_sends(envelopes: DataFrame, max_bytes: int = MAX_SEND_BYTES) -> DataFrame:
    """Add a zero-based `send_no` per flush. In `slot` order, an event that does not fit starts a new send.

    A publisher's flush has a bounded number of events, so it is safe to process in a single task. Sizes are
    collected only for the rare flush that needs more than one send.
    """
    flush_window = Window.partitionBy(
        *(
            FLUSH_KEYS
            if set(FLUSH_KEYS) <= set(envelopes.columns)
            else ["correlation_id"]
        )
    ).orderBy("slot")
    total = F.sum("size_bytes").over(
        flush_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sizes = F.collect_list(
        F.when(F.col("_total") > max_bytes, F.col("size_bytes"))
    ).over(flush_window)

    def make_state(send_no: Column, used_bytes: Column) -> Column:
        return F.struct(
            send_no.alias("number"), used_bytes.cast("long").alias("filled")
        )

    def add_event(acc: Column, size: Column) -> Column:
        send_no = acc["number"]
        used_bytes = acc["filled"] + size
        return F.when(
            used_bytes <= max_bytes, make_state(send_no, used_bytes)
        ).otherwise(make_state(send_no + 1, size))

    return (
        envelopes.withColumn("size_bytes", record_bytes())
        .withColumn("_total", total)
        .withColumn(
            "send_no",
            F.aggregate(sizes, make_state(F.lit(0), F.lit(0)), add_event)["number"],
        )
        .drop("_total")
    )


def pack_by_size(
    messages: DataFrame,
    max_bytes: int = MAX_SEND_BYTES,
    overhead: int = MESSAGE_OVERHEAD_BYTES,
) -> DataFrame:
    """Split each flush, in arrival order, into packs of at most `max_bytes`, numbered from 0.

    Uses next-fit bin packing: a message that does not fit the current pack starts a new one. A message larger than
    `max_bytes` is flagged `oversize` and has a null `pack_no`. A message without a correlation id is treated as its
    own flush. A running total determines each flush's first pack, which is nearly always the only one; only the
    overflow is packed sequentially.
    """
    sized = messages.withColumns(
        {
            "correlation_id": correlation_id(),
            "size_bytes": utf8_length("body") + overhead,
        }
    )
    size = F.col("size_bytes")
    end_offset = F.col("_offset") + F.col("size_bytes")
    is_standalone = F.col("correlation_id").isNull() | (size > max_bytes)
    standalone_key = {"_alone": F.when(is_standalone, F.struct(*POSITION_COLUMNS))}

    flush_order = GroupOrder.sampled(
        sized.withColumns(standalone_key),
        ["correlation_id", *standalone_key],
        [F.unix_micros("enqueued_at"), *POSITION_COLUMNS],
    )
    deduped = deduplicate_deliveries(
        sized, "correlation_id", "size_bytes", "enqueued_at"
    ).withColumns(standalone_key)
    with_offsets = materialize(
        flush_order.scan(deduped, _offset=sum_before(size)).drop(
            "enqueued_at", *standalone_key
        )
    )

    is_overflow = ~is_standalone & (end_offset > max_bytes)
    first_packs = with_offsets.filter(~is_overflow).withColumn(
        "picks", F.when(size <= max_bytes, 0)
    )
    overflow_packs = greedy_chain(
        with_offsets.filter(is_overflow),
        ["correlation_id"],
        end_offset,
        F.col("_offset") + max_bytes + 1,
        max_bytes,
    )
    return first_packs.unionByName(overflow_packs.drop("picked")).select(
        *POSITION_COLUMNS,
        "correlation_id",
        "size_bytes",
        (size > max_bytes).alias("oversize"),
        F.col("picks").cast("int").alias("pack_no"),
    )
