"""Reports on the distribution of sources, log levels and tenant keys in the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import coalesce_zero, percent
from logweir.functions.text import folded
from logweir.functions.times import (
    HOUR,
    bucket_start,
    millis_between,
    add_seconds,
    utc_date,
)
from logweir.operators.lookups import add_source_key
from logweir.operators.ordered import GroupOrder, max_before
from logweir.operators.sketches import distinct_sketch, find_frequent_values

# A key with more than this share of the traffic would overload a single partition.
HOT_KEY_SHARE = 0.005


def add_tenant_key(logs: DataFrame) -> DataFrame:
    """Add `tenant_key`, the normalised partition key that the store uses for comparisons."""
    return logs.withColumn("tenant_key", folded("partition_key"))


def source_mix(logs: DataFrame) -> DataFrame:
    """Return each source's share of rows and exact distinct tenant key count, with the store-wide distinct count."""
    source_tenant_counts = (
        add_tenant_key(add_source_key(logs)).groupBy("source_key", "tenant_key").count()
    )
    tenant_counts = source_tenant_counts.groupBy("tenant_key").agg(
        F.sum("count").alias("count")
    )
    totals = tenant_counts.agg(
        F.struct(F.sum("count").alias("rows"), F.count("tenant_key").alias("keys"))
    ).scalar()
    return (
        source_tenant_counts.groupBy("source_key")
        .agg(
            F.sum("count").alias("n_rows"), F.count("tenant_key").alias("distinct_keys")
        )
        .withColumn("overall", totals)
        .select(
            "source_key",
            "n_rows",
            percent("n_rows", "overall.rows").alias("share_pct"),
            "distinct_keys",
            F.col("overall.keys").alias("all_distinct_keys"),
        )
    )


def level_counts_by_source(logs: DataFrame) -> DataFrame:
    """Count rows per source, event-time hour and level, with each level's share and hour-over-hour change."""
    hour = F.col("hour_start")
    counts = (
        add_source_key(logs)
        .groupBy(
            "source_key",
            bucket_start("event_ts", HOUR).alias("hour_start"),
            folded("level").alias("level_key"),
        )
        .count()
    )
    # Copy each count into the following hour to avoid sorting a source's whole history.
    exploded_counts = counts.withColumn("age", F.explode(F.lit([0, HOUR]))).withColumn(
        "hour_start", add_seconds(hour, F.col("age"))
    )
    current, previous = (
        F.sum(F.when(F.col("age") == offset, F.col("count"))) for offset in (0, HOUR)
    )
    return (
        exploded_counts.groupBy("source_key", "hour_start", "level_key")
        .agg(
            current.alias("n_rows"),
            percent(
                current,
                F.sum(current).over(Window.partitionBy("source_key", "hour_start")),
            ).alias("share_pct"),
            (current - coalesce_zero(previous)).alias("change_rows"),
        )
        .filter(F.col("n_rows").isNotNull())
    )


def key_order_check(logs: DataFrame) -> DataFrame:
    """Count each tenant's out-of-order events (stored after a newer event) and report their maximum lateness."""
    keyed_logs = add_tenant_key(logs.filter(F.col("partition_key").isNotNull()))
    insert_order = GroupOrder.sampled(
        keyed_logs, ["tenant_key"], [F.unix_micros("created_at"), "row_id"]
    )
    is_out_of_order = F.col("event_ts") < F.col("newest")
    return (
        insert_order.scan(keyed_logs, newest=max_before("event_ts"))
        .groupBy("tenant_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_out_of_order).alias("out_of_order"),
            coalesce_zero(
                F.max(F.when(is_out_of_order, millis_between("event_ts", "newest")))
            ).alias("max_behind_ms"),
        )
    )


def approx_hot_keys(logs: DataFrame, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find tenants with more than `share` of the keyed rows, in a single pass with bounded memory.

    The threshold is 10% below `share`. This margin exceeds the sketch's error bound, so no hot key is missed.
    """
    threshold = 0.9 * share
    return (
        find_frequent_values(add_tenant_key(logs), "tenant_key", int(1 / (0.8 * share)))
        .filter(F.col("estimated_rows") >= F.col("total_rows") * threshold)
        .withColumnsRenamed({"value": "tenant_key", "total_rows": "keyed_rows"})
    )


def daily_key_sketches(logs: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of the tenant keys per source and insert date."""
    return (
        add_tenant_key(add_source_key(logs))
        .groupBy("source_key", utc_date("created_at").alias("insert_date"))
        .agg(
            F.count("*").alias("n_rows"), distinct_sketch("tenant_key").alias("sketch")
        )
    )


def key_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct tenant keys per source, using only `daily_key_sketches` output."""
    cumulative_window = Window.partitionBy("source_key").orderBy("insert_date")
    return sketches.select(
        "source_key",
        "insert_date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_to_date"
        ),
    )
