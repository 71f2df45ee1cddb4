"""Tests that approximate query results stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from logweir.jobs.summaries import KeySketches, StoredIdFilter
from logweir.operators.sketches import DISTINCT_SKETCH_BITS
from logweir.plans.catalog import QUERIES
from logweir.reports.contents import approx_hot_keys
from tests.support import get_data_dir, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["realistic", "odd"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else get_data_dir("sf0.1")


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    latency_expr = (
        "date_diff('millisecond', event_ts::TIMESTAMP, created_at::TIMESTAMP)"
    )
    sql = f"SELECT lower(rtrim(source, ' ')), list_sort(list({latency_expr})) FROM event_logs GROUP BY 1"
    exact = dict(connect_duckdb(folder).sql(sql).fetchall())
    estimates = QUERIES["approx_latency_percentiles"](spark, folder).collect()
    assert {row.source_key: row.n_rows for row in estimates} == {
        key: len(values) for key, values in exact.items()
    }
    for key, n, *percentiles in estimates:
        for p, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = (
                rank for rank, value in enumerate(exact[key], 1) if value == estimate
            )
            assert any(abs(rank - p * n) <= 0.001 * n + 1 for rank in ranks)


def test_key_cardinality_is_within_five_percent(spark, folder):
    sql = """SELECT lower(rtrim(source, ' ')), created_at::DATE, count(*), list(lower(rtrim(partition_key, ' ')))
             FROM event_logs GROUP BY 1, 2 ORDER BY 1, 2"""
    exact = connect_duckdb(folder).sql(sql).fetchall()
    estimates = collect_sorted_rows(QUERIES["approx_distinct_keys"](spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    cumulative_keys = {}
    for (source, _, _, keys), (*_, daily_estimate, cumulative_estimate) in zip(
        exact, estimates
    ):
        keys = set(keys) - {None}
        cumulative_keys[source] = cumulative_keys.get(source, set()) | keys
        assert daily_estimate == pytest.approx(len(keys), rel=0.05)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_keys[source]), rel=0.05
        )


def test_update_overwrites_sketches_only_for_affected_dates(spark, tmp_path):
    def make_logs(day: int, start: int, end: int):
        columns = {
            "source": F.lit("s"),
            "created_at": F.timestamp_seconds(F.lit(day * 86_400)),
        }
        return spark.range(start, end).withColumns(
            {**columns, "partition_key": F.col("id").cast("string")}
        )

    sketches = KeySketches(spark, f"{tmp_path}/sketches").update(
        make_logs(0, 0, 200_000).union(make_logs(1, 0, 5))
    )
    first_day, second_day = collect_sorted_rows(
        sketches.update(make_logs(1, 150_000, 400_000)).cardinality()
    )
    assert first_day[2:] == pytest.approx((200_000, 200_000, 200_000), rel=0.05)
    assert second_day[2:] == pytest.approx((250_000, 250_000, 400_000), rel=0.05)
    header_bytes = 40
    assert (
        collect_sorted_rows(sketches.read().select(F.length("sketch")))
        == [(2**DISTINCT_SKETCH_BITS + header_bytes,)] * 2
    )


def test_hot_key_estimates_are_within_error_bound(spark, folder):
    sql = "SELECT lower(rtrim(partition_key, ' ')), count(*) FROM event_logs WHERE partition_key NOT NULL GROUP BY 1"
    counts = dict(connect_duckdb(folder).sql(sql).fetchall())
    total = sum(counts.values())
    hot_keys = QUERIES["approx_hot_keys"](spark, folder).collect()
    assert {key for key, count in counts.items() if count > 0.005 * total} <= {
        row.tenant_key for row in hot_keys
    }
    for key, estimate, keyed_rows in hot_keys:
        assert (
            keyed_rows == total
            and counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_detects_hot_keys_when_cardinality_far_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 199 == 0, "just over")
        .when(id_col % 251 == 0, "just under")
        .otherwise(id_col.cast("string"))
    )
    ((hot_key, estimate, total),) = approx_hot_keys(
        spark.range(1_000_000).withColumn("partition_key", key)
    ).collect()
    assert (hot_key, total) == ("just over", 1_000_000) and abs(
        estimate - total / 199
    ) <= 0.001 * total


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    stored_ids = {
        key
        for (key,) in connect_duckdb(folder)
        .sql("SELECT lower(rtrim(event_id, ' ')) FROM event_logs")
        .fetchall()
    }
    prefilter_rows = QUERIES["stored_id_prefilter"](spark, folder).collect()
    deduplicated_rows = QUERIES["dedup_within_batch"](spark, folder).collect()
    expected = {
        row.event_id.rstrip(" ").lower(): row.messages for row in deduplicated_rows
    }
    assert {row.id_key: row.messages for row in prefilter_rows} == expected
    assert all(row.maybe_stored for row in prefilter_rows if row.id_key in stored_ids)
    false_positive_flags = [
        row.maybe_stored for row in prefilter_rows if row.id_key not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.005 * len(false_positive_flags) + 2


def test_id_filter_uses_under_three_bytes_per_id(spark, tmp_path):
    logs_df = spark.range(200_000).select(
        F.md5(F.col("id").cast("string")).alias("event_id")
    )
    id_filter = StoredIdFilter(spark, f"{tmp_path}/filter").rebuild(logs_df)
    assert id_filter.file_counts().first().size_bytes < 3 * 200_000
