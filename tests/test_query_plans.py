"""Test the query plan properties that determine whether queries scale to much larger datasets."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.jobs import reports
from logweir.operators import lookups
from logweir.operators.decoding import get_storable_records
from logweir.operators.dedup import new_rows_only, with_id_key
from logweir.plans.catalog import QUERIES
from logweir.plans.snapshot import NOW, Snapshot
from logweir.reports.runs import join_logs_to_runs
from tests.support import get_data_dir, collect_sorted_rows

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2]
    in ("lookups", "traffic", "load_tests", "operations")
    and not query.__doc__.startswith(("Write", "Build", "Save"))
]


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_query_plan(spark, name: str) -> str:
    return get_formatted_plan(QUERIES[name](spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_cross_joins_and_row_at_a_time_python_udfs(spark, name):
    plan = get_query_plan(spark, name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert plan.count(") ArrowEvalPython") == plan.count(
        "[_shrink_batch(CASE WHEN (isnull(_frame"
    )


@pytest.mark.parametrize(
    "name",
    [
        "request_outcomes",
        "publish_metrics",
        "decode_messages",
        "delivery_reconciliation",
    ],
)
def test_json_body_is_parsed_once(spark, name):
    parsed_columns = re.findall(
        r"parseJson\(concat\(\[, (\w+)", get_query_plan(spark, name)
    )
    assert (
        parsed_columns.count("body") == 1 and len(parsed_columns) == 2
    ), "only what the first parse refuses gets a second"


def test_partial_deduplication_runs_before_shuffle(spark):
    assert re.search(
        r"row_number\(\), 1, Partial", get_query_plan(spark, "new_rows_only")
    )


def test_partial_top_k_runs_before_shuffle(spark):
    assert re.search(
        r"row_number\(\), 5, Partial", get_query_plan(spark, "hot_partition_keys")
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("latency_percentiles", {"source", "event_ts", "created_at"}),
        ("duplicate_audit", {"event_id"}),
        ("sequence_gaps", {"partition_id", "sequence_number", "enqueued_at"}),
    ],
)
def test_scans_prune_unused_columns(spark, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(spark, name))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


class TestStoreScans:
    @pytest.fixture(scope="class")
    @classmethod
    def snapshot(cls, spark) -> Snapshot:
        return Snapshot(spark, get_data_dir("sf0.001"))

    @pytest.fixture(scope="class")
    @classmethod
    def stored(cls, snapshot):
        return snapshot.store_copy()

    def test_time_lookups_prune_date_partitions(self, snapshot, stored):
        pruned_df, unpruned_df = (
            lookups.get_latest_logs_in_range(
                logs_df, NOW - timedelta(hours=13), NOW, 50
            )
            for logs_df in (stored.read(), snapshot["event_logs"])
        )
        assert re.search(
            r"PartitionFilters: .*>= 2026-02-12", get_formatted_plan(pruned_df)
        ) and "TakeOrdered" in get_formatted_plan(pruned_df)
        assert pruned_df.collect() == unpruned_df.collect()
        assert re.search(
            r"PartitionFilters: .*>= 2026-02-13",
            get_formatted_plan(lookups.filter_recent(stored.read(), NOW)),
        )

    def test_source_filters_are_pushed_down_to_parquet(self, stored):
        assert "In(source_key, [a,b])" in get_formatted_plan(
            lookups.filter_sources(stored.read(), ["A ", "b"])
        )

    def test_level_and_tenant_filters_are_pushed_down_to_parquet(
        self, snapshot, stored
    ):
        for lookup, value, pushed_filter in [
            (lookups.logs_by_level, "ERROR ", "EqualTo(level_key,error)"),
            (lookups.logs_by_partition_key, "Tenant-0", "EqualTo(tenant_key,tenant-0)"),
        ]:
            assert pushed_filter in get_formatted_plan(lookup(stored.read(), value))
            assert (
                collect_sorted_rows(lookup(stored.read(), value))
                == collect_sorted_rows(lookup(snapshot["event_logs"], value))
                != []
            )

    def test_run_source_and_cutoff_filters_are_pushed_down_to_scan(
        self, snapshot, stored
    ):
        pruned_df, unpruned_df = (
            join_logs_to_runs(logs_df, snapshot["load_runs"], lookups.LOOKBACK)
            for logs_df in (stored.read(), snapshot["event_logs"])
        )
        assert re.search(
            r"PartitionFilters: .*event_date#\d+ >= 2026-",
            get_formatted_plan(pruned_df),
        )
        assert re.search(
            r"PushedFilters: .*In\(source_key, .*GreaterThan\(event_ts",
            get_formatted_plan(pruned_df),
        )
        assert (
            collect_sorted_rows(pruned_df, "run_id", "row_id")
            == collect_sorted_rows(unpruned_df, "run_id", "row_id")
            != []
        )

    @pytest.mark.parametrize(
        "job", [reports.write_post_test_analysis, reports.write_drain_report]
    )
    def test_report_tables_reuse_cached_run_rows(
        self, snapshot, stored, tmp_path, monkeypatch, job
    ):
        original_write_tables = reports.write_tables
        leaf_names = []

        def spy_write_tables(output: str, **tables: DataFrame):
            for name in tables.keys() - {"baseline"}:
                leaves = (
                    tables[name]._jdf.queryExecution().optimizedPlan().collectLeaves()
                )
                leaf_names.extend(
                    leaves.apply(n).nodeName() for n in range(leaves.size())
                )
            return original_write_tables(output, **tables)

        monkeypatch.setattr(reports, "write_tables", spy_write_tables)
        job(stored.read(), snapshot["load_runs"], str(tmp_path))
        assert set(leaf_names) == {"InMemoryRelation"}

    def test_micro_batch_uses_broadcast_join_against_store(self, snapshot, stored):
        batch_df = get_storable_records(snapshot["topic_messages"])
        plan = get_formatted_plan(
            new_rows_only(
                batch_df, stored.possible_matches(batch_df, 500, stored.latest())
            )
        )
        assert (
            "BroadcastHashJoin LeftSemi" in plan
            and "ReadSchema: struct<event_id:string,id_hash:bigint>" in plan
        )

    def test_large_batch_applies_bloom_filter_to_store_before_shuffle(
        self, snapshot, stored
    ):
        batch_df = snapshot["event_logs"].filter(F.col("row_id") % 10 == 0)
        candidates_df = stored.possible_matches(batch_df, 3_000_000, stored.latest())
        plan = candidates_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("FileScan")] and "bit_or" in plan
        matched_df = with_id_key(stored.read()).join(
            with_id_key(batch_df), "id_key", "left_semi"
        )
        assert (
            0 < matched_df.count() == candidates_df.count() < stored.read().count() / 5
        )
