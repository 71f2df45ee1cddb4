"""Compare each catalog query with its independent SQL equivalent on realistic, edge-case and empty snapshots."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from logweir.plans.catalog import QUERIES, Query, load_sql_equivalent
from tests.support import assert_same_rows, get_data_dir, connect_duckdb


def pytest_generate_tests(metafunc):
    metafunc.parametrize("query", list(QUERIES.values()), ids=list(QUERIES))


class SnapshotCase:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, folder) -> Iterator[dict[Query, Future]]:
        """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""
        selected_queries = [
            item.callspec.params["query"]
            for item in request.session.items
            if item.parent is request.node
        ]
        pool = ThreadPoolExecutor(4)
        yield {
            query: pool.submit(lambda query: query(spark, folder).toArrow(), query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)

    def test_query_runs_and_matches_sql_equivalent(self, query, results, folder):
        result = results[query].result()
        if sql := load_sql_equivalent(query):
            assert_same_rows(
                result.drop_columns(sql.omitted),
                connect_duckdb(folder).sql(sql.statement).to_arrow_table(),
            )


class TestRealisticTraffic(SnapshotCase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls) -> str:
        return get_data_dir("sf0.001")


@pytest.mark.usefixtures("everything_is_large")
class TestOddRowsWithEveryGroupSplit(SnapshotCase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, odd_folder) -> str:
        return odd_folder


class TestEmptyTables(SnapshotCase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, empty_folder) -> str:
        return empty_folder
