import duckdb
import pytest

from logweir.llm import queries
from logweir.plans.catalog import load_sql_equivalent
from tests.support import assert_same_rows, get_data_dir


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.nearest_embeddings, queries.archive_round_trip],
)
def test_query_matches_sql_equivalent(spark, query):
    data_dir = get_data_dir("sf0.1")
    connection = duckdb.connect()
    sql = load_sql_equivalent(query)
    for table in ("pages", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    assert_same_rows(
        query(spark, data_dir).drop(*sql.omitted).toArrow(),
        connection.sql(sql.statement).to_arrow_table(),
    )
