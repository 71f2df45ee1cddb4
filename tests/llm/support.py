"""Helpers for building small test corpora from synthetic words."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_dir

_WORDS = [
    "".join(random.Random(n).choices(string.ascii_lowercase, k=3 + n % 6))
    for n in range(5000)
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "page",
    "key",
    "count",
    "node",
    "root",
    "line",
    "leaf",
    "text_hash",
    "n_words",
    "ids",
    "length",
)


def generate_text(seed: int, n_words: int = 120) -> str:
    words = random.Random(seed).choices(_WORDS, k=n_words)
    return " ".join(
        word + "." * (index % (9 + seed % 5) == 8) for index, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)),
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return {
        row["doc_id"]: row[column] for row in collect_dicts(df.select("doc_id", column))
    }


def read_table_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
