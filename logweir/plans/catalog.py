"""Registry of predefined queries and their SQL equivalents."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logweir.plans.decoding import queries as decoding
from logweir.plans.load_tests import queries as load_tests
from logweir.plans.lookups import queries as lookups
from logweir.plans.operations import queries as operations
from logweir.plans.publishing import queries as publishing
from logweir.plans.storing import queries as storing
from logweir.plans.traffic import queries as traffic

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    publishing, decoding, storing, lookups, traffic, load_tests, operations
)

_SHARED_SQL_DIR = Path(__file__).parent / "shared_sql"


class SqlVersion(NamedTuple):
    """A DuckDB statement that reproduces a query's result, except for `omitted` columns that SQL cannot compute."""

    statement: str
    omitted: list[str]


def load_sql_equivalent(query: Query) -> SqlVersion | None:
    """Load the SQL file for `query`, if one exists, and prepend the shared CTEs listed in its `uses` directive."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_shared_definitions(sql).items()
    )
    return SqlVersion(
        f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql,
        _parse_directive(sql, "omits"),
    )


def _resolve_shared_definitions(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement uses, in dependency order."""
    ctes: dict[str, str] = {}
    for name in _parse_directive(sql, "uses"):
        body = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= _resolve_shared_definitions(body) | {name: body}
    return ctes


def _parse_directive(sql: str, directive: str) -> list[str]:
    """Return the names listed in a directive comment such as `-- uses: a, b`."""
    match = re.search(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
