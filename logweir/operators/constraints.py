"""Row-level validation of the store's column constraints, so that one invalid record cannot fail an entire write."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import truncate_utf16, exceeds_utf16, utf16_length

# The store's column length limits (in UTF-16 code units, listed in validation order) and its non-nullable columns.
LENGTH_LIMITS = {"event_id": 256, "source": 100, "level": 50, "partition_key": 100}
REQUIRED_COLUMNS = ("event_id", "source", "level", "message")


def check_constraints(records: DataFrame) -> DataFrame:
    """Add `violation` (the first failing column, or null) and `violations` (the number of failing columns).

    Also adds `actual_length` and `max_length` for the first failing column. `actual_length` is null for a null value.
    """
    violation, details = _build_constraint_checks()
    return records.withColumn("violation", violation).withColumns(details)


def truncate_to_limits(records: DataFrame) -> DataFrame:
    """Truncate columns to their length limits. `event_id` is excluded, because truncating it could merge two events."""
    return records.withColumns(
        {
            column: truncate_utf16(column, limit)
            for column, limit in LENGTH_LIMITS.items()
            if column != "event_id"
        }
    )


@cache
def _build_constraint_checks() -> tuple[Column, dict[str, Column]]:
    failures = {
        column: exceeds_utf16(column, limit) for column, limit in LENGTH_LIMITS.items()
    }
    for column in REQUIRED_COLUMNS:
        failures[column] = F.col(column).isNull() | failures.get(column, False)
    violation = F.coalesce(
        *(F.when(failure, column) for column, failure in failures.items())
    )

    def lookup_by_violation(values: dict[str, Column | int]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("violation") == column, value)
                for column, value in values.items()
            )
        )

    details = {
        "actual_length": utf16_length(
            lookup_by_violation({column: F.col(column) for column in LENGTH_LIMITS})
        ),
        "max_length": lookup_by_violation(LENGTH_LIMITS),
        "violations": sum(failure.cast("int") for failure in failures.values()),
    }
    return violation, details
