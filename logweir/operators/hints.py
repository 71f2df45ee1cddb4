"""Query plan hints based on data size and expression cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a stored table if it is small enough; otherwise rely on a shuffle join with skew handling."""
    return F.broadcast(rows) if is_small(rows) else rows


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to parallelise expensive per-row work. Large inputs are not shuffled."""
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    num_tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > 1 and size_bytes < cores * _MIN_SPLIT_BYTES
        else rows
    )


def computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent predicate pushdown from inlining the expressions that compute `columns`.

    A pushed-down filter re-evaluates an expression for every reference, which could parse a body a dozen times.
    A generator acts as a pushdown barrier, and a single-row generator stays within whole-stage code generation.
    """
    other_columns = [column for column in rows.columns if column not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns))))
