"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logweir.session import configure_session
from logweir.sources.files import NO_SUCCESS_MARKER_OPTIONS, FileSystem


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a one-machine session may do without it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the Spark application exits."""
    root = get_scratch_root(spark)
    return FileSystem(spark, root).application_folder(root, prefix)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read them back."""
    spark = configure_session(rows.sparkSession)
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate their lineage.

    Unlike a checkpoint, the Parquet copy has size statistics and supports pruning.
    """
    return write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a job-scoped `materialize` function whose output is deleted on exit."""
    root = get_scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root, "steps") as folder:
        yield lambda rows: write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")
