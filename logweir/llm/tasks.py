"""Helpers for running this package's Arrow functions inside Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources.files import FileSystem
from logweir.sources.scratch import create_scratch_folder

# Text lengths vary by a factor of 1,000, so batches are limited by size in bytes as well as by row count.
BATCH_BYTES = 2 << 20

_PACKAGE = Path(__file__).parents[1]
_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. Only its input columns leave the JVM."""
    _prepare_session(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(process_batch, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Run `mapInArrow` with batches of bounded size."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def struct_array(**fields) -> pa.StructArray:
    arrays = [
        field if isinstance(field, pa.Array) else pa.array(field)
        for field in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def list_array(lengths: np.ndarray, values) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size, and ship a source checkout to the executors once, as `--py-files` would."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    if spark.sparkContext in _initialized_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = (
        f"{create_scratch_folder(spark, 'code')}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)
