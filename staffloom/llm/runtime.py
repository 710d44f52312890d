"""Helpers for running Python UDFs over Arrow batches and limiting a job's disk usage."""

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from staffloom.scratch import create_scratch_folder
from staffloom.scratch import settle as settle
from staffloom.sources.filesystem import write_bytes

MAX_BATCH_BYTES = "8m"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_app_ids: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size.

    Operators need roughly 20 times the batch size in memory, so the limit defaults to
    ``MAX_BATCH_BYTES`` unless the session already sets one.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext.applicationId not in _prepared_app_ids:
            _ship_library(spark)
            _prepared_app_ids.add(spark.sparkContext.applicationId)


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a vectorised UDF that applies ``func`` to whole Arrow arrays."""
    prepare_workers(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        # Arrow's allocator would otherwise retain a batch's peak memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, return_type)


def row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row. ``func`` may return NumPy arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_rows(*columns):
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return batch_udf(process_rows, return_type)


def concat_binary_slices(values: pa.BinaryArray, bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between consecutive ``bounds`` without copying the data."""
    _, offsets, data = values.buffers()
    new_offsets = np.frombuffer(offsets, np.int32)[values.offset + bounds]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(new_offsets), data]
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit already ships to workers.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-workers.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
