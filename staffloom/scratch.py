"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staffloom.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet codec for large tables. Spark's default compresses keys, GUIDs and phone numbers poorly.
COMPRESSION_CODEC = "zstd"

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="staffloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if current_folder is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark), label).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics, so use it inside loops
    and for a join side that should be broadcast only if it turns out to be small.
    """
    spark = rows.sparkSession
    return _write_and_read(
        spark, rows, create_scratch_folder(spark, "table"), compression
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` on shared storage and have Spark clean up the upstream shuffle files.

    Nothing is recomputed from those files, so a job's peak disk usage is that of its largest step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, COMPRESSION_CODEC)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, reading them back in ``spark``."""
    with TemporaryFolder(spark, get_checkpoint_folder(spark), "table") as folder:
        yield _write_and_read(spark, rows, folder)


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")
