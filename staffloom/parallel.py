"""Repartitioning and concurrent job helpers for improving cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

Result = TypeVar("Result")

# Once every core has a task, splitting into tasks smaller than this only adds overhead.
MIN_ROWS_PER_TASK = 20_000


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition ``df`` across all cores before work that is expensive for its input size."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = task_count(df.sparkSession)
    if num_partitions > num_cores:
        num_partitions = min(
            num_partitions, max(num_cores, df.count() // MIN_ROWS_PER_TASK)
        )
    # Hash the column; otherwise Spark could merge this into an earlier shuffle and coalesce it.
    return df.repartition(num_partitions, xxhash64(unique_column))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``jobs`` concurrently and return their results in input order.

    Jobs inherit the caller's job group. If one fails, the others finish before its exception is
    raised, so no writes are still in progress when the caller handles it.
    """
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
