"""Read Parquet tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from staffloom.sources.filesystem import get_folder_size

# A single file in this size range usually has one row group, but is slow to process on one core.
_REPARTITION_SIZE_RANGE = range(2**22, 2**27)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory. Repartition a single small file across cores."""
    path = f"{corpus_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        get_folder_size(spark, path) in _REPARTITION_SIZE_RANGE
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(
            spark.sparkContext.defaultParallelism, xxhash64(df.columns[0])
        )
    return df
