"""Small literal DataFrames that, unlike ``createDataFrame``, don't require a Python worker."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from numeric and string ``rows``; ``columns`` maps names to Spark types."""
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in columns.items())
    parsed = from_json(lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = ", ".join(
        f"cast(null as {dtype}) as `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"select {null_columns} where false")
