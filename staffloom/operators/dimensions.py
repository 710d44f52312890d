"""Extract repeated values into a dimension table with surrogate keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from staffloom.functions.text import fold
from staffloom.operators.ordering import number_rows
from staffloom.scratch import checkpoint


def extract_dimension(
    df: DataFrame,
    columns: Sequence[str],
    key_col: str,
    normalize: Callable[[str], Column] = fold,
    start: int = 1,
) -> DataFrame:
    """Deduplicate the string ``columns`` and assign the surrogate key ``key_col`` in sorted order.

    Values are compared after applying ``normalize``, with nulls treated as equal. The smallest
    original value represents each group, so the result does not depend on input order.
    """
    normalized_cols = {f"_form_{name}": normalize(name) for name in columns}
    # Choosing the canonical value requires a sort, so drop exact duplicates first with a hash
    # aggregation. A plain ``distinct`` here would be optimized away.
    dimension_df = (
        df.groupBy(*columns)
        .count()
        .filter("count > 0")
        .withColumns(normalized_cols)
        .groupBy(*normalized_cols)
        .agg(F.min(struct(*columns)).alias("spelling"))
    )
    return number_rows(
        checkpoint(dimension_df), key_col, list(normalized_cols), start
    ).select(key_col, "spelling.*")
