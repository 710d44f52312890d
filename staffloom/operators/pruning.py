"""Key-range predicates that prune scans of a large table for a small batch of keys.

Stored tables are sorted by key, so a key-range filter lets Parquet skip files, row groups and
pages. The filter allows false positives, so it must still be followed by a join.
"""

from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, shiftright, substring

MAX_RANGES = 32
MAX_BLOCKS = 10_000

# Nearby keys are first grouped into blocks, using an expression specific to their data type.
_BLOCKS = {
    "bigint": lambda key: shiftright(key, 12),
    "string": lambda key: substring(key, 1, 6),
}


def key_range_predicate(
    batch: DataFrame, key: str, stored_as: str | None = None
) -> Column:
    """Build a predicate from a few ranges that cover every non-null ``key`` in ``batch``.

    It filters the column ``stored_as``, which defaults to ``key``. If the keys span more than
    ``MAX_BLOCKS`` blocks, little could be skipped, so the predicate matches every row.
    """
    block = _BLOCKS[dict(batch.dtypes)[key]](key)
    spans = batch.filter(isnotnull(key)).groupBy(block).agg(F.min(key), F.max(key))
    spans = sorted(span[1:] for span in spans.orderBy(spans[1]).take(MAX_BLOCKS + 1))
    if not 0 < len(spans) <= MAX_BLOCKS:
        return lit(bool(spans))

    gaps = sorted(
        range(1, len(spans)), key=lambda n: -_distance(spans[n - 1][1], spans[n][0])
    )
    splits = sorted([0, *gaps[: MAX_RANGES - 1], len(spans)])
    column = col(stored_as or key)
    predicates = (
        column.between(spans[a][0], spans[b - 1][1]) for a, b in zip(splits, splits[1:])
    )
    return reduce(or_, predicates)


def _distance(low: int | str, high: int | str) -> int:
    return high - low if isinstance(low, int) else -len(commonprefix([low, high]))
