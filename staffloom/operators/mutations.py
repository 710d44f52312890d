"""Set-based inserts, updates and merges. The caller is responsible for writing the results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, max_by, min_by, struct, when

from staffloom.operators.ordering import number_rows

UPDATED = "updated"
UNMATCHED = "unmatched"
CONFLICT = "conflict"


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, pre-aggregating before the shuffle."""
    return _deduplicate_by_key(rows, keys, lambda row: min_by(row, order_by))


def last_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, pre-aggregating before the shuffle."""
    return _deduplicate_by_key(rows, keys, lambda row: max_by(row, order_by))


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[Column], Column]
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys).agg(aggregate(payload).alias("row")).select(*keys, "row.*")
    )


def next_key(target: DataFrame, key: str) -> int:
    """Return the maximum ``key`` in ``target`` plus one, or 1 if no key is positive."""
    return max(target.agg(F.max(key)).first()[0] or 0, 0) + 1


def with_generated_keys(
    target: DataFrame, rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive surrogate keys to ``rows``, starting after the maximum in ``target``."""
    return number_rows(rows, key, order_by, start=next_key(target, key))


def merge_update(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return all of ``target``, with ``columns`` updated from the source row with the same key.

    Nothing is inserted or deleted, and source nulls overwrite target values. The added ``outcome``
    is ``updated``, ``unmatched``, or ``conflict`` if several source rows match, in which case the
    row is unchanged. If the source is already aggregated, ``count_col`` names the column holding
    the number of original rows in each group.
    """
    updates = source.groupBy(key).agg(
        F.sum(count_col or lit(1)).alias("_matches"),
        *(first(name).alias(f"_new_{name}") for name in columns),
    )
    matches = col("_matches")
    values = {
        name: when(matches == 1, col(f"_new_{name}")).otherwise(col(name))
        for name in columns
    }
    outcome = (
        when(matches == 1, UPDATED).when(matches > 1, CONFLICT).otherwise(UNMATCHED)
    )
    merged = target.join(updates, key, "left").withColumns(values)
    return merged.select(*target.columns, outcome.alias("outcome"))
