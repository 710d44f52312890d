"""Row numbers and running aggregates that avoid sorting a large table or group in one task.

A plain window sorts each group in a single task. Here rows are range-partitioned by sort key, each
range is sorted independently, and the aggregate of the preceding ranges is applied as an offset.

The ordering must have no ties for results to be deterministic. The sort columns are read in an
earlier pass, so checkpoint any input that is expensive or nondeterministic.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    first,
    from_json,
    get,
    lit,
    row_number,
    struct,
)

from staffloom.operators.ranges import RANGE, RangePartitioner

Aggregate = Callable[[str], Column]

# The window frame of a running aggregate; only 'so_far' includes the current row.
Frame = Literal["so_far", "before", "after"]

# A group's buckets are hash-partitioned, so each task needs several small ones to balance the load.
_BUCKETS_PER_TASK = 8

# A row's position in its partition, which Spark documents as the lower 33 bits of this id.
_ROW_INDEX = f"(monotonically_increasing_id() % {2**33}L)"


def number_rows(
    rows: DataFrame, name: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as column ``name``. The result is sorted by it."""
    return RowNumberer(rows.select(*order_by)).apply(rows, name, start).drop(RANGE)


class RowNumberer:
    """A two-step form of ``number_rows``, for rows that should be computed only once.

    ``keys`` must hold the sort columns of exactly those rows, but can come from a cheaper source.
    """

    def __init__(self, keys: DataFrame):
        self._ranges = RangePartitioner.of(keys)
        self._earlier = lit(0)
        if self._ranges.cuts:
            (self._earlier,) = _range_offsets(self._ranges.assign(keys), F.count("*"))

    def apply(
        self,
        rows: DataFrame,
        name: str,
        start: int = 1,
        details: DataFrame | None = None,
    ) -> DataFrame:
        """Add row numbers as column ``name``, keeping the ``RANGE`` column in the result.

        ``details`` are looked up in the same shuffle, which avoids a separate join of wide rows.
        They match by null-safe equality on the shared columns, which must include the sort
        columns. Detail rows that match the same row must agree.
        """
        partitioned = (
            self._dealt(rows) if details is None else self._dealt_with(rows, details)
        )
        ordered = partitioned.sortWithinPartitions(RANGE, *self._ranges.columns.names)
        return ordered.withColumn(
            name, expr(f"{_ROW_INDEX} + {start}L") + self._earlier
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return self._ranges.assign(rows).repartitionById(
            len(self._ranges.cuts) + 1, RANGE
        )

    def _dealt_with(self, rows: DataFrame, details: DataFrame) -> DataFrame:
        keys = [name for name in details.columns if name in rows.columns]
        window = Window.partitionBy(
            RANGE, *dict.fromkeys([*self._ranges.columns.names, *keys])
        )
        lookups = {
            name: first(name, True).over(window) for name in details.drop(*keys).columns
        }
        union = rows.withColumn("_own", lit(True)).unionByName(
            details, allowMissingColumns=True
        )
        return self._dealt(union).withColumns(lookups).filter("_own").drop("_own")


def with_running_child_counts(
    parents: DataFrame, order_by: Sequence[str], child_counts: Mapping[str, Column]
) -> DataFrame:
    """Add running child counts per range, so children can be numbered without another shuffle.

    Each of ``child_counts`` is a parent's small number of children of one type, and becomes a
    running sum for ``with_global_child_counts``. When called directly after ``RowNumberer.apply``,
    this reuses its shuffle and sort.
    """
    window = (
        Window.partitionBy(RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(count).over(window) for name, count in child_counts.items()
    }
    return parents.withColumns(running_sums)


def with_global_child_counts(
    parents: DataFrame, count_cols: Sequence[str], totals: DataFrame | None = None
) -> DataFrame:
    """Convert per-range running child counts to global ones, regardless of physical row layout.

    Pass ``totals`` to reuse precomputed maximums of ``count_cols`` for each ``RANGE``.
    """
    offsets = _range_offsets(
        parents if totals is None else totals, *map(F.max, count_cols)
    )
    return parents.withColumns(
        {c: col(c) + offset for c, offset in zip(count_cols, offsets)}
    )


def number_rows_within_groups(
    rows: DataFrame, name: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add row numbers as column ``name``, starting at 1 in each group. Groups can be any size."""
    return SkewAwareWindow(rows, group_by, order_by).number(rows, name)


class SkewAwareWindow:
    """An ordered window that splits skewed groups across tasks. Null keys form a group.

    Oversized groups are detected from ``rows``; the window then applies to any table with the same
    columns. If no group is oversized, its methods use plain windows that all share one shuffle.
    """

    def __init__(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ):
        self._within = group_by
        self._order_by = order_by
        partitioner = RangePartitioner.of(
            rows.select(*group_by, *order_by), _BUCKETS_PER_TASK
        )
        self._ranges = partitioner.inside_large_groups(group_by)

    @property
    def splits_groups(self) -> bool:
        """Whether any group is split into buckets, which makes each method read its input twice."""
        return bool(self._ranges.cuts)

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add row numbers as column ``name``, starting at 1 in each group."""
        return self.running(rows, {name: lit(1).cast("bigint")})

    def running(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        aggregate: Aggregate = F.sum,
        frame: Frame = "so_far",
    ) -> DataFrame:
        """Add a running ``aggregate`` of each of ``values`` over ``frame`` within each group.

        ``aggregate`` must give the same answer when applied to its own partial results, as ``sum``,
        ``min`` and ``max`` do.
        """
        direction = desc if frame == "after" else asc
        order = list(map(direction, self._order_by))
        bounds = (Window.unboundedPreceding, 0 if frame == "so_far" else -1)
        rows = rows.withColumns(dict(values))
        if not self.splits_groups:
            group_window = (
                Window.partitionBy(*self._within).orderBy(*order).rowsBetween(*bounds)
            )
            return rows.withColumns(
                {name: aggregate(name).over(group_window) for name in values}
            )

        # Seed each range with an extra first row that aggregates the group's preceding ranges.
        bucketed = self._ranges.assign(rows)
        seed_rows = self._carried(bucketed, list(values), aggregate, direction(RANGE))
        bucket_window = (
            Window.partitionBy(*self._within, RANGE)
            .orderBy(desc_nulls_last("_carried"), *order)
            .rowsBetween(*bounds)
        )
        return (
            bucketed.unionByName(seed_rows, allowMissingColumns=True)
            .withColumns({name: aggregate(name).over(bucket_window) for name in values})
            .filter("_carried is null")
            .drop(RANGE, "_carried")
        )

    def _carried(
        self,
        bucketed: DataFrame,
        columns: list[str],
        aggregate: Aggregate,
        range_order: Column,
    ) -> DataFrame:
        """Aggregate the preceding buckets for every bucket in a group except the first."""
        # Safe to broadcast: ``MAX_SAMPLES`` caps the number of boundaries, and so of split groups.
        group_key = explode(self._ranges.cut_groups(self._within)).alias("_cut")
        split_keys = broadcast(
            bucketed.sparkSession.range(1, numPartitions=1).select(group_key)
        )
        partial_aggs = (
            bucketed.join(split_keys, struct(*self._within) == col("_cut"), "left_semi")
            .groupBy(RANGE, *self._within)
            .agg(*(aggregate(name).alias(name) for name in columns))
        )
        group_window = Window.partitionBy(*self._within).orderBy(range_order)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        return partial_aggs.select(
            RANGE,
            *self._within,
            *(aggregate(name).over(preceding_window).alias(name) for name in columns),
            (row_number().over(group_window) > 1).alias("_carried"),
        ).filter("_carried")


def _range_offsets(bucketed: DataFrame, *aggs: Column) -> list[Column]:
    """Return the sum of each aggregate in ``aggs`` over the ranges preceding a row's range."""
    totals = {
        index: values for index, *values in bucketed.groupBy(RANGE).agg(*aggs).collect()
    }
    preceding = [
        totals.get(index, [0] * len(aggs)) for index in range(max(totals, default=0))
    ]
    offsets = (
        accumulate((values[n] for values in preceding), initial=0)
        for n in range(len(aggs))
    )
    json_literals = (lit(json.dumps(list(sums))) for sums in offsets)
    return [
        get(from_json(literal, "array<bigint>"), RANGE) for literal in json_literals
    ]
