"""Partitioning of sort keys into ranges of roughly equal size.

Range boundaries are fixed as literals, so a retried task gets the same rows and two passes over a
table assign the same ranges. The sort order is ascending with nulls first.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from staffloom.parallel import task_count

RANGE = "key_range"

MIN_ROWS_PER_RANGE = 8_000
SAMPLES_PER_TASK = 128
MAX_SAMPLES = 500_000

_ROWS_PER_SAMPLE = 8
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RangePartitioner:
    """Ranges over sort ``columns``; ``cuts`` are the lower bounds of all ranges but the first."""

    columns: StructType
    cuts: Sequence[dict]

    @classmethod
    def of(cls, keys: DataFrame, ranges_per_task: int = 1) -> RangePartitioner:
        """Split ``keys`` into even ranges, using a sample sized by the cluster, not the data."""
        names = keys.columns
        num_tasks = task_count(keys.sparkSession)
        key_hash = xxhash64(*names)
        sampled_key = struct(*(min_by(name, key_hash).alias(name) for name in names))
        sample_size = min(num_tasks * SAMPLES_PER_TASK, MAX_SAMPLES)
        downsample_factor = 1
        if "string" in dict(keys.dtypes).values():
            # Spark uses sort-based aggregation for strings, so downsample the rows first.
            if (row_count := keys.count()) < 2 * MIN_ROWS_PER_RANGE:
                return cls(keys.schema, [])
            downsample_factor = max(row_count // (sample_size * _ROWS_PER_SAMPLE), 1)
        buckets = (
            keys.filter(pmod(F.hash(key_hash), downsample_factor) == 0)
            .groupBy(pmod(key_hash, sample_size))
            .agg(
                to_json(sampled_key, _JSON_OPTIONS).alias("key"),
                F.count("*").alias("rows"),
            )
            .collect()
        )
        sample = [json.loads(bucket.key) for bucket in buckets]
        sample.sort(key=lambda key: [(name in key, key.get(name)) for name in names])
        estimated_rows = downsample_factor * sum(bucket.rows for bucket in buckets)
        count = min(
            estimated_rows // MIN_ROWS_PER_RANGE,
            num_tasks * ranges_per_task,
            len(sample),
        )
        return cls(
            keys.schema, [sample[len(sample) * n // count] for n in range(1, count)]
        )

    def inside_large_groups(self, group_by: Sequence[str]) -> RangePartitioner:
        """Keep only boundaries in groups of the leading columns that fill at least one range."""
        groups = [tuple(map(bound.get, group_by)) for bound in self.cuts]
        bounds_per_group = Counter(groups)
        bounds = [
            bound
            for bound, group in zip(self.cuts, groups)
            if bounds_per_group[group] > 1
        ]
        return replace(self, cuts=bounds)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's zero-based ``RANGE``, using a binary search with one projection per step.

        A greater key never gets a lower range, even if Python sorted the boundaries differently
        than Spark would.
        """
        bucketed = rows.withColumns(
            {"_key": struct(*self.columns.names), RANGE: lit(0)}
        )
        search_step = expr(f"2 * {RANGE} + if(_key >= get(_pivots, {RANGE}), 1, 0)")
        for power in reversed(range(len(self.cuts).bit_length())):
            pivots = _constant_array(
                self.cuts[2**power - 1 :: 2 ** (power + 1)], self.columns
            )
            bucketed = bucketed.withColumn("_pivots", pivots).withColumn(
                RANGE, search_step
            )
        return bucketed.drop("_key", "_pivots")

    def cut_groups(self, group_by: Sequence[str]) -> Column:
        """Return a constant array of groups that contain a boundary; only they can span ranges."""
        group_schema = StructType([self.columns[name] for name in group_by])
        bound_by_group = {tuple(map(bound.get, group_by)): bound for bound in self.cuts}
        return _constant_array(list(bound_by_group.values()), group_schema)


def _constant_array(values: Sequence[dict], element_type: StructType) -> Column:
    return from_json(lit(json.dumps(values)), ArrayType(element_type), _JSON_OPTIONS)
