"""Tests for column profiling on tables that are too large for a single task."""

from staffloom.operators import profiling
from tests.builders import to_multiset
from tests.costs import measured


def test_profiling_bounds_rows_per_task_for_large_input_partition(spark, monkeypatch):
    monkeypatch.setattr(profiling, "CELLS_PER_TASK", 2_000, raising=False)
    df = spark.range(12_000, numPartitions=1).selectExpr(
        "id as chunk",
        "concat(if(id % 2 = 0, 'a', 'A'), id div 4, if(id % 4 = 3, ' ', '')) as value",
        "if(id % 3 = 0, null, '') as row",
    )
    expected = [
        ("chunk", 12_000, 0, 12_000, 12_000, 1),
        ("value", 12_000, 0, 9_000, 3_000, 2),
        ("row", 12_000, 4_000, 1, 1, 8_000),
    ]
    with measured(spark) as metrics:
        assert to_multiset(profiling.profile_columns(df)) == to_multiset(expected)
    assert 0 < metrics.rows_held_per_task < 2_000
