import random
from datetime import datetime
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, spark_partition_id

from staffloom.operators.ordering import (
    SkewAwareWindow,
    RowNumberer,
    with_global_child_counts,
    number_rows,
    number_rows_within_groups,
    with_running_child_counts,
)
from staffloom.schemas.table import Table
from staffloom.scratch import materialize
from tests.builders import to_multiset, create_df
from tests.comparison import get_physical_plan

pytestmark = pytest.mark.usefixtures("small_ranges")

ROWS = Table(
    "rows",
    {"name": "string", "moment": "timestamp_ntz", "id": "bigint", "amount": "int"},
)
ORDER = ["name", "moment", "id"]


def sorted_rows():
    """Return sorted, skewed rows: half share a name and timestamp, so only `id` can partition them."""
    rng = random.Random(1)
    names = [None, "", "é", "🌻", "\uffff", 'q"\\', *"abc"]
    timestamps = [None, datetime(1, 1, 1), datetime(2024, 3, 10, 2, 30, 0, 123456)]
    rows = [
        (
            *(
                ("b", timestamps[2])
                if n % 2
                else (rng.choice(names), rng.choice(timestamps))
            ),
            id,
            n % 7 - 2,
        )
        for n, id in enumerate([-(2**63), 2**63 - 1, *rng.sample(range(10**6), 600)])
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def largest_partition_share(df):
    sizes = to_multiset(
        [(row[0],) for row in df.select(spark_partition_id(), "*").collect()]
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_under_any_partitioning(spark, partitions):
    rows = sorted_rows()
    numbered_df = number_rows(
        create_df(spark, ROWS, rows).repartition(partitions), "n", ORDER, 2**40
    )
    assert to_multiset(numbered_df, "id", "n") == to_multiset(
        [(row[2], n) for n, row in enumerate(rows, 2**40)]
    )


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    numbered_df = number_rows(create_df(spark, ROWS, sorted_rows()), "n", ORDER)
    assert largest_partition_share(numbered_df) < 0.2
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_filtering_preserves_row_numbers(spark):
    rows = sorted_rows()
    numbered_df = number_rows(create_df(spark, ROWS, rows), "n", ORDER)
    filtered_df = numbered_df.filter("amount > 0").join(
        spark.range(500_000), "id", "left_semi"
    )
    assert to_multiset(filtered_df, "n") == to_multiset(
        [(n,) for n, row in enumerate(rows, 1) if row[3] > 0 and 0 <= row[2] < 500_000]
    )


def test_global_child_counts_are_independent_of_parent_partitioning(spark):
    rows = sorted_rows()
    parents_df = create_df(spark, ROWS, rows).repartition(3)
    child_counts = {
        "many": greatest("amount", lit(0)),
        "few": isnull("name").cast("int"),
    }
    numbered_df = RowNumberer(parents_df.select(*ORDER)).apply(parents_df, "n")
    numbered_df = with_running_child_counts(numbered_df, ORDER, child_counts)
    materialized_df = materialize(numbered_df.repartition(5, "id"))

    result_df = with_global_child_counts(materialized_df, list(child_counts)).select(
        "id", "n", *child_counts
    )
    expected_many = accumulate(max(row[3], 0) for row in rows)
    expected_few = accumulate(int(row[0] is None) for row in rows)
    ids = [row[2] for row in rows]
    assert to_multiset(result_df.toDF(*"abcd")) == to_multiset(
        list(zip(ids, range(1, len(rows) + 1), expected_many, expected_few))
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_row_numbering_within_groups_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted_rows()
    numbered_df = number_rows_within_groups(
        create_df(spark, ROWS, rows), "n", ["name"], ORDER[1:]
    )
    groups = groupby(rows, lambda row: row[0])
    expected = [(row[2], n) for _, group in groups for n, row in enumerate(group, 1)]
    assert to_multiset(numbered_df, "id", "n") == to_multiset(expected)
    assert largest_partition_share(numbered_df) < 0.3


@pytest.mark.parametrize("over", ["before", "after"])
@pytest.mark.parametrize("split", [True, False])
def test_running_max_can_exclude_current_row(spark, over, split):
    rows = sorted_rows()
    window = SkewAwareWindow(
        create_df(spark, ROWS, rows if split else []), ["name"], ORDER[1:]
    )
    assert window.splits_groups == split
    result_df = window.running(
        create_df(spark, ROWS, rows), {"top": col("id")}, F.max, over
    )

    def expected_max(n):
        frame_rows = rows[:n] if over == "before" else rows[n + 1 :]
        return max((row[2] for row in frame_rows if row[0] == rows[n][0]), default=None)

    assert to_multiset(result_df, "id", "top") == to_multiset(
        [(row[2], expected_max(n)) for n, row in enumerate(rows)]
    )


def test_windows_over_small_groups_share_one_shuffle(spark):
    df = spark.range(20_000).selectExpr("id div 2 as pair", "id")
    window = SkewAwareWindow(df, ["pair"], ["id"])
    result_df = window.running(
        window.number(df, "n"), {"next": col("id")}, F.min, "after"
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert to_multiset(result_df.selectExpr("n", "next - id as step")) == {
        (1, 1): 10_000,
        (2, None): 10_000,
    }
