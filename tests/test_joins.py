import random
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from staffloom.operators import joins
from staffloom.operators.joins import (
    flag_matched,
    hot_keys,
    join_children,
    join_many_to_many,
    join_skewed,
    semi_join,
    filter_new_rows,
    anti_join,
)
from staffloom.operators.reshape import pivot_typed
from staffloom.schemas.table import Table
from tests.builders import to_multiset, create_df
from tests.comparison import get_physical_plan

PARENTS = Table("parents", {"key": "bigint", "name": "string"})
CHILDREN = Table("children", {"key": "bigint", "type": "bigint", "value": "string"})


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and lower AQE size thresholds to 10 KB."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) as key", "xxhash64(id) as payload")


def count_skew_joins(df):
    """Execute the query and count the joins in which AQE splits skewed partitions."""
    df.collect()
    return get_physical_plan(df).count("skew=true")


def test_hot_key_is_split_when_other_side_is_aggregated(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert not count_skew_joins(hot_rows.join(counts_df, "key", "left"))
    assert count_skew_joins(join_skewed(hot_rows, counts_df, "key"))


def test_hot_key_is_split_in_each_chained_join(spark, hot_rows):
    first_df, second_df = (
        spark.range(60_000).selectExpr("id as key", f"id as {name}") for name in "ab"
    )
    joined_df = join_skewed(join_skewed(hot_rows, first_df, "key"), second_df, "key")
    assert count_skew_joins(joined_df.groupBy("key").max("payload", "a", "b")) == 2


def measure_task_skew(df):
    """Return the fraction of rows in the largest partition and the total row count."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts), sum(counts)


def test_join_children_splits_hot_parent_key(spark, hot_rows):
    parents_df = spark.range(60_000).toDF("key")
    assert measure_task_skew(parents_df.join(hot_rows, "key", "left"))[0] > 0.25
    assert measure_task_skew(join_children(parents_df, [hot_rows], "key"))[0] < 0.1


def test_key_with_small_input_and_high_fan_out_is_split(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(1_100).selectExpr("if(id < 1000, 0, id) as key", "id as a")
    right_df = spark.range(4_000).selectExpr("id div 4000 as key", "id as b")
    max_share, row_count = measure_task_skew(
        join_many_to_many(left_df, right_df, "key")
    )
    assert max_share < 0.25 and row_count == 4_000_100

    typed_df = spark.range(3_000).selectExpr(
        "id div 3000 as key", "id % 2 as type", "id as value"
    )
    max_share, row_count = measure_task_skew(
        pivot_typed(typed_df, "key", {0: "a", 1: "b"}, "type", "value")
    )
    assert max_share < 0.25 and row_count == 1_500**2


@pytest.mark.parametrize("estimate", [(1_000, 1_500), (1_250, 1_500), (1_750, 1_750)])
def test_hot_key_is_split_evenly_despite_inexact_size_estimate(
    spark, configure, estimate
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(1_500).selectExpr("id div 1500 as key", "id * 2 as a")
    right_df = spark.range(1_500).selectExpr("id div 1500 as key", "id * 2 + 1 as b")
    max_share, row_count = measure_task_skew(
        join_many_to_many(left_df, right_df, "key", sizes={0: estimate})
    )
    assert max_share < 0.17 and row_count == 1_500**2


@pytest.mark.parametrize(
    ("left_key", "right_key", "hot"),
    [
        ("int(id % 20)", "id % 15", 0),
        (
            "chr(97 + id % 20) collate utf8_lcase",
            "chr(65 + id % 15) collate utf8_lcase",
            "a",
        ),
    ],
)
def test_join_keys_match_under_type_coercion_and_collation(
    spark, configure, left_key, right_key, hot
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(60).selectExpr(f"{left_key} as key", "id as a")
    right_df = spark.range(60).selectExpr(f"{right_key} as key", "id as b")
    joined_df = join_many_to_many(left_df, right_df, "key", sizes={hot: (500, 500)})
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))


def test_parents_are_shuffled_once_when_children_are_not_skewed(spark, hot_rows):
    child_dfs = [
        spark.range(100 + n).selectExpr("id + 1 as key", f"id as c{n}")
        for n in range(3)
    ]
    joined_df = join_children(hot_rows, child_dfs, "key")
    assert get_physical_plan(joined_df).count("Exchange") == 1 + len(child_dfs)


def test_hot_keys_returns_only_most_frequent_keys(hot_rows, monkeypatch):
    other_df = hot_rows.selectExpr("if(key % 10 = 1, 3, null) as key")
    sizes = hot_keys("key", hot_rows, other_df)
    assert sizes == {
        0: [pytest.approx(20_000, rel=0.2), 0],
        3: [0, pytest.approx(4_000, rel=0.3)],
    }
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert list(hot_keys("key", hot_rows, other_df)) == [0]


def test_filter_new_rows_avoids_shuffling_existing_rows_for_small_batch(spark):
    existing_df = spark.range(5_000_000).toDF("key")
    new_df = filter_new_rows(spark.range(-2, 3).toDF("key"), existing_df, "key")
    assert sorted(row.key for row in new_df.collect()) == [-2, -1]
    assert re.search(r"BroadcastHashJoin .*LeftSemi", get_physical_plan(new_df))


def test_join_operators_match_native_joins(spark, monkeypatch):
    parents_df = create_df(spark, PARENTS, [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    children_df = create_df(
        spark, CHILDREN, [(1, 1, "x"), (1, 1, "x"), (3, 1, "y"), (None, 1, "z")]
    )
    expected = {
        how: to_multiset(parents_df.join(children_df, "key", how))
        for how in ("left", "inner")
    }
    assert {
        how: to_multiset(join_skewed(parents_df, children_df, "key", how))
        for how in expected
    } == expected
    for threshold in (1, 2, 100):
        monkeypatch.setattr(joins, "HOT_ROWS", threshold)
        assert (
            to_multiset(join_children(parents_df, [children_df], "key"))
            == expected["left"]
        )
        assert {
            how: to_multiset(join_many_to_many(parents_df, children_df, "key", how))
            for how in expected
        } == expected
    assert to_multiset(semi_join(parents_df, children_df, "key")) == {(1, "a"): 2}
    assert to_multiset(anti_join(parents_df, children_df, "key")) == to_multiset(
        [(2, "b"), (None, "c")]
    )
    flags = to_multiset(
        flag_matched(parents_df, children_df, "key", "flag"), "name", "flag"
    )
    assert flags == {("a", True): 2, ("b", False): 1, ("c", False): 1}


@pytest.mark.parametrize("threshold", [3, 100])
def test_pivot_matches_one_left_join_per_type(spark, monkeypatch, threshold):
    monkeypatch.setattr(joins, "HOT_ROWS", threshold)
    rng = random.Random(2)
    parents_df = spark.range(30).toDF("key")
    rows = [
        (
            rng.randrange(-3, 25),
            rng.choice([1, 2, 3, 9, None]),
            rng.choice(["a", "b", None]),
        )
        for _ in range(90)
    ]
    children_df = create_df(spark, CHILDREN, rows)
    columns = {1: "one", 2: "two", 3: "three"}
    expected_df = parents_df
    for code, name in columns.items():
        typed_df = children_df.filter(col("type") == code).select(
            "key", col("value").alias(name)
        )
        expected_df = expected_df.join(typed_df, "key", "left")
    pivoted_df = pivot_typed(children_df, "key", columns, "type", "value")
    assert to_multiset(parents_df.join(pivoted_df, "key", "left")) == to_multiset(
        expected_df
    )
