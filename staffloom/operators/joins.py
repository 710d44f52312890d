"""Skew-aware equi-joins that spread a hot key over many tasks.

Adaptive query execution splits a key with many input rows, provided the join plan allows it. A key
that repeats on both sides produces a large output from a small input, so it is salted here instead.

Nothing here forces a broadcast. Spark broadcasts a side whose size is under its threshold and
shuffles otherwise.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from staffloom.parallel import task_count

Keys = str | Sequence[str]
KeySizes = Mapping[object, Sequence[int]]

# Approximate row count at which a key is considered hot.
HOT_ROWS = 250
MAX_HOT_KEYS = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 10
_PIECES_PER_TASK = 4


def join_skewed(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join on shared column names when ``left`` may be skewed on the join key.

    In an inner join, ``right`` may be skewed too. The result has ``left``'s columns followed by
    the non-key columns of ``right``, whose names must not collide with them.

    Spark splits a skewed partition only if the join reads both sides directly from its own
    shuffles and no later step reuses their partitioning. An adjacent aggregation or join on the
    same key would silently disable that, so the partitioning is hidden from the planner. This also
    blocks predicate pushdown on the key. If no adjacent step uses the same key, as with a stored
    dimension table, prefer a plain join, which handles skew just as well.
    """
    keys = _names(on)
    joined = _hide_partitioning(left, keys).join(
        _hide_partitioning(right, keys), keys, how
    )
    return _hide_partitioning(joined, keys, first=left.columns)


def semi_join(rows: DataFrame, lookup: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key occurs in ``lookup``. Either side may be skewed."""
    return join_skewed(rows, lookup.select(*_names(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key is null or absent from ``lookup``. Keys may repeat on either side."""
    return join_skewed(rows, lookup.select(*_names(on)).distinct(), on, "left_anti")


def filter_new_rows(rows: DataFrame, existing: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key is not in ``existing``. The key must be unique on both sides.

    An anti-join can't broadcast its left side, so it would shuffle every existing key even for a
    small batch. Semi-joining on the incoming keys first only requires a scan of the existing ones.
    """
    keys = _names(on)
    matched_keys = existing.select(*keys).join(rows.select(*keys), keys, "left_semi")
    return rows.join(matched_keys, keys, "left_anti")


def flag_matched(
    rows: DataFrame, lookup: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key occurs in ``lookup``."""
    keys = lookup.select(*_names(on)).distinct().withColumn(flag_col, lit(True))
    return join_skewed(rows, keys, on).fillna({flag_col: False})


def hot_keys(key: str, *tables: DataFrame) -> KeySizes:
    """Return the values of ``key`` that are hot in any table, with estimated row counts per table.

    The estimates come from a sample and affect only how a job executes, never its result. At most
    ``MAX_HOT_KEYS`` keys are returned: those with the largest estimated join output.
    """
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / HOT_ROWS, 1.0)
    tagged = (
        table.select(key, lit(n).alias("_table")) for n, table in enumerate(tables)
    )
    sample = reduce(DataFrame.union, tagged).sample(fraction, seed=0).dropna()
    counts = (ceil(count_if(col("_table") == n) / fraction) for n in range(len(tables)))
    join_size = reduce(mul, (col("_sizes")[n] + 1.0 for n in range(len(tables))))
    return dict(
        sample.groupBy(key)
        .agg(array(*counts).alias("_sizes"))
        .filter(array_max("_sizes") >= HOT_ROWS)
        .orderBy(join_size.desc())
        .take(MAX_HOT_KEYS)
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "left",
    sizes: KeySizes | None = None,
) -> DataFrame:
    """Perform a left or inner join in which a key may be hot on both sides.

    Pass ``sizes`` to reuse precomputed ``hot_keys`` for the two sides.
    """
    sizes = hot_keys(on, left, right) if sizes is None else sizes
    return _salted_join(left, right, on, how, sizes)


def join_children(
    parents: DataFrame,
    children: Sequence[DataFrame],
    on: str,
    sizes: KeySizes | None = None,
) -> DataFrame:
    """Left-join each table in ``children`` to ``parents``, salting keys with a high fan-out.

    Without hot keys, these are plain joins that share one shuffle of ``parents``. Pass ``sizes``
    to reuse precomputed ``hot_keys`` for the child tables.
    """
    sizes = hot_keys(on, *children) if sizes is None else sizes
    left_sizes = dict.fromkeys(sizes, 1)
    for n, child in enumerate(children):
        key_sizes = {key: (left_sizes[key], sizes[key][n]) for key in sizes}
        parents = _salted_join(parents, child, on, "left", key_sizes)
        left_sizes = {
            key: n_left * max(n_right, 1)
            for key, (n_left, n_right) in key_sizes.items()
        }
    return parents


def _salted_join(
    left: DataFrame, right: DataFrame, on: str, how: str, sizes: KeySizes
) -> DataFrame:
    """Salt both sides of each hot key into buckets and join each pair of buckets separately."""
    if not sizes:
        return left.join(right, on, how).select(
            *dict.fromkeys(left.columns + right.columns)
        )
    num_tasks = task_count(left.sparkSession)
    use_round_robin = _keys_are_hash_compatible(left, right, on)
    join_keys = [on, "_piece0", "_piece1", *(["_task"] if use_round_robin else [])]

    def count_buckets(side: int) -> Column:
        max_buckets = num_tasks * _PIECES_PER_TASK
        counts = [
            min(num_rows[side] // HOT_ROWS + 1, max_buckets)
            for num_rows in sizes.values()
        ]
        keys = lit(list(sizes)).cast(f"array<{dict(left.dtypes)[on]}>")
        counts_by_key = map_from_arrays(keys, lit(counts))
        return when(col(on).isin(list(sizes)), counts_by_key[col(on)]).otherwise(1)

    def salt(rows: DataFrame, side: int) -> DataFrame:
        bucket = pmod(F.hash(*rows.columns), count_buckets(side))
        replicas = explode(sequence(lit(0), count_buckets(1 - side) - 1))
        rows = rows.withColumn(f"_piece{side}", bucket).withColumn(
            f"_piece{1 - side}", replicas
        )
        if not use_round_robin:
            # Set the partition count, or Spark would coalesce these small partitions into one task.
            return rows.repartition(num_tasks, *join_keys)
        # Assign a key's bucket pairs round-robin: there are too few for a hash to spread evenly.
        pair_index = col("_piece0").cast("bigint") * count_buckets(1) + col("_piece1")
        partition_id = pmod(F.hash(on) + pair_index, num_tasks).cast("int")
        return rows.withColumn("_task", partition_id).repartitionById(
            num_tasks, "_task"
        )

    joined = salt(left, 0).join(
        salt(right, 1).withColumn("_matched", lit(True)), join_keys, how
    )
    # A key is split only if it has rows, so a row paired with an empty bucket matches in another.
    filtered = joined.filter(col("_matched") | (count_buckets(1) == 1))
    return filtered.select(*dict.fromkeys(left.columns + right.columns))


def _keys_are_hash_compatible(left: DataFrame, right: DataFrame, on: str) -> bool:
    """Check that equal keys have the same ``F.hash``: types must match and have no collation."""
    left_type, right_type = (rows.select(on).dtypes[0][1] for rows in (left, right))
    return left_type == right_type and "collate" not in left_type


def _names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _hide_partitioning(
    rows: DataFrame, keys: list[str], first: Sequence[str] = ()
) -> DataFrame:
    """Hide partitioning by ``keys`` from the planner and move ``first`` columns to the front."""
    # greatest(value, null) returns the value unchanged, but the planner treats it as a new column.
    return rows.selectExpr(
        *(
            f"greatest(`{name}`, null) as `{name}`" if name in keys else f"`{name}`"
            for name in dict.fromkeys([*first, *rows.columns])
        )
    )
