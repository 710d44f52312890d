"""Removal of boilerplate: lines that appear on many distinct sites.

Only the distinct site count matters, not line frequency, so a line repeated on every page of a
single site is kept. Uses only built-in Spark functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from staffloom.llm.columns import let, lines, apply_revisions, row_key, strip_whitespace
from staffloom.llm.runtime import settle
from staffloom.operators.joins import join_skewed

MIN_SITES = 5
SKETCH_BITS = 12

# Skip the exact count when an estimate is more than this many standard errors from the threshold.
_STD_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    spare_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on ``min_sites`` or more sites from ``text``.

    Adds ``n_lines`` and ``n_removed_lines``. Lines are compared after trimming whitespace. Blank
    lines are always kept, and a null text stays null and has no lines. A null site does not count
    towards ``min_sites``, but its documents still have boilerplate removed. With ``spare_first``,
    the smallest ``doc_id`` containing a line keeps it, so that a widely syndicated text is not
    removed from the corpus entirely.
    """
    occurrences = extract_line_occurrences(docs, site)
    boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    removals = join_skewed(
        occurrences, boilerplate.select("line", "first_doc_id"), "line", "inner"
    )
    if spare_first:
        removals = removals.filter(~col("row.doc_id").eqNullSafe(col("first_doc_id")))
    return apply_revisions(
        docs, removals.groupBy("row").agg(collect_set("position")), _remove_lines
    )


def extract_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return ``row``, ``site``, ``position`` and ``line`` (a hash) for each non-blank line."""
    # Hash the site too, because the HLL sketch ignores empty strings.
    site_hash = when(isnotnull(site), xxhash64(site))
    return settle(
        docs.select(row_key().alias("row"), site_hash.alias("site"), "text")
        .select("row", "site", posexplode(lines(col("text"))).alias("position", "line"))
        .withColumn("line", strip_whitespace(col("line")))
        .filter(col("line") != "")
        .withColumn("line", xxhash64("line"))
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines that occur on ``min_sites`` or more sites.

    Returns ``line``, ``first_doc_id``, ``sites`` and ``exact``. Each task shuffles one HyperLogLog
    sketch per line, regardless of its frequency. An exact distinct count runs only for lines whose
    merged estimate is too close to the threshold, and those have only about ``min_sites`` sites.
    """
    margin = max(
        1, math.ceil(_STD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    )
    estimates = occurrences.groupBy("line").agg(
        F.min("row.doc_id").alias("first_doc_id"),
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
    )
    candidates = settle(estimates.filter(col("sites") >= min_sites - margin))
    is_confident = col("sites") > min_sites + margin
    verified = (
        join_skewed(occurrences, candidates.filter(~is_confident), "line", "inner")
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("sites"), lit(True).alias("exact"))
        .filter(col("sites") >= min_sites)
    )
    return settle(
        candidates.filter(is_confident)
        .withColumn("exact", lit(False))
        .unionByName(verified)
    )


def _remove_lines(positions: Column) -> Column:
    text = col("text")

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda pos: all_lines[pos]), "\n"
        )

    return struct(
        when(positions.isNull(), text)
        .otherwise(let(lines(text), join_remaining_lines))
        .alias("text"),
        _array_size_or_zero(lines(text)).alias("n_lines"),
        _array_size_or_zero(positions).alias("n_removed_lines"),
    )


def _array_size_or_zero(array_col: Column) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("long")
