"""Blocked Bloom filter stored as a DataFrame, so it need not fit on a single machine."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from staffloom.operators.joins import join_skewed
from staffloom.scratch import checkpoint

# 16 keys per 256-bit block, each setting 8 bits, gives a false positive rate of about 0.2%.
KEYS_PER_BLOCK = 16
BLOCKS_PER_FILE = 2_000_000

_WORD_COLUMNS = ("word0", "word1", "word2", "word3")

FILTER_COLUMNS = {
    "blocks": "bigint",
    "block": "bigint",
    **dict.fromkeys(_WORD_COLUMNS, "bigint"),
}


def build_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter over the non-null values of ``key``, using about 2.5 bytes per row."""
    hashes = checkpoint(df.filter(key.isNotNull()).select(xxhash64(key).alias("_hash")))
    n_blocks = max(math.ceil(hashes.count() / KEYS_PER_BLOCK), 1)
    return (
        hashes.groupBy(pmod("_hash", n_blocks).alias("block"))
        .agg(
            *(
                bit_or(expr(mask)).alias(word)
                for word, mask in _bit_mask_expressions().items()
            )
        )
        .repartition(math.ceil(n_blocks / BLOCKS_PER_FILE), "block")
        .sortWithinPartitions("block")
        .select(lit(n_blocks).cast("bigint").alias("blocks"), "*")
    )


def flag_possible_matches(
    df: DataFrame, key: Column, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for all keys in ``bloom_filter`` and rare false positives."""
    n_blocks = bloom_filter.agg(F.max("blocks")).first()[0] or 1
    probes = df.withColumn("_hash", xxhash64(key)).withColumn(
        "block", pmod("_hash", n_blocks)
    )
    all_bits_set = " and ".join(
        f"({word} & {mask}) <=> {mask}"
        for word, mask in _bit_mask_expressions().items()
    )
    return join_skewed(probes, bloom_filter, "block").select(
        *df.columns, (key.isNotNull() & expr(all_bits_set)).alias(flag_col)
    )


def _bit_mask_expressions() -> dict[str, str]:
    """Return SQL for the two bits a key sets per word. Shifts use only six bits of the offset."""

    def build_bit_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * index}) & 63))"

    return {
        word: f"({build_bit_expr(2 * n)} | {build_bit_expr(2 * n + 1)})"
        for n, word in enumerate(_WORD_COLUMNS)
    }
