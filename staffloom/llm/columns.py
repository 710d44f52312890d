"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from staffloom.operators.joins import join_skewed

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def words(text: Column) -> Column:
    """Split ``text`` into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def lines(text: Column) -> Column:
    """Split ``text`` into an array of lines, including empty ones."""
    return split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it per element."""
    return transform(array(value), lambda x: body(x))[0]


def fold(num_folds: int) -> Column:
    """Return a document's zero-based fold index, determined only by a hash of its id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def row_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    # Keep the digest nullable to match its stored schema, or a join would cast it and reshuffle.
    return struct("doc_id", when(isnotnull("text"), xxhash64("text")).alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` as a top-level column."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_expr)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_revisions(
    docs: DataFrame, findings_df: DataFrame, revision_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields of ``revision_fn(finding)`` to each document, shuffling the text only once.

    ``findings_df`` has two columns: a unique ``row_key`` and the finding. Unmatched documents get
    a null finding.
    """
    join_key = unique_column_name(docs, "row")
    finding_col = unique_column_name(docs, "finding")
    joined_df = join_skewed(
        docs.withColumn(join_key, row_key()),
        findings_df.toDF(join_key, finding_col),
        join_key,
    )
    return with_struct_fields(joined_df, revision_fn(col(finding_col))).drop(
        join_key, finding_col
    )
