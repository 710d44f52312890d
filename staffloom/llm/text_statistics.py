"""Per-document text statistics, computed with built-in functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from staffloom.llm.columns import (
    let,
    lines,
    strip_whitespace,
    text_or_empty,
    with_struct_fields,
    words,
)

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts over the full ``text``. All are 0 for null or empty text.

    - ``n_words``: words. ``word_chars``: code points in those words.
    - ``n_symbols``: characters matching ``SYMBOL``. ``n_capitals``: uppercase letters.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(lines(text), lambda line: strip_whitespace(line) != "")

    def compute_statistics(parts: Column) -> Column:
        word_array = parts["words"]
        line_array = parts["lines"]
        stats = {
            "n_words": size(word_array),
            "word_chars": length(array_join(word_array, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(line_array),
            "n_dup_lines": size(line_array) - size(array_distinct(line_array)),
            "n_repeat_words": _count_repeated_words(word_array),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    text_parts = struct(words(text).alias("words"), non_blank_lines.alias("lines"))
    return with_struct_fields(docs, let(text_parts, compute_statistics))


def _count_repeated_words(word_array: Column) -> Column:
    """Count words in repeated n-grams in O(n log n), sorting to make duplicates adjacent."""
    ngrams = transform(
        sequence(lit(1), size(word_array) - REPEAT_WINDOW + 1),
        lambda start: struct(
            concat_ws(" ", F.slice(word_array, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        duplicates = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["words"] == get(sorted_ngrams, i - 1)["words"])
            | (ngram["words"] == get(sorted_ngrams, i + 1)["words"]),
        )
        positions = transform(
            duplicates["start"],
            lambda start: sequence(start, start + REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(positions)))

    has_multiple_ngrams = size(word_array) > REPEAT_WINDOW
    return when(
        has_multiple_ngrams, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)
