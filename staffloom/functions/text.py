"""Column expressions for measuring, comparing and formatting text in the staff database."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    rtrim,
    substring,
    translate,
    trim,
    upper,
)

from staffloom.functions import ColumnOrName

# Map each accented lowercase Latin letter to the base letter of its NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def width(text: ColumnOrName) -> Column:
    """Return the character length of ``text``, excluding trailing spaces."""
    return length(rtrim(text))


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest: ``MARY ANN`` becomes ``Mary ann``.

    Leading spaces are preserved, and trailing spaces are collapsed to one.
    """
    return concat(upper(substring(text, 1, 1)), lower(substring(text, 2, width(text))))


def display_name(
    last_name: ColumnOrName = "last_name", first_name: ColumnOrName = "first_name"
) -> Column:
    """Format a name as ``Last, First``. Nulls are treated as empty, so the comma is always present."""
    return concat_ws("", last_name, lit(", "), first_name)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that they never match in a join."""
    return nullif(text, lit(""))


def normalize_for_matching(text: ColumnOrName) -> Column:
    """Normalize text for fuzzy matching: trim, lowercase and strip Latin accents."""
    accented = "".join(_UNACCENTED_LETTERS)
    unaccented = "".join(_UNACCENTED_LETTERS.values())
    return translate(lower(trim(text)), accented, unaccented)
