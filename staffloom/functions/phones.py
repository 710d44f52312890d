"""Phone validation: a number is valid if it parses to an integer that formats as ten characters."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace, right, trim, when

from staffloom.functions import ColumnOrName

NUMBER_LENGTH = 10

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# Ranges of integers whose string form is ten characters long.
_VALID_NUMBER_RANGES = ((1_000_000_000, 9_999_999_999), (-999_999_999, -100_000_000))


def parse_phone(text: ColumnOrName) -> Column:
    """Parse ``text`` as a 64-bit integer, returning 0 if blank and null if malformed or out of range.

    Surrounding spaces and a sign are allowed. Punctuation is not stripped.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("bigint")).when(
        trimmed == "", 0
    )


def is_valid_number(column: str) -> Column:
    """Check whether the integer in ``column`` is ten characters long, including any minus sign."""
    return expr(_is_valid_number_sql(column))


def count_valid_numbers(columns: Iterable[str]) -> Column:
    """Count how many of the integer ``columns`` contain a valid phone number."""
    return expr(
        " + ".join(f"if({_is_valid_number_sql(name)}, 1, 0)" for name in columns) or "0"
    )


def valid_number_or_null(column: str) -> Column:
    """Return the integer in ``column`` if it is a valid phone number, otherwise null."""
    return when(is_valid_number(column), col(column))


def classify_phone(text: ColumnOrName, parsed_number: Column) -> Column:
    """Return the validation status of ``text``, given its parsed value ``parsed_number``."""
    length = F.length(parsed_number.cast("string"))
    return (
        when(trim(text) == "", "blank")
        .when(parsed_number.isNull(), "malformed")
        .when(parsed_number == 0, "zero")
        .when(length < NUMBER_LENGTH, "too_short")
        .when(length > NUMBER_LENGTH, "too_long")
        .otherwise("valid")
    )


def last_digits(text: ColumnOrName) -> Column:
    """Return the last ten digits of a number in any format, dropping any country code."""
    return right(regexp_replace(text, "[^0-9]+", ""), lit(NUMBER_LENGTH))


def normalize_phone(text: ColumnOrName) -> Column:
    """Normalize a North American number in a common format to ten digits; null for any other text.

    Strips punctuation, the country code and the ``.0`` suffix that spreadsheets add.
    """
    digits = regexp_replace(text, r"\.0 *\z|[ ().-]", "")
    return when(
        digits.rlike(r"\A(\+?1)?[2-9][0-9]{9}\z"), right(digits, lit(NUMBER_LENGTH))
    )


def _is_valid_number_sql(column: str) -> str:
    predicates = (
        f"`{column}` >= {low} and `{column}` <= {high}"
        for low, high in _VALID_NUMBER_RANGES
    )
    return " or ".join(predicates)
