"""Read and write LDIF (RFC 2849) directory dumps, split on blank lines for parallel reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_repeat,
    base64,
    col,
    concat,
    concat_ws,
    get,
    inline,
    instr,
    lit,
    lower,
    ltrim,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unbase64,
    when,
)

from staffloom.schemas.legacy import DIRECTORY_EXPORT
from staffloom.sources.extracts import ExtractStore

# Maps each export column to its LDAP attribute. A record must start with its dn.
ATTRIBUTES = {
    "dn": "dn",
    "object_guid": "objectGUID",
    "payroll_id": "employeeID",
    "account_name": "sAMAccountName",
    "mail": "mail",
    "given_name": "givenName",
    "surname": "sn",
    "telephone": "telephoneNumber",
    "object_category": "objectCategory",
    "object_class": "objectClass",
    "account_control": "userAccountControl",
}

LINE_WIDTH = 76

# Values that don't match this pattern must be base64-encoded.
_SAFE_TEXT = r"\A(?![ :<])[\x01-\x09\x0B\x0C\x0E-\x7F]*+(?<! )\z"


def read_ldif(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Parse the LDIF at ``path`` into the directory export schema, skipping unmapped attributes.

    Attribute matching ignores case and attribute options. Missing attributes are null. For a
    multi-valued attribute, array columns get all values and scalar columns get the first.
    """
    records_df = spark.read.text(path, lineSep=line_sep * 2)
    unfolded = replace("value", lit(line_sep + " "))
    attr_names = transform(
        "lines",
        lambda line: lower(_substring_before(_substring_before(line, ":"), ";")),
    )
    entries_df = records_df.select(split(unfolded, line_sep).alias("lines")).withColumn(
        "names", attr_names
    )

    # With the wrong line separator, a whole file is read as one record. Fail instead of parsing it.
    dn_count = size("names") - size(array_remove("names", "dn"))
    separator_error = raise_error(
        lit(f"LDIF entries aren't separated by {line_sep * 2!r}")
    )
    entry_count = when(dn_count > 1, separator_error).otherwise(dn_count)
    entries_df = entries_df.select(
        inline(array_repeat(struct("lines", "names"), entry_count))
    )
    lines_df = entries_df.select(
        *(_attribute_lines(name).alias(name) for name in DIRECTORY_EXPORT.columns)
    )
    return lines_df.select(
        *(_parse_attribute(name).alias(name) for name in DIRECTORY_EXPORT.columns)
    )


def ingest_ldif(path: str, extracts: ExtractStore, line_sep: str = "\n") -> DataFrame:
    """Ingest the LDIF dump at ``path`` as the directory export and read it back."""
    return extracts.write(DIRECTORY_EXPORT, read_ldif(extracts.spark, path, line_sep))


def write_ldif(export_df: DataFrame, folder: str) -> None:
    """Write a directory export to a new folder of LDIF files."""

    def format_attribute(column: str) -> Column:
        attr_name = ATTRIBUTES[column]
        dtype = DIRECTORY_EXPORT.columns[column]
        if dtype == "array<string>":
            return transform(column, lambda value: _format_text_line(attr_name, value))
        if dtype == "binary":
            return _fold_line(_format_base64_line(attr_name, col(column)))
        return _format_text_line(attr_name, col(column).cast("string"))

    export_df.select(
        concat_ws("\n", *map(format_attribute, ATTRIBUTES), lit(""))
    ).write.text(folder)


def _substring_before(text: Column, separator: str) -> Column:
    return substring_index(text, separator, 1)


def _attribute_lines(column: str) -> Column:
    """Return the record's first line for ``column``, or all matching lines for an array column."""
    attr_name = ATTRIBUTES[column].lower()
    if DIRECTORY_EXPORT.columns[column] == "array<string>":
        return F.filter("lines", lambda _, index: get("names", index) == attr_name)
    return get("lines", (array_position("names", attr_name) - 1).cast("int"))


def _parse_attribute(column: str) -> Column:
    dtype = DIRECTORY_EXPORT.columns[column]
    if dtype == "array<string>":
        return transform(column, _decode_value).cast(dtype)
    value = _decode_value(col(column))
    return value if dtype == "binary" else value.cast("string").cast(dtype)


def _decode_value(line: Column) -> Column:
    """Decode the value of a ``name: text`` or ``name:: base64`` line to bytes."""
    raw_value = substr(line, instr(line, ":") + 1)
    decoded = unbase64(trim(substr(raw_value, lit(2))))
    return when(raw_value.startswith(":"), decoded).otherwise(
        ltrim(raw_value).cast("binary")
    )


def _format_text_line(attr_name: str, text: Column) -> Column:
    plain = concat(lit(f"{attr_name}: "), text)
    encoded = _format_base64_line(attr_name, text.cast("binary"))
    return when(text.rlike(_SAFE_TEXT), _fold_line(plain)).otherwise(
        _fold_line(encoded)
    )


def _format_base64_line(attr_name: str, raw_bytes: Column) -> Column:
    return concat(lit(f"{attr_name}:: "), replace(base64(raw_bytes), lit("\r\n")))


def _fold_line(line: Column) -> Column:
    """Fold a long line; each continuation starts with a space, which counts towards its width."""
    chunk_pattern = rf"(?s)\G(\A.{{{LINE_WIDTH}}}|(?!\A).{{{LINE_WIDTH - 1}}})(?=.)"
    folded = regexp_replace(line, chunk_pattern, "$1\n ")
    return when(octet_length(line) > LINE_WIDTH, folded).otherwise(line)
