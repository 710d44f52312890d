"""Lossless CSV extracts that preserve nulls, empty strings, whitespace and line breaks."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staffloom.parallel import run_concurrently
from staffloom.schemas.table import Table
from staffloom.sources.extracts import ExtractStore

RAW_RECORD = "raw_record"

# RFC 4180 quoting with no trimming. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder in the format that ``read_csv`` expects."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, path: str, table: Table, line_breaks: bool = True
) -> DataFrame:
    """Read the CSV at ``path`` with ``table``'s schema. A mismatched header is an error.

    A malformed record has null in each unparsable field and its text in ``raw_record``, which is
    null for valid records. Files are splittable only if ``line_breaks`` (multiline mode) is off.
    """
    # By default, the reader parses "" as null and treats NUL as an escape character.
    lossless_options = {"nullValue": uuid.uuid4().hex, "charToEscapeQuoteEscaping": '"'}
    return (
        spark.read.schema(table.plus(**{RAW_RECORD: "string"}).schema)
        .options(
            **_CSV_OPTIONS,
            **lossless_options,
            multiLine=line_breaks,
            enforceSchema=False,
        )
        .csv(path, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD)
    )


def ingest_csv(
    path: str, table: Table, extracts: ExtractStore, line_breaks: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Write valid records to ``table``'s extract and malformed ones to ``rejected_<table>``.

    Return the accepted and rejected DataFrames, read back from storage.
    """
    records_df = read_csv(extracts.spark, path, table, line_breaks)
    quarantine = replace(table, name=f"rejected_{table.name}").plus(
        **{RAW_RECORD: "string"}
    )
    accepted_df, rejected_df = run_concurrently(
        extracts.spark,
        [
            lambda: extracts.write(table, records_df.filter(f"{RAW_RECORD} is null")),
            lambda: extracts.write(
                quarantine, records_df.filter(f"{RAW_RECORD} is not null")
            ),
        ],
    )
    return accepted_df, rejected_df
