"""Expose stored tables as temporary views for ad hoc Spark SQL queries."""

from collections.abc import Iterable

from pyspark.sql.functions import collate, rtrim

from staffloom.schemas.table import Table
from staffloom.sources.database import Database


def register_views(
    database: Database, tables: Iterable[Table], exact_text: bool = False
) -> None:
    """Register each table's current version as a temp view, and drop the views of missing tables.

    Strings are right-trimmed and use a case-insensitive collation, matching comparisons elsewhere
    in the database. With ``exact_text``, they are left unchanged and use binary comparison.
    """
    for table in tables:
        if not database.exists(table):
            database.spark.catalog.dropTempView(table.name)
            continue
        collated_columns = {
            name: collate(rtrim(name), "UTF8_LCASE")
            for name, dtype in table.columns.items()
            if dtype == "string" and not exact_text
        }
        database.read(table).withColumns(collated_columns).createOrReplaceTempView(
            table.name
        )
