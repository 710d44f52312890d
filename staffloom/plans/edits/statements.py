"""All-or-nothing inserts and updates for any table, modeled on SQL statements.

Use these for manually maintained tables. The feed jobs instead quarantine bad rows and continue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from staffloom.operators.constraints import require_unique_key, require_valid_values
from staffloom.operators.joins import join_skewed
from staffloom.operators.mutations import with_generated_keys
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database


def insert_into(
    database: Database,
    table: Table,
    rows: DataFrame,
    columns: Sequence[str] | None = None,
) -> None:
    """Append ``rows``, casting them to the table's schema and filling missing columns with null.

    Columns are matched by position if ``columns`` is given, and by name otherwise. If the key
    column is omitted, sequential keys are generated above the current maximum, ordered by the
    row values.
    """
    input_schema = table.only(*(columns or rows.columns))
    rows = input_schema.by_position(rows)
    # The serial number is only a tiebreaker, so that duplicate rows can be spread across tasks.
    rows = checkpoint(rows.withColumn("_serial", monotonically_increasing_id()))

    existing_rows = database.read_or_empty(table)
    (key_column,) = table.key
    if key_column not in input_schema.columns:
        rows = with_generated_keys(existing_rows, rows, key_column, rows.columns)
    missing_columns = {
        name: lit(None) for name in table.columns if name not in rows.columns
    }
    rows = table.conform(rows.withColumns(missing_columns))

    require_valid_values(rows, table)
    require_unique_key(existing_rows.union(rows), table)
    database.append(table, rows)


def update_by_key(database: Database, table: Table, changes: DataFrame) -> None:
    """Update rows by key, overwriting every column present in ``changes``, even with null.

    Unmatched keys are ignored. Multiple changes to the same existing row raise an error.
    """
    changes = table.only(*changes.columns).conform(changes)
    unchanged_values = database.read(table).drop(
        *(name for name in changes.columns if name not in table.key)
    )
    updated_rows = checkpoint(
        join_skewed(changes, unchanged_values, table.key, "inner")
    )

    require_valid_values(updated_rows, table)
    require_unique_key(updated_rows, table)
    database.upsert(table, updated_rows)
