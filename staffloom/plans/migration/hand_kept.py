"""Import manually maintained tables, which the migration never writes."""

from functools import partial

from staffloom.parallel import run_concurrently
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore


def import_tables(extracts: ExtractStore, database: Database, *tables: Table) -> None:
    """Overwrite each table in ``database`` with its extract, sorted by key within partitions."""

    def copy_table(table: Table) -> None:
        database.replace(table, extracts.read(table).sortWithinPartitions(*table.key))

    run_concurrently(database.spark, [partial(copy_table, table) for table in tables])
