"""A folder of Parquet extracts, one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from staffloom.schemas.table import SchemaMismatchError, Table


@dataclass(frozen=True)
class ExtractStore:
    """Reads and writes the extracts in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, table: Table) -> str:
        """Return the path of ``table``'s extract."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read ``table``'s extract, or return its substitute if one is set."""
        if table.name in self.substitutes:
            return self.substitutes[table.name]
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def verify(self, table: Table) -> None:
        """Raise if a declared column is missing, which a read would silently fill with nulls."""
        if table.name in self.substitutes:
            return
        stored_cols = {
            name.lower() for name in self.spark.read.parquet(self.path(table)).columns
        }
        if missing_cols := [name for name in table.columns if name not in stored_cols]:
            raise SchemaMismatchError(
                f"{self.path(table)} lacks {', '.join(missing_cols)}"
            )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write a new extract and read it back. An existing extract is never overwritten."""
        table.conform(df).write.parquet(self.path(table))
        return self.read(table)

    def substituting(self, table: Table, df: DataFrame) -> ExtractStore:
        """Return a copy that overrides ``table``'s extract with ``df``, e.g. from a live source."""
        return replace(
            self, substitutes={**self.substitutes, table.name: table.conform(df)}
        )


def read_extracts(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the extract for each of ``tables``."""
    extracts = ExtractStore(spark, folder)
    return [extracts.read(table) for table in tables]
