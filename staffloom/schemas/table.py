"""Table definitions: schemas and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


class SchemaMismatchError(ValueError):
    """Raised when columns or data types don't match a table's declared schema."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and constraints.

    ``key`` columns form the primary key (unique and non-null). ``required`` columns are non-null.
    ``widths`` sets the maximum character length of string columns, excluding trailing spaces.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def plus(self, **columns: str) -> Table:
        """Return a copy with extra columns, which read as null for rows stored without them."""
        return replace(self, columns={**self.columns, **columns})

    def only(self, *names: str) -> Table:
        """Return a copy with only the given columns, in the given order."""
        if unknown := [name for name in names if name not in self.columns]:
            raise SchemaMismatchError(f"{self.name} has no column {', '.join(unknown)}")
        return replace(self, columns={name: self.columns[name] for name in names})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in schema order and cast them to their types."""
        return df.selectExpr(
            *(
                f"cast(`{name}` as {dtype}) as `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def by_position(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, matching columns by position rather than by name."""
        if len(df.columns) != len(self.columns):
            raise SchemaMismatchError(
                f"{self.name} takes {len(self.columns)} values: {df.columns}"
            )
        return self.conform(df.toDF(*self.columns))

    def verify(self, actual_types: Mapping[str, str]) -> None:
        """Raise if a declared column is missing from ``actual_types`` or has a different type."""
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
