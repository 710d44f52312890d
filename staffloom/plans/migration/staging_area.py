"""Persisted staging tables shared by all loads in a migration."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from staffloom.operators.constraints import is_integer_key_valid
from staffloom.plans.migration import staging
from staffloom.plans.migration.selection import DEFAULT_RULES, MigrationRules
from staffloom.schemas.legacy import (
    DIRECTORY_EXPORT,
    LEGACY_DEPARTMENT,
    LEGACY_EMPLOYEE,
    LEGACY_LOCATION,
)
from staffloom.schemas.staging import (
    STAGED_DEPARTMENT,
    STAGED_EMPLOYEE,
    STAGED_LOCATION,
    STAGED_TITLE,
    STAGING_TABLES,
    STAGED_EMPLOYEE_WITH_COUNTS,
)
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore


class StagingArea:
    """Materializes each staging table on first access and reads it from storage afterwards.

    This keeps keys consistent across concurrent loads and restarts.
    """

    def __init__(
        self,
        sources: ExtractStore,
        database: Database,
        rules: MigrationRules = DEFAULT_RULES,
    ):
        self.rules = rules
        self._sources = sources
        self._database = database
        self._locks = {table.name: Lock() for table in STAGING_TABLES}
        self._keying = Lock()
        self._parents: DataFrame | None = None
        self._summary: staging.StaffSummary | None = None
        self._child_keys_are_sound = False

    def clear(self) -> None:
        """Reset cached state and drop all staging tables."""
        self._parents = self._summary = None
        self._child_keys_are_sound = False
        for table in STAGING_TABLES:
            self._database.drop(table)

    def has_employees(self) -> bool:
        """Check whether the staged employee table, from which all other keys derive, exists."""
        return self._database.exists(STAGED_EMPLOYEE)

    def employees(self) -> DataFrame:
        """Return the staged employees."""
        source_dfs = map(
            self._sources.read, (LEGACY_EMPLOYEE, LEGACY_DEPARTMENT, DIRECTORY_EXPORT)
        )
        return self._stored(
            STAGED_EMPLOYEE_WITH_COUNTS,
            lambda: staging.stage_employees(*source_dfs, self.rules),
        )

    def prepare_all_loads(self) -> None:
        """Summarize employees and validate child keys in two scans, avoiding a rescan per load."""
        self._summary = staging.summarize_staff(self.employees())
        child_keys = staging.select_child_keys(self.parents())
        self._child_keys_are_sound = is_integer_key_valid(child_keys, "key", "child")

    def has_sound_key(self, table: Table) -> bool:
        """Check whether ``prepare_all_loads`` validated the table's key as unique and non-null."""
        return self._child_keys_are_sound and table in staging.CHILD_TABLES

    def parents(self) -> DataFrame:
        """Return the staged employees with child row keys, computed once for all child tables."""
        with self._keying:
            if self._parents is None:
                self._parents = staging.with_child_keys(
                    self.employees(), self._staff().totals
                )
            return self._parents

    def locations(self) -> DataFrame:
        """Return the staged locations with their legacy IDs."""
        source_dfs = map(self._sources.read, (LEGACY_EMPLOYEE, LEGACY_LOCATION))
        return self._stored(
            STAGED_LOCATION, lambda: staging.stage_locations(*source_dfs, self.rules)
        )

    def titles(self) -> DataFrame:
        """Return the staged titles."""
        return self._stored(
            STAGED_TITLE, lambda: staging.stage_titles(self._staff().titles, self.rules)
        )

    def departments(self) -> DataFrame:
        """Return the staged departments."""
        return self._stored(
            STAGED_DEPARTMENT,
            lambda: staging.stage_departments(self._staff().departments, self.rules),
        )

    def _staff(self) -> staging.StaffSummary:
        """Return the precomputed summary, or fall back to the staged employees for each field."""
        if self._summary is not None:
            return self._summary
        employees = self.employees()
        return staging.StaffSummary(employees, employees, employees)

    def _stored(self, table: Table, stage_fn: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[table.name]:
            if not self._database.exists(table):
                return self._database.replace(table, stage_fn())
        return self._database.read(table)
