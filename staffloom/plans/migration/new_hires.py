"""Incrementally load employees hired since a migration, without rebuilding its tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from staffloom.operators.constraints import validate_rows
from staffloom.operators.joins import join_skewed, semi_join, anti_join
from staffloom.operators.mutations import UPDATED
from staffloom.parallel import run_concurrently
from staffloom.plans.edits.statements import update_by_key
from staffloom.plans.migration import staging
from staffloom.plans.migration.incremental import (
    EMPLOYEE_KEYS,
    TITLE_KEYS,
    register_new_hires,
)
from staffloom.plans.migration.loads import build_employee_rows
from staffloom.plans.migration.locations import LOCATION_EXCEPTIONS, with_locations
from staffloom.plans.migration.selection import MigrationRules
from staffloom.plans.migration.settings import load_and_validate_settings, get_next_key
from staffloom.schemas import legacy, staff
from staffloom.schemas.staging import (
    STAGED_DEPARTMENT,
    STAGED_EMPLOYEE,
    STAGED_HIRES,
    STAGED_LOCATION,
    STAGED_TITLE,
)
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint, materialize
from staffloom.sources.database import Database, TableNotFoundError
from staffloom.sources.extracts import ExtractStore


class NewHireLoader:
    """Append new hires to a migrated database, preserving existing keys and later edits.

    Hires are staged once and writes are tagged with that batch, making them idempotent. If a run
    is interrupted, the next run completes it without duplicating any writes.
    """

    def __init__(
        self,
        sources: ExtractStore,
        database: Database,
        rules: MigrationRules | None = None,
    ):
        self._sources = sources
        self._database = database
        self._rules = load_and_validate_settings(database, rules).rules

    def run(self) -> None:
        """Stage the new hires, then append to the dimension, child and employee tables."""
        database = self._database
        if not database.exists(LOCATION_EXCEPTIONS):
            raise TableNotFoundError(f"no finished migration in {database.root}")
        if not database.exists(STAGED_HIRES):
            self._stage_hires()
        if not database.exists(STAGED_HIRES):
            return

        hires = staging.with_child_keys(database.read(STAGED_HIRES))
        steps = [
            partial(self._add_to_dimension, staff.TITLE, STAGED_TITLE),
            partial(self._add_to_dimension, staff.DEPARTMENT, STAGED_DEPARTMENT),
            partial(self._add_to_dimension, staff.LOCATION, STAGED_LOCATION),
            lambda: self._add_children(staff.CONTACT, staging.stage_contacts(hires)),
            lambda: self._add_children(staff.ALIAS, staging.stage_aliases(hires)),
            lambda: self._add_children(staff.USER_ACCOUNT, staging.stage_users(hires)),
            lambda: self._add(staff.ENTRY, staging.stage_entries(hires)),
            lambda: database.append_once(STAGED_EMPLOYEE, hires, self._tag()),
        ]
        run_concurrently(database.spark, steps)
        self._add_employees(hires)
        self._link_their_reports(hires)
        database.drop(STAGED_HIRES)

    def _stage_hires(self) -> None:
        """Stage the dimensions first, so staged hires never reference missing dimension rows."""
        database = self._database
        rules = self._rules
        read = self._sources.read
        for table in legacy.MIGRATION_SOURCES:
            self._sources.verify(table)
        register_new_hires(database, read(legacy.LEGACY_EMPLOYEE), rules)
        staged = database.read(STAGED_EMPLOYEE)
        new_keys = materialize(
            database.read(EMPLOYEE_KEYS).join(staged, "old_id", "left_anti")
        )
        if new_keys.isEmpty():
            return

        rows = read(legacy.LEGACY_EMPLOYEE).join(
            new_keys.selectExpr("old_id as id"), "id", "left_semi"
        )
        lookups = map(read, (legacy.LEGACY_DEPARTMENT, legacy.DIRECTORY_EXPORT))
        hires = materialize(
            staging.stage_employees(rows, *lookups, rules)
            .drop("employee_id")
            .join(new_keys.select("old_id", "employee_id"), "old_id")
        )
        steps = [
            partial(stage, hires)
            for stage in (self._stage_titles, self._stage_departments)
        ]
        run_concurrently(database.spark, [*steps, self._stage_locations])
        database.replace(STAGED_HIRES, hires)

    def _stage_titles(self, hires: DataFrame) -> None:
        registered, staged = map(self._database.read, (TITLE_KEYS, STAGED_TITLE))
        join_key = {"form": self._rules.comparable("title")}
        hire_titles = semi_join(
            registered.withColumns(join_key), hires.withColumns(join_key), "form"
        )
        self._database.append(
            STAGED_TITLE, hire_titles.join(staged, "title_id", "left_anti")
        )

    def _stage_departments(self, hires: DataFrame) -> None:
        # A struct join key makes the comparison null-safe for both number and name.
        normalized_columns = map(
            self._rules.comparable, ("department_number", "department_name")
        )
        join_key = {"department": struct(*normalized_columns)}
        staged = self._database.read(STAGED_DEPARTMENT)
        unmatched = anti_join(
            hires.withColumns(join_key), staged.withColumns(join_key), "department"
        )
        new_departments = staging.stage_departments(unmatched, self._rules)
        self._database.append(
            STAGED_DEPARTMENT,
            self._keyed_after(staged, new_departments, "department_id"),
        )

    def _stage_locations(self) -> None:
        employees, locations = map(
            self._sources.read, (legacy.LEGACY_EMPLOYEE, legacy.LEGACY_LOCATION)
        )
        staged = self._database.read(STAGED_LOCATION)
        unmatched = locations.join(
            staged.selectExpr("old_location_id as id"), "id", "left_anti"
        )
        new_locations = staging.stage_locations(employees, unmatched, self._rules)
        self._database.append(
            STAGED_LOCATION, self._keyed_after(staged, new_locations, "location_id")
        )

    def _add_to_dimension(self, table: Table, staging_table: Table) -> None:
        existing = self._database.read_offered(table)
        self._add(
            table,
            self._database.read(staging_table).join(
                existing, list(table.key), "left_anti"
            ),
        )

    def _add_children(self, table: Table, rows: DataFrame) -> None:
        self._add(
            table,
            self._keyed_after(self._database.read_offered(table), rows, *table.key),
        )

    def _add(self, table: Table, rows: DataFrame) -> None:
        self._database.extend(
            table, validate_rows(table.conform(rows), table), self._tag()
        )

    def _add_employees(self, hires: DataFrame) -> None:
        database = self._database
        read = self._database.read
        all_employees = read(STAGED_EMPLOYEE)
        rows = build_employee_rows(
            hires,
            read(STAGED_TITLE),
            read(STAGED_DEPARTMENT),
            self._rules,
            colleagues=all_employees,
        )
        logins = read(staff.USER_ACCOUNT).join(hires, "employee_id", "left_semi")
        account_holders = semi_join(all_employees, hires, "object_guid")
        merged = checkpoint(
            with_locations(rows, account_holders, logins, read(STAGED_LOCATION))
        )

        validated = validate_rows(merged, staff.EMPLOYEE)
        database.extend(staff.EMPLOYEE, validated, self._tag())
        exceptions = validated.filter(
            isnull("reject_reason") & (col("outcome") != UPDATED)
        )
        database.append_once(LOCATION_EXCEPTIONS, exceptions, self._tag())

    def _link_their_reports(self, hires: DataFrame) -> None:
        """Backfill null ``manager_id`` for existing employees whose legacy manager is a new hire."""
        existing = self._database.read(STAGED_EMPLOYEE).join(
            hires, "employee_id", "left_anti"
        )
        managers = hires.selectExpr(
            "old_id as old_manager_id", "employee_id as manager_id"
        )
        direct_reports = join_skewed(existing, managers, "old_manager_id", "inner")
        without_manager = self._database.read(staff.EMPLOYEE).filter(
            "manager_id is null"
        )
        direct_reports = direct_reports.join(
            without_manager, "employee_id", "left_semi"
        )
        update_by_key(
            self._database,
            staff.EMPLOYEE,
            direct_reports.select("employee_id", "manager_id"),
        )

    def _tag(self) -> str:
        return f"hires-{self._database.revision(STAGED_HIRES)}"

    def _keyed_after(self, existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
        """Offset the 1-based keys of ``rows`` to start after the highest key ever assigned."""
        return rows.withColumn(
            key, col(key) + (get_next_key(self._database, existing, key) - 1)
        )
