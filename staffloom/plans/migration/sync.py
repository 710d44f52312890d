"""Sync a migrated database with a later source snapshot, preserving surrogate keys."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from staffloom.functions.text import fold
from staffloom.operators.constraints import validate_rows
from staffloom.operators.mutations import UPDATED
from staffloom.operators.ordering import number_rows
from staffloom.operators.snapshots import have_same_rows
from staffloom.parallel import run_concurrently
from staffloom.plans.edits.contacts import NET_CONTACT_CHANGES
from staffloom.plans.edits.phone_book import PHONE_BOOK
from staffloom.plans.migration import staging
from staffloom.plans.migration.incremental import (
    EMPLOYEE_KEYS,
    TITLE_KEYS,
    register_new_hires,
)
from staffloom.plans.migration.loads import build_employee_rows
from staffloom.plans.migration.locations import LOCATION_EXCEPTIONS, with_locations
from staffloom.plans.migration.selection import MigrationRules
from staffloom.plans.migration.settings import (
    load_and_validate_settings,
    get_next_key,
    advance_key_watermark,
)
from staffloom.schemas import legacy, staff
from staffloom.schemas.staging import (
    STAGED_DEPARTMENT,
    STAGED_EMPLOYEE,
    STAGED_HIRES,
    STAGED_LOCATION,
    STAGED_TITLE,
)
from staffloom.schemas.table import Table
from staffloom.scratch import COMPRESSION_CODEC, checkpoint, materialize
from staffloom.sources.database import Database, TableNotFoundError
from staffloom.sources.extracts import ExtractStore

_PROFILE_COLUMNS = (
    *("first_name", "last_name", "mail", "manager_id", "title", "department_name"),
    *("location_name", "username", "alias", "hire_date", "contacts"),
)

logger = logging.getLogger(__name__)


def get_later_sources(extracts: ExtractStore) -> ExtractStore:
    """Return the sources as of the second employee extract, including the directory additions."""
    for table in legacy.LATER_SOURCES:
        extracts.verify(table)
    employees, additions = map(extracts.read, legacy.LATER_SOURCES)
    directory = extracts.read(legacy.DIRECTORY_EXPORT).union(additions)
    later_sources = extracts.substituting(legacy.LEGACY_EMPLOYEE, employees)
    return later_sources.substituting(legacy.DIRECTORY_EXPORT, directory)


class SnapshotSync:
    """Update the migrated tables to match a fresh migration of ``sources``, overwriting any edits.

    Rows that match a stored row by natural key keep their surrogate key, and keys are never reused,
    so the manually maintained tables stay valid. Only changed tables are written, each as a full
    overwrite. An interrupted sync can be completed by rerunning it.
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

    def run(self) -> DataFrame:
        """Sync all tables and return the ``diff_profiles`` result."""
        database = self._database
        if not database.exists(LOCATION_EXCEPTIONS) or database.exists(STAGED_HIRES):
            raise TableNotFoundError(
                f"finish the migration or the load of new hires in {database.root}"
            )
        for table in legacy.MIGRATION_SOURCES:
            self._sources.verify(table)
        before = read_stored_profiles(database)

        staged, is_new_hire = self._stage_employees()
        has_new_hires = not staged.filter(is_new_hire).isEmpty()
        has_new_entries = has_new_hires and self._lacks(staff.ENTRY, is_new_hire)
        contacts = staging.stage_contacts(staged)
        steps = [
            partial(self._sync_titles, staged),
            partial(self._sync_departments, staged),
            self._sync_locations,
            lambda: self._sync_children(
                staff.USER_ACCOUNT, staging.stage_users(staged)
            ),
            lambda: self._sync_children(
                staff.ALIAS, staging.stage_aliases(staged).drop("old_id")
            ),
            lambda: self._sync_children(staff.CONTACT, contacts, "contact_type_id"),
            lambda: self._load(
                staff.ENTRY, staging.stage_entries(staged), has_new_entries
            ),
            lambda: self._load(
                staff.CONTACT_TYPE, staging.stage_contact_types(database.spark)
            ),
            partial(self._store, STAGED_EMPLOYEE, staged, has_new_hires),
        ]
        run_concurrently(database.spark, steps)
        self._sync_employees(staged, is_new_hire)
        key_mapping = database.read_or_empty(EMPLOYEE_KEYS)
        return diff_profiles(before, read_stored_profiles(database), key_mapping)

    def _stage_employees(self) -> tuple[DataFrame, Column]:
        """Return the staged employees with stable surrogate keys, and a predicate for new hires."""
        tables = (
            legacy.LEGACY_EMPLOYEE,
            legacy.LEGACY_DEPARTMENT,
            legacy.DIRECTORY_EXPORT,
        )
        employees, *other_sources = map(self._sources.read, tables)
        is_new_hire = register_new_hires(self._database, employees, self._rules)
        key_mapping = self._database.read(EMPLOYEE_KEYS).select("old_id", "employee_id")
        staged = staging.stage_employees(
            employees, *other_sources, self._rules, key_mapping
        )
        return materialize(staged, COMPRESSION_CODEC), is_new_hire

    def _sync_titles(self, staged: DataFrame) -> None:
        titles = staging.stage_titles(staged, self._rules)
        existing = self._database.read_or_empty(TITLE_KEYS)
        keyed, _ = self._keyed(
            titles, existing, "title_id", [self._rules.comparable("title")]
        )
        self._load(staff.TITLE, self._store(STAGED_TITLE, keyed))

    def _sync_departments(self, staged: DataFrame) -> None:
        departments = staging.stage_departments(staged, self._rules)
        natural_key = list(
            map(self._rules.comparable, ("department_number", "department_name"))
        )
        existing = self._database.read(STAGED_DEPARTMENT)
        keyed, _ = self._keyed(departments, existing, "department_id", natural_key)
        self._load(staff.DEPARTMENT, self._store(STAGED_DEPARTMENT, keyed))

    def _sync_locations(self) -> None:
        sources = map(
            self._sources.read, (legacy.LEGACY_EMPLOYEE, legacy.LEGACY_LOCATION)
        )
        locations = staging.stage_locations(*sources, self._rules)
        existing = self._database.read(STAGED_LOCATION)
        keyed, _ = self._keyed(
            locations, existing, "location_id", [col("old_location_id")]
        )
        self._load(
            staff.LOCATION, self._store(STAGED_LOCATION, keyed).drop("old_location_id")
        )

    def _sync_children(
        self, table: Table, df: DataFrame, *extra_key_columns: str
    ) -> None:
        natural_key = list(map(col, ("employee_id", *extra_key_columns)))
        existing = self._database.read_offered(table)
        keyed, has_new_keys = self._keyed(df, existing, *table.key, natural_key)
        self._load(table, keyed, has_new_keys)

    def _sync_employees(self, staged: DataFrame, is_new_hire: Column) -> None:
        read = self._database.read
        df = build_employee_rows(
            staged, read(STAGED_TITLE), read(STAGED_DEPARTMENT), self._rules
        )
        enriched = with_locations(
            df, staged, read(staff.USER_ACCOUNT), read(STAGED_LOCATION)
        )
        enriched = materialize(enriched, COMPRESSION_CODEC)
        has_new_keys = not enriched.filter(is_new_hire).isEmpty() and self._lacks(
            staff.EMPLOYEE, is_new_hire
        )
        validated = validate_rows(enriched, staff.EMPLOYEE)
        is_accepted = isnull("reject_reason")
        validated = validated.withColumn(
            "location_id", when(is_accepted, col("location_id"))
        )
        self._load_checked(staff.EMPLOYEE, validated.drop("outcome"), has_new_keys)
        exceptions = validated.filter(is_accepted & (col("outcome") != UPDATED))
        self._store(
            LOCATION_EXCEPTIONS, checkpoint(LOCATION_EXCEPTIONS.conform(exceptions))
        )

    def _keyed(
        self,
        df: DataFrame,
        existing: DataFrame,
        key: str,
        natural_key: Sequence[Column],
    ) -> tuple[DataFrame, bool]:
        """Assign surrogate keys to ``df``, reusing ``existing`` ones where ``natural_key`` matches.

        New keys follow natural key order. Returns the keyed rows and whether any key is new.
        """
        # Wrap the natural key in a struct to make the join null-safe.
        key_fields = (column.alias(f"_part{i}") for i, column in enumerate(natural_key))
        join_key = struct(*key_fields).alias("_same")
        key_mapping = existing.groupBy(join_key).agg(F.min(key).alias(key))
        joined = materialize(
            df.drop(key).select("*", join_key).join(key_mapping, "_same", "left"),
            COMPRESSION_CODEC,
        )
        next_key = get_next_key(self._database, existing, key)

        # In one scan, checkpoint the new rows and the row with the highest key, if still present.
        is_new = isnull(key)
        new_and_max_rows = checkpoint(
            joined.filter(is_new | (col(key) == next_key - 1))
        )
        max_key, new_count = new_and_max_rows.agg(F.max(key), count_if(is_new)).first()
        if max_key is None:
            advance_key_watermark(self._database, key, next_key)
        matched = joined.filter(~is_new).select(df.columns)
        if not new_count:
            return matched, False
        new_rows = new_and_max_rows.filter(is_new).select("*", "_same.*")
        new_rows = number_rows(
            new_rows, key, joined.select("_same.*").columns, next_key
        )
        return matched.union(checkpoint(new_rows.select(df.columns))), True

    def _lacks(self, table: Table, is_new_hire: Column) -> bool:
        """Return whether ``table`` has no new-hire rows yet. Parquet statistics can answer this."""
        return self._database.read_offered(table).filter(is_new_hire).count() == 0

    def _load(self, table: Table, df: DataFrame, has_new_keys: bool = False) -> None:
        self._load_checked(
            table, validate_rows(table.by_position(df), table), has_new_keys
        )

    def _load_checked(
        self, table: Table, validated: DataFrame, has_new_keys: bool
    ) -> None:
        """Overwrite ``table`` if it changed. New keys imply a change, so skip the comparison."""
        if not has_new_keys and have_same_rows(
            validated, self._database.read_offered(table)
        ):
            return
        if table == staff.CONTACT:
            for derived_table in (NET_CONTACT_CHANGES, PHONE_BOOK):
                self._database.drop(derived_table)
        self._database.load(table, validated.orderBy(*table.key))
        logger.info("rewrote %s", table.name)

    def _store(
        self, table: Table, df: DataFrame, has_new_keys: bool = False
    ) -> DataFrame:
        stored = self._database.read(table)
        is_unchanged = not has_new_keys and have_same_rows(table.conform(df), stored)
        return stored if is_unchanged else self._database.replace(table, df)


def read_stored_profiles(database: Database) -> DataFrame:
    """Return each stored ``employee_id`` with its denormalized ``profile`` as of this call."""
    hires = database.read(staff.ENTRY).filter(
        col("entry_type") == staff.HIRE_ENTRY_TYPE
    )
    contact = struct("contact_id", "contact_type_id", "contact").alias("contact")
    contact_list = sort_array(collect_list(struct("contact_type_id", contact)))[
        "contact"
    ]
    contacts = (
        database.read(staff.CONTACT)
        .groupBy("employee_id")
        .agg(contact_list.alias("contacts"))
    )

    # The title table grows with headcount, so join it while the rows are still narrow.
    df = database.read(staff.EMPLOYEE).join(
        database.read(staff.TITLE), "title_id", "left"
    )
    for child_df in (
        *map(database.read, (staff.USER_ACCOUNT, staff.ALIAS)),
        hires,
        contacts,
    ):
        df = df.join(child_df, "employee_id", "left")
    for dimension in (staff.DEPARTMENT, staff.LOCATION):
        df = df.join(database.read(dimension), list(dimension.key), "left")
    derived_columns = {
        "hire_date": col("entry_date"),
        "contacts": coalesce("contacts", array()),
    }
    return df.withColumns(derived_columns).select(
        "employee_id", struct(*_PROFILE_COLUMNS).alias("profile")
    )


def diff_profiles(
    before: DataFrame, after: DataFrame, key_mapping: DataFrame
) -> DataFrame:
    """Compare two ``read_stored_profiles`` snapshots, ignoring case and trailing spaces.

    Returns each employee in either snapshot with their legacy id, their ``after`` profile and an
    ``action`` of 'inserted', 'deleted', 'updated' or 'unchanged'.
    """

    def normalize_profile(column: str) -> Column:
        fields = before.select("profile.*").dtypes
        values = ((col(column)[name], dtype) for name, dtype in fields)
        return struct(
            *(fold(value) if dtype == "string" else value for value, dtype in values)
        )

    action = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .when(normalize_profile("before") != normalize_profile("after"), "updated")
        .otherwise("unchanged")
    )
    return (
        key_mapping.select("old_id", "employee_id")
        .join(before.toDF("employee_id", "before"), "employee_id", "left")
        .join(after.toDF("employee_id", "after"), "employee_id", "left")
        .filter(isnotnull("before") | isnotnull("after"))
        .select("old_id", "employee_id", action.alias("action"), "after.*")
    )
