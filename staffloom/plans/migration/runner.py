"""Run a full migration, either from scratch or by resuming an interrupted run."""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staffloom.operators.reshape import tabulate_counts, union_tagged
from staffloom.parallel import run_concurrently
from staffloom.plans.edits.contacts import NET_CONTACT_CHANGES, REJECTED_CONTACT_CHANGES
from staffloom.plans.edits.history import CONTACT_HISTORY
from staffloom.plans.edits.later_phones import PHONE_CONFLICTS
from staffloom.plans.edits.phone_book import PHONE_BOOK
from staffloom.plans.migration import staging
from staffloom.plans.migration.incremental import EMPLOYEE_KEYS, TITLE_KEYS
from staffloom.plans.migration.loads import WITHHELD, build_employee_rows, load_table
from staffloom.plans.migration.locations import (
    LOCATION_EXCEPTIONS,
    load_with_locations,
    locations_are_merged,
    merge_locations,
)
from staffloom.plans.migration.rekeying import PREVIOUS_KEYS, save_previous_keys
from staffloom.plans.migration.selection import DEFAULT_RULES, MigrationRules
from staffloom.plans.migration.settings import (
    MigrationSettings,
    load_and_validate_settings,
    initialize_settings,
)
from staffloom.plans.migration.staging_area import StagingArea
from staffloom.schemas import staff
from staffloom.schemas.legacy import MIGRATION_SOURCES
from staffloom.schemas.staff import MIGRATED_TABLES
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore

LOAD_VIOLATIONS = Table(
    "load_violations",
    {"table_name": "string", "row_key": "bigint", "reject_reason": "string"},
)

# Derived tables that reference one migration's keys and become stale after a reload.
_BYPRODUCTS = (
    LOCATION_EXCEPTIONS,
    LOAD_VIOLATIONS,
    EMPLOYEE_KEYS,
    TITLE_KEYS,
    NET_CONTACT_CHANGES,
    REJECTED_CONTACT_CHANGES,
    CONTACT_HISTORY,
    PHONE_BOOK,
    PHONE_CONFLICTS,
)

# The tables that the location merge reads.
_PEOPLE = (staff.EMPLOYEE, staff.USER_ACCOUNT)

logger = logging.getLogger(__name__)


def migrate(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    rules: MigrationRules | None = None,
    resume: bool = False,
    all_or_nothing: bool | None = None,
) -> DataFrame:
    """Migrate the source extracts into the target database and return row counts per table."""
    database = Database(spark, target_folder)
    Migration(ExtractStore(spark, source_folder), database, rules, all_or_nothing).run(
        resume
    )
    summary_fn = (
        commit_summary
        if load_and_validate_settings(database).all_or_nothing
        else load_summary
    )
    return summary_fn(database)


class Migration:
    """Orchestrates the migration steps. Progress is persisted in the database, not in this object.

    By default, rows that violate a constraint are quarantined and the rest are loaded. With
    ``all_or_nothing``, a violation fails that table's entire load while other tables continue.
    Loads must be independent in that mode, so ``merge_locations`` has to be run separately.
    """

    def __init__(
        self,
        sources: ExtractStore,
        database: Database,
        rules: MigrationRules | None = None,
        all_or_nothing: bool | None = None,
    ):
        self.database = database
        self.staged = StagingArea(sources, database, rules or DEFAULT_RULES)
        self._spark = database.spark
        self._sources = sources
        self._requested = rules, all_or_nothing
        self._all_or_nothing = bool(all_or_nothing)

    def run(self, resume: bool = False) -> None:
        """Rebuild the migrated tables, or load only the unfinished ones if ``resume`` is set.

        A resumed migration uses its persisted settings. Manually maintained tables are unchanged.
        """
        if resume and self.staged.has_employees():
            settings = load_and_validate_settings(self.database, *self._requested)
            self.staged.rules, self._all_or_nothing = settings
        else:
            self.start()
            self.staged.prepare_all_loads()
        if self._all_or_nothing:
            self.load(*MIGRATED_TABLES)
            if not self.database.exists(LOAD_VIOLATIONS):
                self._report_violations()
        else:
            other_tables = [table for table in MIGRATED_TABLES if table not in _PEOPLE]
            run_concurrently(
                self._spark, [self._load_people, partial(self.load, *other_tables)]
            )
        if self.database.exists(PREVIOUS_KEYS):
            logger.warning(
                "the answers in %s need rekeying after this reload", self.database.root
            )

    def start(self) -> None:
        """Validate the sources, drop previous output, create the target tables and stage the data.

        The staged employee table is dropped first and written only after all other drops, so an
        interrupted initialization is never mistaken for a resumable run.
        """
        self._for_each(self._sources.verify, MIGRATION_SOURCES)
        save_previous_keys(self.database)
        self.staged.clear()
        for table in (*MIGRATED_TABLES, *_BYPRODUCTS):
            self.database.drop(table)
        initialize_settings(
            self.database, MigrationSettings(self.staged.rules, self._all_or_nothing)
        )
        create_tables = partial(self._for_each, self.database.create, MIGRATED_TABLES)
        run_concurrently(
            self._spark, [self.staged.employees, self.staged.locations, create_tables]
        )

    def load(self, *tables: Table) -> None:
        """Load ``tables`` concurrently, skipping any that are already loaded."""
        self._for_each(self._load_once, tables)

    def merge_locations(self) -> None:
        """Backfill locations for the loaded employees."""
        merge_locations(
            self.database,
            self.staged.employees(),
            self.staged.locations(),
            self._all_or_nothing,
        )

    def _load_people(self) -> None:
        """Load user accounts, then employees with their locations, skipping completed steps."""
        staging_area = self.staged
        load_accounts = partial(self.load, staff.USER_ACCOUNT)
        run_concurrently(
            self._spark, [staging_area.titles, staging_area.departments, load_accounts]
        )
        if not self.database.is_loaded(staff.EMPLOYEE):
            df = self._employee_rows()
            load_with_locations(
                self.database, df, staging_area.employees(), staging_area.locations()
            )
            logger.info("loaded %s", staff.EMPLOYEE.name)
        elif not locations_are_merged(self.database):
            self.merge_locations()

    def _employee_rows(self) -> DataFrame:
        dimensions = run_concurrently(
            self._spark, [self.staged.titles, self.staged.departments]
        )
        return build_employee_rows(
            self.staged.employees(), *dimensions, self.staged.rules
        )

    def _load_once(self, table: Table) -> None:
        if not self.database.is_loaded(table):
            df = self._offered_rows(table)
            key_validated = self.staged.has_sound_key(table)
            load_table(self.database, table, df, self._all_or_nothing, key_validated)
            logger.info("loaded %s", table.name)

    def _offered_rows(self, table: Table) -> DataFrame:
        staging_area = self.staged
        match table:
            case staff.EMPLOYEE:
                return checkpoint(self._employee_rows())
            case staff.DEPARTMENT:
                return staging_area.departments()
            case staff.TITLE:
                return staging_area.titles()
            case staff.USER_ACCOUNT:
                return staging.stage_users(staging_area.parents())
            case staff.ALIAS:
                return staging.stage_aliases(staging_area.parents())
            case staff.ENTRY:
                return staging.stage_entries(staging_area.employees())
            case staff.CONTACT:
                return staging.stage_contacts(staging_area.parents())
            case staff.LOCATION:
                return staging_area.locations()
            case staff.CONTACT_TYPE:
                return staging.stage_contact_types(self._spark)
        raise ValueError(f"the migration doesn't fill {table.name}")

    def _report_violations(self) -> None:
        violations = {
            table.name: _filter_violations(self.database.read_quarantine(table)).select(
                col(*table.key).alias("row_key"), "reject_reason"
            )
            for table in MIGRATED_TABLES
        }
        self.database.replace(LOAD_VIOLATIONS, union_tagged(violations, "table_name"))

    def _for_each(self, step: Callable[[Table], None], tables: Iterable[Table]) -> None:
        run_concurrently(self._spark, [partial(step, table) for table in tables])


def load_summary(database: Database) -> DataFrame:
    """Count loaded and quarantined rows per migrated table, plus employees with a location."""

    def get_metric_dfs(table: Table) -> dict[str, DataFrame]:
        loaded_df = database.read(table)
        metric_dfs = {
            "loaded_rows": loaded_df,
            "rejected_rows": database.read_quarantine(table),
        }
        if table == staff.EMPLOYEE:
            metric_dfs["located_rows"] = loaded_df.filter("location_id is not null")
        return metric_dfs

    return _count_per_table(database, MIGRATED_TABLES, get_metric_dfs)


def commit_summary(database: Database) -> DataFrame:
    """Return all-or-nothing row counts and commit status for each table loaded from the sources."""

    def get_metric_dfs(table: Table) -> dict[str, DataFrame]:
        quarantine = database.read_quarantine(table)
        return {
            "stored_rows": database.read(table),
            "quarantined_rows": quarantine,
            "violating_rows": _filter_violations(quarantine),
        }

    tables = [table for table in MIGRATED_TABLES if table != staff.CONTACT_TYPE]
    return _count_per_table(database, tables, get_metric_dfs).selectExpr(
        "table_name",
        "stored_rows + quarantined_rows as offered_rows",
        "violating_rows",
        "violating_rows = 0 as committed",
        "stored_rows",
    )


def _count_per_table(
    database: Database,
    tables: Sequence[Table],
    get_metric_dfs: Callable[[Table], dict[str, DataFrame]],
) -> DataFrame:
    metric_dfs = run_concurrently(
        database.spark, [partial(get_metric_dfs, table) for table in tables]
    )
    return tabulate_counts(
        {table.name: dfs for table, dfs in zip(tables, metric_dfs)}, "table_name"
    )


def _filter_violations(quarantine: DataFrame) -> DataFrame:
    return quarantine.filter(col("reject_reason") != WITHHELD)
