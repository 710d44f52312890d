"""CLI command implementations, which take paths and names as plain strings."""

import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staffloom.functions.ldap import category_name
from staffloom.operators.constraints import require_unique_key, require_valid_values
from staffloom.operators.snapshots import diff_snapshots
from staffloom.plans.audits.integrity import migration_exclusions, count_orphans
from staffloom.plans.audits.reconciliation import reconcile_migration
from staffloom.plans.catalog import get_all_queries
from staffloom.plans.directory.contacts import get_contact_lists
from staffloom.plans.directory.export import export_profiles, build_profile_documents
from staffloom.plans.directory.profiles import employee_directory, find_by_phone
from staffloom.plans.edits import answers as answer_edits
from staffloom.plans.edits import contacts as contact_edits
from staffloom.plans.edits.later_phones import PHONE_CONFLICTS, merge_later_phones
from staffloom.plans.edits.statements import insert_into, update_by_key
from staffloom.plans.inputs import read_legacy_employees
from staffloom.plans.migration import locations, rekeying, runner
from staffloom.plans.migration.hand_kept import import_tables
from staffloom.plans.migration.incremental import EMPLOYEE_KEYS, TITLE_KEYS
from staffloom.plans.migration.new_hires import NewHireLoader
from staffloom.plans.migration.selection import MigrationRules
from staffloom.plans.migration.settings import load_and_validate_settings
from staffloom.plans.migration.sync import SnapshotSync
from staffloom.plans.repairs.managers import relink_managers
from staffloom.plans.repairs.phones import recover_phones
from staffloom.schemas import legacy, staff
from staffloom.schemas.feeds import ANSWER_CHANGES, CONTACT_CHANGES, LOOKUP_REQUESTS
from staffloom.schemas.staging import STAGED_EMPLOYEE, STAGED_LOCATION, STAGING_TABLES
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.sources.delimited import ingest_csv
from staffloom.sources.extracts import ExtractStore
from staffloom.sources.jdbc import RemoteTable, extract_remote, write_remote
from staffloom.sources.ldif import read_ldif
from staffloom.sources.views import register_views
from staffloom.streaming import edits, lookups, sessions, takeover
from staffloom.streaming.runner import StreamRunner, read_feed


def _index_by_name(tables: Iterable[Table]) -> dict[str, Table]:
    return {table.name: table for table in tables}


MANUAL_TABLES = _index_by_name(staff.MANUALLY_MAINTAINED_TABLES)
STAFF_TABLES = _index_by_name(staff.MIGRATED_TABLES) | MANUAL_TABLES
JDBC_TABLES = _index_by_name(
    [legacy.LEGACY_EMPLOYEE, legacy.LEGACY_DEPARTMENT, legacy.LEGACY_LOCATION]
)
CSV_TABLES = JDBC_TABLES | MANUAL_TABLES
EDITABLE_TABLES = MANUAL_TABLES | _index_by_name([answer_edits.STAMPED_ANSWER])

STORED_TABLES = _index_by_name(
    [
        *STAFF_TABLES.values(),
        *STAGING_TABLES,
        locations.LOCATION_EXCEPTIONS,
        runner.LOAD_VIOLATIONS,
        EMPLOYEE_KEYS,
        TITLE_KEYS,
        rekeying.PREVIOUS_KEYS,
        *map(rekeying.unowned, rekeying.ANSWER_TABLES),
        contact_edits.REJECTED_CONTACT_CHANGES,
        answer_edits.REJECTED_ANSWER_CHANGES,
        contact_edits.NET_CONTACT_CHANGES,
        PHONE_CONFLICTS,
        lookups.DISTINCT_PHONE_NUMBERS,
        lookups.PHONE_HOLDERS,
        lookups.PHONE_REPLIES,
        lookups.HOURLY_LOOKUPS,
        sessions.LOOKUP_SESSIONS,
        takeover.SEEN_EDITS,
        takeover.PAIRED_EDITS,
    ]
)

REPAIR_JOBS = {"phones": recover_phones, "managers": relink_managers}

# Map each job name to its function and input feeds.
EDIT_JOBS = {
    "insert-contacts": (contact_edits.insert_contacts, CONTACT_CHANGES),
    "update-contacts": (contact_edits.update_contacts, CONTACT_CHANGES),
    "merge-contacts": (contact_edits.apply_contact_changes, CONTACT_CHANGES),
    "insert-answers": (answer_edits.insert_answers, ANSWER_CHANGES),
    "update-answers": (answer_edits.update_answers, ANSWER_CHANGES),
    "merge-wide-answers": (answer_edits.merge_wide_answers, staff.ANSWER_WIDE),
}
STREAM_JOBS = {
    "contact-changes": (edits.follow_contact_changes, CONTACT_CHANGES),
    "answer-changes": (edits.follow_answer_changes, ANSWER_CHANGES),
    "answer-inserts": (edits.follow_answer_inserts, ANSWER_CHANGES),
    "answer-updates": (edits.follow_answer_updates, ANSWER_CHANGES),
    "phone-lookups": (lookups.answer_phone_lookups, LOOKUP_REQUESTS),
    "hourly-lookups": (lookups.count_hourly_lookups, LOOKUP_REQUESTS),
    "lookup-sessions": (sessions.track_lookup_sessions, LOOKUP_REQUESTS),
    "paired-edits": (takeover.alert_on_paired_edits, ANSWER_CHANGES, CONTACT_CHANGES),
}


def extract_csv(
    spark: SparkSession, extracts: str, table: str, path: str, no_line_breaks: bool
) -> DataFrame:
    """Ingest CSV files into a table's extract and show the rejected records."""
    _, rejected_df = ingest_csv(
        path, CSV_TABLES[table], ExtractStore(spark, extracts), not no_line_breaks
    )
    return rejected_df


def extract_ldif(spark: SparkSession, extracts: str, path: str, crlf: bool) -> None:
    """Ingest an LDIF dump as the directory export, converting categories to their short names."""
    entries_df = read_ldif(spark, path, "\r\n" if crlf else "\n")
    entries_df = entries_df.withColumn(
        "object_category", category_name("object_category")
    )
    ExtractStore(spark, extracts).write(legacy.DIRECTORY_EXPORT, entries_df)


def extract_jdbc(
    spark: SparkSession,
    extracts: str,
    table: str,
    url: str,
    remote_name: str | None,
    properties: str | None,
    connections: int,
) -> None:
    """Extract a legacy table from its source database over JDBC."""
    remote_table = RemoteTable(
        url, remote_name or table, _load_connection_properties(properties)
    )
    extract_remote(
        remote_table, JDBC_TABLES[table], ExtractStore(spark, extracts), connections
    )


def migrate(
    spark: SparkSession,
    extracts: str,
    database: str,
    resume: bool,
    all_or_nothing: bool | None,
    **options,
) -> DataFrame:
    """Build the staff database from the legacy extracts, replacing any previous migration."""
    overrides = {name: value for name, value in options.items() if value is not None}
    rules = MigrationRules(**overrides) if overrides else None
    return runner.migrate(spark, extracts, database, rules, resume, all_or_nothing)


def merge_locations(spark: SparkSession, database: str) -> DataFrame:
    """Assign employee locations after an all-or-nothing migration and show the exceptions."""
    db = Database(spark, database)
    staged_dfs = map(db.read, (STAGED_EMPLOYEE, STAGED_LOCATION))
    locations.merge_locations(
        db, *staged_dfs, load_and_validate_settings(db).all_or_nothing
    )
    return db.read(locations.LOCATION_EXCEPTIONS)


def sync(spark: SparkSession, extracts: str, database: str) -> DataFrame:
    """Sync the migrated tables with newer extracts, preserving all keys but overwriting edits."""
    return SnapshotSync(ExtractStore(spark, extracts), Database(spark, database)).run()


def merge_phones(spark: SparkSession, extracts: str, database: str) -> DataFrame:
    """Merge phone changes from newer extracts, skipping those that conflict with a local edit."""
    db = Database(spark, database)
    newer_employees_df = read_legacy_employees(spark, extracts)
    return merge_later_phones(db, db.read(STAGED_EMPLOYEE), newer_employees_df)


def diff(spark: SparkSession, extracts: str, newer_extracts: str) -> DataFrame:
    """List the legacy employees that were added, removed or changed between two extracts."""
    snapshots = (
        read_legacy_employees(spark, folder) for folder in (extracts, newer_extracts)
    )
    return diff_snapshots(legacy.LEGACY_EMPLOYEE, *snapshots)


def new_hires(spark: SparkSession, extracts: str, database: str) -> DataFrame:
    """Load employees hired since the migration, preserving all keys and edits."""
    db = Database(spark, database)
    NewHireLoader(ExtractStore(spark, extracts), db).run()
    return runner.load_summary(db)


def rekey_answers(spark: SparkSession, database: str) -> None:
    """Remap recovery answers to the new employee keys after a second migration."""
    rekeying.rekey_answers(Database(spark, database))


def repair(spark: SparkSession, extracts: str, database: str, job: str) -> DataFrame:
    """Restore phone numbers or manager links lost in the migration and show the changes."""
    db = Database(spark, database)
    employees_df = read_legacy_employees(spark, extracts)
    return REPAIR_JOBS[job](db, employees_df, db.read(STAGED_EMPLOYEE))


def import_table(
    spark: SparkSession, extracts: str, database: str, tables: list[str]
) -> None:
    """Overwrite manually maintained tables with their extracts if all pass constraint checks."""
    extract_store = ExtractStore(spark, extracts)
    selected_tables = [MANUAL_TABLES[name] for name in set(tables)]
    for table in selected_tables:
        extract_store.verify(table)
        require_unique_key(extract_store.read(table), table)
        require_valid_values(extract_store.read(table), table)
    import_tables(extract_store, Database(spark, database), *selected_tables)


def directory(spark: SparkSession, database: str, phone: str | None) -> DataFrame:
    """List employee profiles, or look them up by phone number."""
    db = Database(spark, database)
    inputs = (db, *map(db.read_or_empty, (staff.ORGANIZATIONS, staff.ANSWER_WIDE)))
    return (
        employee_directory(*inputs) if phone is None else find_by_phone(*inputs, phone)
    )


def contacts(spark: SparkSession, database: str, employee_id: int) -> DataFrame:
    """List one employee's contacts."""
    return get_contact_lists(Database(spark, database), employee_id)


def export(spark: SparkSession, database: str, folder: str) -> None:
    """Export employee profiles as JSON, partitioned by department."""
    db = Database(spark, database)
    export_profiles(
        build_profile_documents(db, db.read_or_empty(staff.ANSWER_LONG)), folder
    )


def export_jdbc(
    spark: SparkSession,
    database: str,
    table: str,
    url: str,
    remote_name: str | None,
    properties: str | None,
    connections: int,
) -> None:
    """Copy a stored table into a new or empty table in a relational database."""
    remote_table = RemoteTable(
        url, remote_name or table, _load_connection_properties(properties)
    )
    df = Database(spark, database).read(STAFF_TABLES[table])
    write_remote(remote_table, STAFF_TABLES[table], df, connections)


def sql(
    spark: SparkSession, database: str, statement: str, exact_text: bool
) -> DataFrame:
    """Run a Spark SQL query against the stored and staging tables."""
    register_views(Database(spark, database), STORED_TABLES.values(), exact_text)
    return spark.sql(statement)


def exclusions(spark: SparkSession, extracts: str, database: str) -> DataFrame:
    """Report whether each legacy employee is in the directory, with the reason if excluded."""
    db = Database(spark, database)
    employees_df = read_legacy_employees(spark, extracts)
    return migration_exclusions(employees_df, db, load_and_validate_settings(db).rules)


def reconcile(spark: SparkSession, extracts: str, database: str) -> DataFrame:
    """Count the legacy values that were preserved, cleaned, lost or changed in the database."""
    return reconcile_migration(
        read_legacy_employees(spark, extracts), Database(spark, database)
    )


def orphans(spark: SparkSession, database: str) -> DataFrame:
    """Count orphaned foreign keys in the stored tables."""
    return count_orphans(Database(spark, database).read_or_empty)


def show(spark: SparkSession, database: str, table: str, quarantine: bool) -> DataFrame:
    """Read a stored table."""
    db = Database(spark, database)
    return (db.read_quarantine if quarantine else db.read)(STORED_TABLES[table])


def superseded(spark: SparkSession, database: str) -> None:
    """Print the table folders that are no longer needed, one per line."""
    db = Database(spark, database)
    for table in STORED_TABLES.values():
        for folder in db.superseded_folders(table):
            print(folder)


def insert(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Atomically insert rows into a manually maintained table, generating any missing keys."""
    insert_into(
        Database(spark, database), EDITABLE_TABLES[table], spark.read.parquet(path)
    )


def update(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Atomically update columns of a manually maintained table, matching rows by key."""
    update_by_key(
        Database(spark, database), EDITABLE_TABLES[table], spark.read.parquet(path)
    )


def edit(spark: SparkSession, database: str, job: str, path: str) -> None:
    """Apply a batch from a feed, quarantining the changes that can't be applied."""
    apply_changes, feed = EDIT_JOBS[job]
    apply_changes(
        Database(spark, database), spark.read.schema(feed.schema).parquet(path)
    )


def stream(
    spark: SparkSession,
    database: str,
    job: str,
    landing: str,
    files_per_batch: int,
    compact_after: int,
    **pacing,
) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_query, *feeds = STREAM_JOBS[job]
    streams = (
        read_feed(spark, f"{landing}/{feed.name}", feed, files_per_batch)
        for feed in feeds
    )
    db = Database(spark, database, compact_after)
    start_query(StreamRunner(db, **pacing), *streams).awaitTermination()


def query(spark: SparkSession, extracts: str, name: str) -> DataFrame:
    """Run an audit, a report or a dry run of any job directly against the extracts."""
    return get_all_queries()[name](spark, extracts)


def _load_connection_properties(properties: str | None) -> dict[str, str]:
    return json.loads(Path(properties).read_text()) if properties else {}
