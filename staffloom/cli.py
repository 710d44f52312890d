"""The command line: one subcommand for each function in ``commands``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from staffloom import commands
from staffloom.plans.catalog import get_all_queries
from staffloom.plans.migration.selection import DEFAULT_RULES
from staffloom.session import build_session
from staffloom.sources.database import COMPACTION_THRESHOLD
from staffloom.streaming.runner import FILES_PER_BATCH

_AddCommand = Callable[..., argparse.ArgumentParser]

_FOLDER_HELP = {
    "extracts": "folder with one <table>.parquet per source table",
    "database": "folder of the staff database",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. If it has a result, show its first rows or write it to ``--output``."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    output = options.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = command(build_session(), **options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staffloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *folders: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_HELP[folder])
        if inspect.signature(command).return_annotation is not None:
            subparser.add_argument(
                "--output", help="new folder for the whole result, as Parquet"
            )
        return subparser

    for declare in (_transfers, _migrations, _reads, _edits):
        declare(add)
    return parser


def _transfers(add: _AddCommand) -> None:
    csv = add(commands.extract_csv, "extracts")
    csv.add_argument("table", choices=commands.CSV_TABLES)
    csv.add_argument("path", help="CSV file or folder")
    csv.add_argument(
        "--no-line-breaks", action="store_true", help="lets large files be split"
    )

    ldif = add(commands.extract_ldif, "extracts")
    ldif.add_argument("path", help="LDIF file or folder")
    ldif.add_argument("--crlf", action="store_true", help="lines end in CR LF")

    for jdbc, tables in (
        (add(commands.extract_jdbc, "extracts"), commands.JDBC_TABLES),
        (add(commands.export_jdbc, "database"), commands.STAFF_TABLES),
    ):
        jdbc.add_argument("table", choices=tables)
        jdbc.add_argument("url", help="JDBC URL of the other database")
        jdbc.add_argument("--remote-name", help="the table's name there, if it differs")
        jdbc.add_argument(
            "--properties", help="JSON file of connection properties, like the login"
        )
        jdbc.add_argument("--connections", type=int, default=8)

    importer = add(commands.import_table, "extracts", "database")
    importer.add_argument("tables", nargs="+", choices=commands.MANUAL_TABLES)
    add(commands.export, "database").add_argument(
        "folder", help="where exports are published"
    )


def _migrations(add: _AddCommand) -> None:
    migrate = add(commands.migrate, "extracts", "database")
    migrate.add_argument(
        "--resume", action="store_true", help="finish a stopped migration"
    )
    # Left out, these take their defaults, or on a resume the values that the migration began with.
    switch = {"action": "store_const", "const": True}
    migrate.add_argument("--all-or-nothing", **switch, help="a bad row fails its table")
    migrate.add_argument("--exact-text", **switch, help="case and spaces count")
    migrate.add_argument("--search-base", help=f"default: {DEFAULT_RULES.search_base}")
    migrate.add_argument("--organization-id", type=int)
    add(commands.merge_locations, "database")
    for later_run in (commands.new_hires, commands.sync, commands.merge_phones):
        add(later_run, "extracts", "database")
    add(commands.diff, "extracts").add_argument(
        "newer_extracts", help="a later folder of extracts"
    )
    add(commands.rekey_answers, "database")
    add(commands.repair, "extracts", "database").add_argument(
        "job", choices=commands.REPAIR_JOBS
    )

    add(commands.exclusions, "extracts", "database")
    add(commands.reconcile, "extracts", "database")
    add(commands.orphans, "database")


def _reads(add: _AddCommand) -> None:
    add(commands.directory, "database").add_argument(
        "--phone", help="only holders of this number"
    )
    add(commands.contacts, "database").add_argument("employee_id", type=int)

    show = add(commands.show, "database")
    show.add_argument("table", choices=commands.STORED_TABLES, metavar="table")
    show.add_argument(
        "--quarantine", action="store_true", help="the rows its loads rejected"
    )

    sql = add(commands.sql, "database")
    sql.add_argument("statement")
    sql.add_argument("--exact-text", action="store_true", help="case and spaces count")

    query = add(commands.query, "extracts")
    entry_points = get_all_queries()
    query.add_argument(
        "name", choices=entry_points, metavar="name", help="one of those below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in entry_points.items()
    )

    add(commands.superseded, "database")


def _edits(add: _AddCommand) -> None:
    for command in (commands.insert, commands.update):
        statement = add(command, "database")
        statement.add_argument("table", choices=commands.EDITABLE_TABLES)
        statement.add_argument("path", help="Parquet file or folder of rows")

    edit = add(commands.edit, "database")
    edit.add_argument("job", choices=commands.EDIT_JOBS)
    edit.add_argument("path", help="Parquet file or folder of changes")

    stream = add(commands.stream, "database")
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "landing", help="folder with a subfolder per feed, where its files land"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--compact-after", type=int, default=COMPACTION_THRESHOLD, metavar="BATCHES"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed at the job's first start"
    )
