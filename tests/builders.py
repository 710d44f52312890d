"""Build small test tables from dictionaries. Missing columns default to null."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staffloom.schemas.feeds import ANSWER_CHANGES, CONTACT_CHANGES, LOOKUP_REQUESTS
from staffloom.schemas.legacy import LATER_SOURCES, MIGRATION_SOURCES
from staffloom.schemas.staff import MANUALLY_MAINTAINED_TABLES

FEEDS = (ANSWER_CHANGES, CONTACT_CHANGES, LOOKUP_REQUESTS)
EXTRACTS = (*MIGRATION_SOURCES, *LATER_SOURCES, *MANUALLY_MAINTAINED_TABLES, *FEEDS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(table, rows):
    """Build an Arrow table from dictionaries, or from tuples in ``table``'s column order."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table, rows):
    return spark.createDataFrame(build_arrow_table(table, rows), table.schema)


def write_extracts(folder, tables):
    """Write every extract to ``folder`` as Parquet. Extracts missing from ``tables`` are empty."""
    Path(folder).mkdir(exist_ok=True)
    for table in EXTRACTS:
        arrow_table = build_arrow_table(table, tables.get(table.name, []))
        pq.write_table(arrow_table, f"{folder}/{table.name}.parquet")
    return str(folder)


def to_multiset(rows, *columns):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    if not isinstance(rows, list):
        rows = rows.select(*(columns or ["*"])).collect()
    return Counter(map(tuple, rows))


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def employee(id, **columns):
    """Build a legacy employee row that passes staging by default, with ``columns`` as overrides."""
    return {
        "id": id,
        "status": "A",
        "title": "Clerk",
        "payroll_id": f"P{id}",
        **columns,
    }


def account(number, **columns):
    """Build an enabled staff account with the same payroll ID as ``employee(number)``."""
    return {
        "object_guid": number.to_bytes(16, "big", signed=True),
        "payroll_id": f"P{number}",
        "account_name": f"User{number}",
        "object_category": "Person",
        "object_class": ["top", "user"],
        "account_control": 512,
        "dn": f"CN=User {number},OU=Staff,DC=example,DC=org",
        **columns,
    }


def generate_employee_extracts(size):
    """Generate synthetic extracts of valid employees, each with a login, nickname and phone."""
    ids = range(1, size + 1)
    defaults = {"dept_id": 1, "loc_id": 1, "manager_id": 1, "alias": "al"}
    return {
        "legacy_employee": [
            employee(id, mobile=f"512555{id:04}", **defaults) for id in ids
        ],
        "legacy_department": [(1, "100", "Ops")],
        "legacy_location": [
            (1, "HQ", "1 Main St", "", "Town", "TX", "78701", "5125550000")
        ],
        "directory_export": [account(id) for id in ids],
    }
