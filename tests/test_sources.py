"""Tests for CSV and LDIF sources. All records, including the malformed ones, are synthetic."""

import base64
import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_compact, desc

from staffloom.schemas.legacy import (
    DIRECTORY_EXPORT,
    LEGACY_DEPARTMENT,
    LEGACY_EMPLOYEE,
)
from staffloom.schemas.staff import CONTACT, EMPLOYEE, ENTRY
from staffloom.sources.delimited import ingest_csv, read_csv, write_csv
from staffloom.sources.extracts import ExtractStore
from staffloom.sources.ldif import ingest_ldif, read_ldif, write_ldif
from tests.builders import to_multiset, create_df

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def extracts(spark, tmp_path):
    return ExtractStore(spark, str(tmp_path / "extracts"))


@pytest.fixture
def awkward(spark, folders):
    return ExtractStore(spark, folders["awkward"])


def test_csv_round_trip_preserves_employees(awkward, extracts, tmp_path):
    write_csv(awkward.read(LEGACY_EMPLOYEE), str(tmp_path / "dump"))
    accepted_df, rejected_df = ingest_csv(
        str(tmp_path / "dump"), LEGACY_EMPLOYEE, extracts
    )
    assert to_multiset(accepted_df) == to_multiset(awkward.read(LEGACY_EMPLOYEE))
    assert rejected_df.isEmpty()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ["", *' ",\\\r\n\0#\ufeffa']
    texts = [None, *{a + b + c for a in chars for b in chars for c in chars}]
    rows = [(id, text, text) for id, text in enumerate(texts)]
    write_csv(create_df(spark, LEGACY_DEPARTMENT, rows), str(tmp_path / "dump"))
    parsed_df = read_csv(spark, str(tmp_path / "dump"), LEGACY_DEPARTMENT)
    assert to_multiset(parsed_df) == to_multiset([(*row, None) for row in rows])


def test_malformed_csv_records_are_quarantined_with_raw_text(extracts, tmp_path):
    csv_path = tmp_path / "departments.csv"
    csv_path.write_text("id,dept_number,name\n1,010,Ops\ntwo,020,Sales\n3,030\n")
    accepted_df, rejected_df = ingest_csv(
        str(csv_path), LEGACY_DEPARTMENT, extracts, line_breaks=False
    )
    assert to_multiset(accepted_df) == to_multiset([(1, "010", "Ops")])
    assert to_multiset(rejected_df) == to_multiset(
        [(None, "020", "Sales", "two,020,Sales"), (3, "030", None, "3,030")]
    )


def test_csv_column_order_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("id,name,dept_number\n1,Ops,010\n")
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), LEGACY_DEPARTMENT).collect()


def test_ldif_round_trip_preserves_entries(awkward, extracts, tmp_path):
    export_df = awkward.read(DIRECTORY_EXPORT)
    write_ldif(export_df, str(tmp_path / "dump"))
    text = "".join(
        path.read_text("ascii") for path in (tmp_path / "dump").glob("part-*")
    )
    assert max(map(len, text.splitlines())) == 76
    assert all(record.startswith("dn:") for record in text.strip().split("\n\n"))

    parsed_df = ingest_ldif(str(tmp_path / "dump"), extracts)
    expected_df = export_df.withColumn("object_class", array_compact("object_class"))
    assert (
        parsed_df.orderBy("object_guid").collect()
        == expected_df.orderBy("object_guid").collect()
    )


def test_reads_ldif_from_other_tools(spark, tmp_path):
    lines = [
        *(
            "version: 1",
            "",
            "# a comment",
            " that goes on",
            "dn: CN=Lee\\, J",
            " o,OU=Staff",
        ),
        *("OBJECTCLASS: top", "objectClass:user", "description: skipped", "mail:"),
        f"sn;lang-fr:: {base64.b64encode('Léa '.encode()).decode()}",
        *(
            "telephoneNumber:  1: 2",
            "telephoneNumber: 3",
            "objectGUID:: AAE=",
            "",
            "",
            "dn: CN=b",
        ),
    ]
    (tmp_path / "dump.ldif").write_bytes("\r\n".join(lines).encode())
    second, first = (
        read_ldif(spark, str(tmp_path), "\r\n").orderBy(desc("dn")).collect()
    )
    assert {
        name: value for name, value in first.asDict().items() if value is not None
    } == {
        "dn": "CN=Lee\\, Jo,OU=Staff",
        "object_class": ["top", "user"],
        "mail": "",
        "surname": "Léa ",
        "telephone": "1: 2",
        "object_guid": b"\x00\x01",
    }
    assert (second.dn, second.object_class) == ("CN=b", [])

    with pytest.raises(SPARK_ERRORS, match="aren't separated"):
        read_ldif(spark, str(tmp_path), "\n").collect()
