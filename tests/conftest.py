import os
import shutil
from pathlib import Path

import pytest

from staffloom.operators import ranges
from staffloom.plans.migration.hand_kept import import_tables
from staffloom.plans.migration.runner import Migration
from staffloom.schemas.staff import MANUALLY_MAINTAINED_TABLES
from staffloom.session import build_session
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore
from tests.awkward import generate_edge_case_tables
from tests.builders import write_extracts
from tests.company import build_company_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST and a half-hour offset exposes unintended timestamp conversions.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the directories of the sample, edge-case and empty extracts."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"], "sf0.001")),
        "awkward": write_extracts(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_extracts(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture
def small_ranges(monkeypatch):
    """Lower the minimum range size so small tables split into many ranges, as large ones do."""
    monkeypatch.setattr(ranges, "MIN_ROWS_PER_RANGE", 3)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    originals = {}

    def apply_settings(settings):
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in originals.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def company(spark, tmp_path_factory):
    """Return the test company's extracts."""
    return ExtractStore(
        spark,
        write_extracts(tmp_path_factory.mktemp("company"), build_company_tables()),
    )


@pytest.fixture(scope="session")
def migrated(spark, company, tmp_path_factory):
    """Return the test company's migrated database. It is shared, so tests must not modify it."""
    database = Database(spark, str(tmp_path_factory.mktemp("migrated")))
    Migration(company, database).run()
    import_tables(company, database, *MANUALLY_MAINTAINED_TABLES)
    return database


@pytest.fixture
def editable(migrated, database):
    """Return a copy of the migrated database that the test can modify."""
    shutil.copytree(migrated.root, database.root)
    return database
