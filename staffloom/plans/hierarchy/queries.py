"""Entry points that run the hierarchy reports on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from staffloom.plans.hierarchy import reporting
from staffloom.plans.inputs import read_legacy_employees
from staffloom.schemas.feeds import LOOKUP_REQUESTS
from staffloom.schemas.legacy import LEGACY_EMPLOYEE
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.sources.extracts import read_extracts

REPORTING_CLOSURE = Table(
    "reporting_closure",
    {
        "id": "bigint",
        "ancestor_id": "bigint",
        "distance": "int",
        "ancestor_active": "boolean",
    },
    key=("id", "ancestor_id"),
)


def direct_report_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return each legacy employee's manager and number of direct reports."""
    return reporting.direct_report_counts(read_legacy_employees(spark, source_folder))


def reporting_lines(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return each legacy employee's depth, top manager and how their reporting line ends."""
    return reporting.resolve_reporting_lines(
        read_legacy_employees(spark, source_folder)
    )


def reporting_closure(spark: SparkSession, source_folder: str) -> DataFrame:
    """Write and return the closure table of each employee's direct and indirect managers."""
    closure = reporting.reporting_closure(read_legacy_employees(spark, source_folder))
    return Database.temporary(spark).replace(REPORTING_CLOSURE, closure)


def total_report_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the total size and depth of each manager's organization."""
    return reporting.count_total_reports(read_legacy_employees(spark, source_folder))


def manager_cycles(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find cycles in the manager hierarchy."""
    return reporting.find_manager_cycles(read_legacy_employees(spark, source_folder))


def nearest_staged_manager(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find each staged employee's nearest manager who is also staged."""
    return reporting.find_nearest_staged_manager(
        read_legacy_employees(spark, source_folder)
    )


def lookup_common_managers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find the lowest common manager of each caller and lookup target, with both distances."""
    tables = read_extracts(spark, source_folder, LEGACY_EMPLOYEE, LOOKUP_REQUESTS)
    return reporting.find_lowest_common_managers(*tables)
