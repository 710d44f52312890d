"""Entry points that run the matching jobs on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom import scratch
from staffloom.operators.joins import flag_matched, semi_join, anti_join
from staffloom.plans.inputs import read_employees_and_accounts, read_legacy_employees
from staffloom.plans.matching import department_model
from staffloom.plans.matching.duplicates import cluster_duplicate_employees
from staffloom.plans.matching.suggestions import suggest_accounts
from staffloom.plans.matching.titles import cluster_titles
from staffloom.plans.migration.selection import is_staff, with_payroll_key
from staffloom.schemas.legacy import LEGACY_DEPARTMENT, LEGACY_EMPLOYEE
from staffloom.sources.extracts import read_extracts


def duplicate_person_clusters(spark: SparkSession, source_folder: str) -> DataFrame:
    """Cluster the legacy employee records by person."""
    return cluster_duplicate_employees(read_legacy_employees(spark, source_folder))


def suggest_account_matches(spark: SparkSession, source_folder: str) -> DataFrame:
    """Suggest an unmatched account with a similar name for each employee without an account."""
    return suggest_accounts(*read_employees_and_accounts(spark, source_folder))


def cluster_job_titles(spark: SparkSession, source_folder: str) -> DataFrame:
    """Cluster free-text titles that refer to the same job."""
    return cluster_titles(read_legacy_employees(spark, source_folder))


def _materialize_accounts(accounts: DataFrame) -> DataFrame:
    """Materialize the account model's input columns so the directory is only scanned once."""
    return scratch.materialize(
        accounts.drop("object_guid", "username", "mail"), scratch.COMPRESSION_CODEC
    )
