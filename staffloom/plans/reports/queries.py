"""Entry points that run each report on a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffloom.plans.inputs import read_legacy_employees
from staffloom.plans.reports import answers, phones, staffing
from staffloom.schemas.feeds import LOOKUP_REQUESTS
from staffloom.schemas.legacy import LEGACY_EMPLOYEE, LEGACY_LOCATION
from staffloom.schemas.staff import ANSWER_LONG, ANSWER_WIDE, QUESTIONS
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore, read_extracts

CUTOVER_DATE = date(2024, 1, 1)


def headcount_rollup(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count active staff by state, site and department, as control totals for the migration."""
    tables = read_extracts(spark, source_folder, LEGACY_EMPLOYEE, LEGACY_LOCATION)
    return staffing.headcount_rollup(*tables)


def hires_by_year(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count current staff by department and hire year."""
    return staffing.hires_by_year(read_legacy_employees(spark, source_folder))


def approx_tenure_quantiles(spark: SparkSession, source_folder: str) -> DataFrame:
    """Estimate tenure quantiles per department as of the cutover date."""
    employees = read_legacy_employees(spark, source_folder)
    return staffing.estimate_tenure_quantiles(employees, as_of=CUTOVER_DATE)


def number_employee_roster(spark: SparkSession, source_folder: str) -> DataFrame:
    """Assign row numbers to all employees in name order, overall and within teams."""
    return staffing.assign_roster_numbers(read_legacy_employees(spark, source_folder))


def shared_phone_numbers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the numbers that match more than one employee in a reverse lookup."""
    return phones.find_shared_numbers(read_legacy_employees(spark, source_folder))


def escalation_coverage(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the number to call for each employee in an incident."""
    return phones.escalation_coverage(read_legacy_employees(spark, source_folder))


def approx_distinct_phones(spark: SparkSession, source_folder: str) -> DataFrame:
    """Estimate distinct phone counts per site and in total, from stored sketches."""
    sketches = phones.build_site_phone_sketches(
        read_legacy_employees(spark, source_folder)
    )
    stored = Database.temporary(spark).replace(phones.PHONE_SKETCHES, sketches)
    return phones.estimate_distinct_phones(stored)


def approx_frequent_lookups(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the most searched phone numbers, with estimated counts."""
    return phones.find_frequent_lookups(
        ExtractStore(spark, source_folder).read(LOOKUP_REQUESTS)
    )


def question_enrolment(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count the employees in each department who have set up recovery answers."""
    tables = read_extracts(
        spark, source_folder, LEGACY_EMPLOYEE, ANSWER_LONG, ANSWER_WIDE
    )
    return answers.question_enrolment(*tables)


def most_common_answers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the ten most common answers to each recovery question."""
    tables = read_extracts(spark, source_folder, ANSWER_LONG, ANSWER_WIDE, QUESTIONS)
    return answers.most_common_answers(*tables)
