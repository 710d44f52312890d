"""Export employee profiles as nested JSON documents, partitioned by department."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    sort_array,
    struct,
)

from staffloom.functions.text import display_name
from staffloom.operators.joins import join_skewed
from staffloom.schemas.staff import CONTACT, DEPARTMENT, EMPLOYEE
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.sources.versions import VersionedFolder

PROFILE_DOCUMENT = Table(
    "profile",
    {
        "employee_id": "bigint",
        "display_name": "string",
        "mail": "string",
        "department_id": "bigint",
        "department_name": "string",
        "contacts": "array<struct<contact_type_id: bigint, contact: string>>",
        "question_ids": "array<bigint>",
    },
    key=("employee_id",),
)


def build_profile_documents(database: Database, answers: DataFrame) -> DataFrame:
    """Build one document per employee, including recovery question IDs but never the answers."""
    employees = database.read(EMPLOYEE)

    def group_by_employee(df: DataFrame) -> GroupedData:
        matched = join_skewed(
            df, employees.select("employee_id"), "employee_id", "left_semi"
        )
        return matched.groupBy("employee_id")

    contacts = group_by_employee(database.read(CONTACT)).agg(
        sort_array(collect_list(struct("contact_type_id", "contact"))).alias("contacts")
    )
    questions = group_by_employee(answers).agg(
        sort_array(collect_set("question_id")).alias("question_ids")
    )
    joined = employees.join(contacts, "employee_id", "left").join(
        questions, "employee_id", "left"
    )
    return PROFILE_DOCUMENT.conform(
        join_skewed(joined, database.read(DEPARTMENT), "department_id").withColumns(
            {
                "display_name": display_name(),
                "contacts": coalesce("contacts", array()),
                "question_ids": coalesce("question_ids", array()),
            }
        )
    )


def export_profiles(documents: DataFrame, folder: str) -> None:
    """Write ``documents`` as JSON Lines, replacing the entire previous export once complete."""
    # Rebalancing gives a small department one file and spreads a large one over many tasks.
    writer = documents.hint("rebalance", "department_id").write.partitionBy(
        "department_id"
    )
    json_writer = writer.format("json").option("ignoreNullFields", "false")
    VersionedFolder(documents.sparkSession, folder).publish(json_writer, "export")


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the profile documents from the latest completed export in ``folder``."""
    latest_version = next(VersionedFolder(spark, folder).newest_first(), None)
    if latest_version is None:
        raise FileNotFoundError(f"no finished export in {folder}")
    reader = spark.read.schema(PROFILE_DOCUMENT.schema).option("mode", "FAILFAST")
    return reader.json(latest_version.path).select(*PROFILE_DOCUMENT.columns)
