"""Listing queries for the application's forms: lookup values and recovery answers."""

from pyspark.sql import DataFrame

from staffloom.operators.joins import join_skewed
from staffloom.operators.ordering import number_rows
from staffloom.operators.reshape import union_tagged


def lookup_catalog(
    contact_types: DataFrame, organizations: DataFrame, questions: DataFrame
) -> DataFrame:
    """Union contact types (1), organizations (2) and questions (3), numbered by type, then ID."""
    lookups_by_type = {
        1: contact_types.selectExpr(
            "contact_type_id as id", "contact_type as description"
        ),
        2: organizations.selectExpr(
            "organization_id as id", "organization as description"
        ),
        3: questions.selectExpr("question_id as id", "question_text as description"),
    }
    catalog = number_rows(
        union_tagged(lookups_by_type, "type"), "meta_id", ["type", "id"]
    )
    return catalog.select("meta_id", "id", "description", "type")


def employee_answers(
    employees: DataFrame, answers: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return existing employees' answers, with null text and ID for unknown questions."""
    matched = join_skewed(
        answers, employees.select("employee_id"), "employee_id", "left_semi"
    )
    lookup = questions.selectExpr(
        "question_id", "question_id as known_id", "question_text"
    )
    return join_skewed(matched, lookup, "question_id").selectExpr(
        "employee_answer_id",
        "question_number",
        "question_text as question",
        "known_id as question_id",
        "answer",
    )
