"""Reports on account recovery question enrolment and how easy the answers are to guess."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
)

from staffloom.functions.text import fold
from staffloom.plans.edits.answers import unpivot_wide_answers
from staffloom.plans.migration.selection import assign_employee_ids


def question_enrolment(
    employees: DataFrame, long_df: DataFrame, wide_df: DataFrame
) -> DataFrame:
    """Count the staged employees with answers in either table, by department."""
    enrolled = (
        long_df.selectExpr("employee_id", "true as in_long", "false as in_wide")
        .union(wide_df.selectExpr("employee_id", "false", "true"))
        .groupBy("employee_id")
        .agg(bool_or("in_long").alias("in_long"), bool_or("in_wide").alias("in_wide"))
    )
    return (
        assign_employee_ids(employees)
        .join(enrolled, "employee_id", "left")
        .groupBy("dept_id")
        .agg(
            count("*").alias("employees"),
            count_if("in_wide").alias("in_wide"),
            count_if("in_long").alias("in_long"),
            count_if(expr("in_long and not in_wide")).alias("long_only"),
            count_if(isnull("in_long")).alias("in_neither"),
            (count("in_long") / count("*")).alias("enrolled_share"),
        )
    )


def most_common_answers(
    long_df: DataFrame, wide_df: DataFrame, questions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` answers to each question, ranked by distinct employee count."""
    answers = long_df.unionByName(unpivot_wide_answers(wide_df)).withColumn(
        "answer", fold("answer")
    )
    employee_count = count_distinct("employee_id")
    respondents = answers.groupBy("question_id").agg(
        employee_count.alias("respondents")
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts a full window partition.
    rank_window = Window.partitionBy("question_id").orderBy(
        desc("employee_count"), "answer"
    )
    return (
        answers.groupBy("question_id", "answer")
        .agg(employee_count.alias("employee_count"))
        .withColumn("answer_rank", row_number().over(rank_window))
        .filter(col("answer_rank") <= top_n)
        .join(respondents, "question_id")
        .join(questions, "question_id", "left")
        .selectExpr(
            "question_id",
            "question_text as question",
            "answer_rank",
            "answer",
            "employee_count",
            "employee_count / respondents as share",
        )
    )
