"""Audit migration exclusions, referential integrity and consistency between the answer tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from staffloom.functions.text import fold
from staffloom.operators.joins import flag_matched
from staffloom.operators.mutations import last_per_key
from staffloom.operators.reshape import union_tagged
from staffloom.plans.edits.answers import ANSWER_SLOT_KEY, unpivot_latest_wide_answers
from staffloom.plans.migration.selection import (
    DEFAULT_RULES,
    MigrationRules,
    is_active,
    is_contractor,
)
from staffloom.schemas import staff
from staffloom.schemas.staging import STAGED_EMPLOYEE
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.sources.literals import create_literal_df

# Foreign keys that the database doesn't enforce, as (table, column, referenced table).
IMPLIED_FOREIGN_KEYS = (
    (staff.USER_ACCOUNT, "employee_id", staff.EMPLOYEE),
    (staff.ALIAS, "employee_id", staff.EMPLOYEE),
    (staff.ENTRY, "employee_id", staff.EMPLOYEE),
    (staff.CONTACT, "employee_id", staff.EMPLOYEE),
    (staff.ANSWER_LONG, "employee_id", staff.EMPLOYEE),
    (staff.ANSWER_WIDE, "employee_id", staff.EMPLOYEE),
    (staff.EMPLOYEE, "manager_id", staff.EMPLOYEE),
    (staff.EMPLOYEE, "title_id", staff.TITLE),
    (staff.EMPLOYEE, "department_id", staff.DEPARTMENT),
    (staff.EMPLOYEE, "location_id", staff.LOCATION),
    (staff.ANSWER_LONG, "question_id", staff.QUESTIONS),
)


def migration_exclusions(
    employees: DataFrame, database: Database, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Label each legacy employee as 'listed' in the directory or with the first exclusion reason.

    Reasons are derived from the rows staged and quarantined by a migration of ``employees``.
    """
    staged_df = database.read(STAGED_EMPLOYEE).selectExpr(
        "old_id as id",
        "employee_id",
        "account_matches",
        "object_guid",
        "department_number",
    )
    load_candidates = database.read_offered(staff.EMPLOYEE)
    load_candidates = flag_matched(
        load_candidates, database.read_quarantine(staff.TITLE), "title_id", "bad_title"
    )
    outcome = (
        when(~is_active(rules), "inactive")
        .when(isnull("payroll_id"), "no_payroll_id")
        .when(isnull("title"), "no_title")
        .when(is_contractor(rules), "contractor")
        .when(col("account_matches") == 0, "no_account")
        .when(col("account_matches") > 1, "several_accounts")
        .when(isnull("object_guid"), "bad_guid")
        .when(isnull("department_number"), "no_department")
        .when(isnotnull("reject_reason"), col("reject_reason"))
        .when(col("bad_title"), "title_rejected")
        .otherwise("listed")
    )
    load_results = staged_df.join(load_candidates, "employee_id", "left")
    return employees.join(load_results, "id", "left").select(
        "id", "employee_id", outcome.alias("outcome")
    )


def count_orphans(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count orphan rows and distinct missing keys for each implied foreign key."""
    fk_names = [f"{table.name}.{column}" for table, column, _ in IMPLIED_FOREIGN_KEYS]
    target_tables = list(
        {target.name: target for _, _, target in IMPLIED_FOREIGN_KEYS}.values()
    )
    fk_values = {
        index: read_table(table).selectExpr(
            f"{target_tables.index(target)} as target", f"{column} as value"
        )
        for index, (table, column, target) in enumerate(IMPLIED_FOREIGN_KEYS)
    }
    target_keys = {
        index: read_table(target)
        .select(*target.key)
        .toDF("value")
        .withColumn("found", lit(True))
        for index, target in enumerate(target_tables)
    }
    orphan_counts = (
        union_tagged(fk_values, "link")
        .filter("value is not null")
        .groupBy("link", "target", "value")
        .count()
        .join(union_tagged(target_keys, "target"), ["target", "value"], "left")
        .groupBy("link")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(when(isnull("found"), col("count"))).alias("orphan_rows"),
            count_if(isnull("found")).alias("missing_keys"),
        )
    )
    fk_names_df = create_literal_df(
        orphan_counts.sparkSession,
        {"link": "int", "referring_column": "string"},
        enumerate(fk_names),
    )
    return fk_names_df.join(orphan_counts, "link", "left").drop("link").fillna(0)


def answer_table_disagreements(long_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Find and classify mismatches between the tables' latest rows for answer slots 1 and 2."""

    def pack_answer(df: DataFrame, struct_name: str) -> DataFrame:
        answer = struct(
            "employee_answer_id", "question_id", fold("answer").alias("answer")
        )
        return df.select(*ANSWER_SLOT_KEY, answer.alias(struct_name))

    latest_long_df = last_per_key(
        long_df.filter("question_number in (1, 2)"),
        ANSWER_SLOT_KEY,
        "employee_answer_id",
    )
    difference = expr("""case when long is null then 'only_wide'
                when wide is null then 'only_long'
                when wide.question_id <> long.question_id then 'question'
                when wide.answer <> long.answer then 'answer' end""")
    return (
        pack_answer(unpivot_latest_wide_answers(wide_df), "wide")
        .join(pack_answer(latest_long_df, "long"), list(ANSWER_SLOT_KEY), "full")
        .withColumn("difference", difference)
        .filter("difference is not null")
        .selectExpr(
            *ANSWER_SLOT_KEY,
            "difference",
            "wide.employee_answer_id as wide_answer_id",
            "long.employee_answer_id as long_answer_id",
        )
    )
