"""Repair manager references for employees whose manager was not migrated."""

from pyspark.sql import DataFrame

from staffloom.operators.joins import anti_join
from staffloom.plans.edits.statements import update_by_key
from staffloom.plans.hierarchy.reporting import find_nearest_member_ancestor
from staffloom.schemas.staff import EMPLOYEE
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database


def relink_managers(
    database: Database, employees: DataFrame, staged: DataFrame
) -> DataFrame:
    """Reassign orphaned employees to their nearest stored ancestor in the legacy hierarchy.

    The manager is set to null if there is no such ancestor; valid references are unchanged. Returns
    the changes, with ``former_manager_id`` and the number of levels ``skipped``.
    """
    stored = database.read(EMPLOYEE).select("employee_id", "manager_id")
    key_mapping = staged.join(stored, "employee_id", "left_semi").selectExpr(
        "old_id as id", "employee_id"
    )
    hierarchy = checkpoint(
        employees.select("id", "manager_id").join(key_mapping, "id", "left")
    )
    nearest_ancestors = find_nearest_member_ancestor(
        hierarchy.filter("employee_id is not null"),
        hierarchy.filter("employee_id is null"),
    )

    orphans = anti_join(
        stored, stored.selectExpr("employee_id as manager_id"), "manager_id"
    )
    changes = checkpoint(
        orphans.withColumnRenamed("manager_id", "former_manager_id")
        .join(nearest_ancestors, "employee_id")
        .filter("not manager_id <=> former_manager_id")
        .select("employee_id", "former_manager_id", "manager_id", "skipped")
    )
    update_by_key(database, EMPLOYEE, changes.select("employee_id", "manager_id"))
    return changes
