"""Reporting lines across employees of any status, allowing for dangling references and cycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from staffloom.functions.text import display_name
from staffloom.operators.forest import Forest
from staffloom.operators.joins import join_skewed, semi_join
from staffloom.operators.pointer_jumping import find_terminal_nodes
from staffloom.plans.migration.selection import is_active, is_staff, assign_employee_ids
from staffloom.scratch import checkpoint, materialize


def direct_report_counts(employees: DataFrame) -> DataFrame:
    """Return each employee's manager, if known, and their total and active direct report counts."""
    report_counts = employees.groupBy(col("manager_id").alias("id")).agg(
        count("*").alias("reports"), count_if(is_active()).alias("active_reports")
    )
    managers = employees.select(
        col("id").alias("manager_id"), display_name().alias("manager_name")
    )
    with_counts = employees.select("id", "manager_id").join(report_counts, "id", "left")
    return join_skewed(with_counts, managers, "manager_id").selectExpr(
        "id",
        "if(manager_name is null, null, manager_id) as manager_id",
        "manager_name",
        "coalesce(reports, 0) as direct_report_count",
        "coalesce(active_reports, 0) as active_report_count",
    )


def resolve_reporting_lines(employees: DataFrame) -> DataFrame:
    """Resolve where each reporting line ends: the 'top', a 'dangling' manager id or a 'loop'."""
    return (
        Forest(_nodes(employees))
        .lines()
        .selectExpr(
            "id",
            "root as top_id",
            "int(depth) as depth",
            "root_kind as end_kind",
            "below_root as below_top_id",
        )
    )


def reporting_closure(employees: DataFrame) -> DataFrame:
    """Return the transitive closure: each employee's managers at every level, with distances."""
    nodes = _nodes(employees, ancestor_active=is_active())
    return Forest(nodes).ancestors("ancestor_active")


def count_total_reports(employees: DataFrame) -> DataFrame:
    """Compute the total size and depth of each manager's organization."""
    forest = Forest(
        _nodes(employees, active=is_active().cast("int")), weights=["active"]
    )
    return forest.descendant_totals().selectExpr(
        "id",
        "children as direct_reports",
        "descendants as total_reports",
        "active as active_reports",
        "int(height) as levels_below",
    )


def find_manager_cycles(employees: DataFrame) -> DataFrame:
    """Return the employees in manager cycles and the number of other employees below each cycle."""
    cycles = Forest(_nodes(employees)).loops()
    return cycles.toDF("id", "manager_id", "cycle_id", "cycle_length", "rows_below")


def find_nearest_staged_manager(employees: DataFrame) -> DataFrame:
    """Find each staged employee's nearest staged manager, skipping former staff and contractors."""
    staff = checkpoint(
        assign_employee_ids(employees).select("id", "employee_id", "manager_id")
    )
    return find_nearest_member_ancestor(staff, employees.filter(~is_staff()))


def find_nearest_member_ancestor(
    members: DataFrame, non_members: DataFrame
) -> DataFrame:
    """Find each member's nearest ancestor in ``members`` and count the ``skipped`` non-members.

    Both inputs need the legacy ``id`` and ``manager_id``; ``members`` also needs ``employee_id``.
    """
    manager_ids = members.selectExpr("manager_id as id").union(
        non_members.select("manager_id")
    )
    non_member_managers = semi_join(_nodes(non_members).dropna(), manager_ids, "id")
    terminal_nodes = find_terminal_nodes(non_member_managers).selectExpr(
        "id as manager_id", "end", "distance"
    )

    resolved = join_skewed(members, terminal_nodes, "manager_id").selectExpr(
        "id",
        "employee_id",
        "nullif(coalesce(end, manager_id), id) as reached",
        "distance",
    )
    id_mapping = members.selectExpr("id as reached", "employee_id as manager_id")
    return join_skewed(resolved, id_mapping, "reached").selectExpr(
        "id as old_id",
        "employee_id",
        "if(manager_id is null, null, reached) as manager_old_id",
        "manager_id",
        "if(manager_id is null, null, int(coalesce(distance, 0))) as skipped",
    )


def find_lowest_common_managers(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the lowest common ancestor of each caller and lookup target, which may be either one."""
    id_mapping = checkpoint(assign_employee_ids(employees).select("employee_id", "id"))
    pairs = requests.select("caller_id", "employee_id").dropna().distinct()
    pairs = join_skewed(
        pairs, id_mapping.toDF("caller_id", "left"), "caller_id", "inner"
    )
    pairs = join_skewed(
        pairs, id_mapping.toDF("employee_id", "right"), "employee_id", "inner"
    )
    common_ancestors = Forest(_nodes(employees)).common_ancestors(materialize(pairs))
    return common_ancestors.selectExpr(
        "caller_id",
        "employee_id",
        "common as common_old_id",
        "int(left_steps) as caller_steps",
        "int(right_steps) as employee_steps",
    )


def _nodes(employees: DataFrame, **attributes: Column) -> DataFrame:
    columns = (column.alias(name) for name, column in attributes.items())
    return employees.select("id", col("manager_id").alias("parent"), *columns)
