"""Predict an employee's department from the departments of their peers.

Each *peer group*, such as an employee's teammates or everyone with the same title, votes for its
most common department. A logistic regression learns a weight for each peer group at each vote
strength. The saved model consists of the regression and the per-group vote counts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from staffloom.functions.text import fold
from staffloom.operators.classifier import fit_classifier, saved_probability
from staffloom.operators.joins import join_skewed
from staffloom.operators.reshape import with_expressions
from staffloom.parallel import run_concurrently
from staffloom.plans.matching.evaluation import tally
from staffloom.schemas.table import Table
from staffloom.sources.extracts import ExtractStore

# Grouping columns used to count votes in the training data, mapped to their types.
_GROUP_COLUMN_TYPES = {
    "id": "bigint",
    "manager_id": "bigint",
    "title": "string",
    "loc_id": "bigint",
    "employer": "int",
}

# Peer group -> (grouping column, employee join column, membership predicate). A training row that
# belongs to the group must be excluded from its own vote to avoid target leakage.
_PEER_GROUPS = {
    "manager": ("id", "manager_id", "manager_id = id"),
    "teammates": ("manager_id", "manager_id", "true"),
    "reports": ("manager_id", "id", "manager_id <=> id"),
    "title": ("title", "title", "true"),
    "site": ("loc_id", "loc_id", "true"),
    "company": ("employer", "employer", "true"),
}

# Vote strength is the top department's share of the peer group, binned into this many buckets.
_VOTE_STRENGTH_BUCKETS = 10

FEATURES = [*_PEER_GROUPS, "overruled_manager"]


def train_department_model(training: DataFrame, model_folder: str) -> None:
    """Train on legacy rows with a known ``dept_id`` and save the model to a new folder."""
    model_store = ExtractStore(training.sparkSession, model_folder)
    labeled = _select_model_inputs(training.withColumnRenamed("dept_id", "own"))
    write_tasks = [
        partial(
            model_store.write,
            _vote_count_table(name),
            _count_group_votes(labeled, name),
        )
        for name in _GROUP_COLUMN_TYPES
    ]
    run_concurrently(model_store.spark, write_tasks)
    examples = _build_candidate_features(labeled, model_store)
    fit_classifier(
        examples, FEATURES, expr("dept_id = own"), f"{model_folder}/classifier"
    )


def predict_departments(employees: DataFrame, model_folder: str) -> DataFrame:
    """Return ``predicted_dept_id`` and ``confidence`` per employee, ignoring their ``dept_id``.

    A model trained on an empty dataset returns no predictions.
    """
    unlabeled = _select_model_inputs(
        employees.withColumn("own", lit(None).cast("bigint"))
    )
    confidence = saved_probability(
        employees.sparkSession, FEATURES, f"{model_folder}/classifier"
    )
    return (
        _build_candidate_features(
            unlabeled, ExtractStore(employees.sparkSession, model_folder)
        )
        .groupBy("id")
        .agg(F.max(struct(confidence.alias("confidence"), "dept_id")).alias("best"))
        .selectExpr("id", "best.dept_id as predicted_dept_id", "best.confidence")
    )


def score_predictions(
    predictions: DataFrame, held_out: DataFrame, training: DataFrame
) -> DataFrame:
    """Count correct predictions for the model and a baseline.

    The baseline predicts the manager's department, falling back to the largest department.
    """
    largest_dept = (
        training.groupBy("dept_id").count().orderBy(desc("count"), "dept_id").first()
    )
    managers = training.selectExpr("id as manager_id", "dept_id as managers_dept_id")
    baseline = coalesce(
        "managers_dept_id", lit(largest_dept.dept_id if largest_dept else None)
    )
    with_predictions = join_skewed(held_out, managers, "manager_id").join(
        predictions, "id", "left"
    )
    return tally(
        with_predictions.select(
            expr("predicted_dept_id = dept_id as model_right"),
            (baseline == col("dept_id")).alias("baseline_right"),
        )
    )


def _select_model_inputs(employees: DataFrame) -> DataFrame:
    """Select the model's input columns and the ``own`` label, which is set only for training."""
    normalized = employees.withColumns({"title": fold("title"), "employer": lit(0)})
    return normalized.select(*_GROUP_COLUMN_TYPES, "own")


def _vote_count_table(group_column: str) -> Table:
    leader_types = dict.fromkeys(
        ("leader", "next_leader"), "struct<votes: bigint, dept_id: bigint>"
    )
    return Table(
        f"tallies_by_{group_column}",
        {
            "group": _GROUP_COLUMN_TYPES[group_column],
            "members": "bigint",
            **leader_types,
        },
    )


def _count_group_votes(df: DataFrame, group_column: str) -> DataFrame:
    """Compute each group's size and most common department (``leader``).

    ``next_leader`` is the most common department after removing one vote from ``leader``.
    """
    members = df.selectExpr(f"{group_column} as group", "own as dept_id").filter(
        "group is not null"
    )
    if group_column == "id":
        groups = with_expressions(
            members, members="1L", top="array(struct(1L as votes, dept_id))"
        )
    else:
        # The collected list is bounded: each group has at most one row per department.
        ranked_votes = sort_array(collect_list(struct("votes", "dept_id")), asc=False)
        groups = (
            members.groupBy("group", "dept_id")
            .agg(count("*").alias("votes"))
            .groupBy("group")
            .agg(F.sum("votes").alias("members"), ranked_votes.alias("top"))
        )
    decremented_leader = "struct(top[0].votes - 1 as votes, top[0].dept_id as dept_id)"
    next_leader = f"greatest({decremented_leader}, get(top, 1))"
    return with_expressions(groups, leader="top[0]", next_leader=next_leader)


def _build_candidate_features(df: DataFrame, model_store: ExtractStore) -> DataFrame:
    """Build one row of ``FEATURES`` per employee and department that a peer group votes for."""
    for peer_group in _PEER_GROUPS:
        df = _with_peer_group_vote(df, peer_group, model_store)
    candidate_dept_ids = array_distinct(
        array(*(f"{name}_choice" for name in _PEER_GROUPS))
    )
    return (
        df.withColumn("dept_id", explode(candidate_dept_ids))
        .filter("dept_id is not null")
        .selectExpr(
            "id",
            "own",
            "dept_id",
            *(
                f"if({name}_choice = dept_id, {name}_strength, 0) as {name}"
                for name in _PEER_GROUPS
            ),
            "int((manager_choice = dept_id and teammates_choice <> dept_id) is true)"
            " as overruled_manager",
        )
    )


def _with_peer_group_vote(
    df: DataFrame, peer_group: str, model_store: ExtractStore
) -> DataFrame:
    """Add the peer group's top department and vote strength, excluding the employee's own vote."""
    group_column, join_column, is_member = _PEER_GROUPS[peer_group]
    own_vote = f"if({is_member}, own, null)"
    with_group_key = df.withColumn("group", col(join_column))
    vote_share = f"lead.votes / (members + int({own_vote} is null))"
    return (
        join_skewed(
            with_group_key, model_store.read(_vote_count_table(group_column)), "group"
        )
        .withColumn(
            "lead", expr(f"if(leader.dept_id = {own_vote}, next_leader, leader)")
        )
        .selectExpr(
            *df.columns,
            f"if(lead.votes > 0, lead.dept_id, null) as {peer_group}_choice",
            f"int(ceil({vote_share} * {_VOTE_STRENGTH_BUCKETS})) as {peer_group}_strength",
        )
    )
