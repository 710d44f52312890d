"""Tests for fuzzy matching and the two models. Names, titles and typos are synthetic."""

import logging
import math
import random

import pytest
from pyspark.sql.functions import col, isnotnull, when
from staffloom.plans.audits.sql import JOIN_HR_TO_DIRECTORY
from staffloom.plans.matching import queries
from staffloom.plans.matching.titles import cluster_titles
from staffloom.schemas.legacy import (
    DIRECTORY_EXPORT,
    LEGACY_DEPARTMENT,
    LEGACY_EMPLOYEE,
)
from staffloom.schemas.table import Table
from staffloom.sources.extracts import ExtractStore
from tests.builders import employee, create_df

TEXTS = Table("texts", {"text": "string"})


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def with_held_out_column_changed(spark, source, target, column, value):
    """Write a repartitioned copy of the extracts with non-null holdout values of `column` replaced."""
    source_store = ExtractStore(spark, source)
    target_store = ExtractStore(spark, str(target))
    updated_col = when((col("id") % 5 == 0) & isnotnull(column), value).otherwise(
        col(column)
    )
    employees_df = source_store.read(LEGACY_EMPLOYEE).withColumn(column, updated_col)
    target_store.write(LEGACY_EMPLOYEE, employees_df.repartition(3))
    for table in (LEGACY_DEPARTMENT, DIRECTORY_EXPORT):
        target_store.write(table, source_store.read(table))
    return target_store.folder


def test_title_variants_share_a_cluster(spark):
    variants_by_job = {
        "Network Engineer": [
            *("NETWORK ENGINEER II", "Network Engr", "Netwrok Engineer - Northside"),
            *(
                "Contrator - Network Engineer",
                "NetworkEngineer",
                " Network  Engineer (Contractor)",
            ),
        ],
        "Senior Network Engineer": [
            "Sr. Network Engr III",
            'Senoir Network Engineer, "Special"',
        ],
        "Network Operator": [
            *("Network Operater", "Acting Network Operator"),
            "Network Operator (Northside), Special",
        ],
        "Contract Administrator": [
            "Contract Admin",
            "Contract Admin - Special - Northside",
        ],
        "Director Finance": ["Director, Finance"],
        "Director Legal": ["Dir., Légal"],
        "Trainer": [],
        "Trainee": [],
    }
    titles = [
        title
        for job, variants in variants_by_job.items()
        for title in [job] * 30 + variants
    ]
    employees = [
        employee(id, title=title) for id, title in enumerate([*titles, None, "", "(x)"])
    ]
    rows = cluster_titles(create_df(spark, LEGACY_EMPLOYEE, employees)).collect()

    expected = {
        title: job
        for job, variants in variants_by_job.items()
        for title in (job, *variants)
    }
    assert {row.title: row.job_title for row in rows} == {
        **expected,
        "": "",
        "(x)": "X",
    }
    assert sorted(id for id, _ in {(row.job_id, row.job_title) for row in rows}) == [
        *range(1, 11)
    ]
    senior = next(row for row in rows if row.title == "Sr. Network Engr III")
    assert senior.job_family == "Network Engineer"
    assert (senior.employees, senior.job_employees) == (1, 32)


def test_rare_job_is_not_clustered_with_similar_common_job(spark):
    common = ("Nurse", "Sales Manager", "Trainer", "Director", "Analyst")
    rare = (
        "Nurse Practitioner",
        "Assistant Sales Manager",
        "Trainee",
        "Director - Legal",
    )
    specialized = ("Director - Sales", "Trainer (Sales)", "Analyst, Sales")
    titles = [
        *common * 200,
        *(*rare, *specialized, "Director, Finance") * 9,
        "Director - Finance",
    ]
    employees_df = create_df(
        spark, LEGACY_EMPLOYEE, [employee(id, title=t) for id, t in enumerate(titles)]
    )
    job_ids = {row.title: row.job_id for row in cluster_titles(employees_df).collect()}
    assert job_ids.pop("Director - Finance") == job_ids["Director, Finance"]
    assert len(set(job_ids.values())) == len(job_ids)
