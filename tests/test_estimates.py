"""Compare sketches and samples with exact results on inputs large enough to force approximation."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from staffloom.plans.audits import accounts, readiness
from staffloom.plans.catalog import get_all_queries
from staffloom.plans.migration.selection import select_staff_accounts
from staffloom.plans.reports import phones, staffing
from staffloom.schemas.feeds import LOOKUP_REQUESTS
from staffloom.schemas.legacy import DIRECTORY_EXPORT, LEGACY_EMPLOYEE
from tests.builders import account, to_multiset, employee, get_file_mtimes, create_df


def test_distinct_phones_are_estimated_per_site_and_merged(spark, database):
    employees = [
        employee(
            n,
            loc_id=[None, 1, 2][n % 3],
            mobile=str(10**9 + n // 2),
            esc_alt1="8005550100",
        )
        for n in range(30_000)
    ]
    employees += [
        employee(-1, loc_id=3, mobile="555"),
        employee(-2, loc_id=4, mobile=" +8005550100"),
    ]
    sketches_df = phones.build_site_phone_sketches(
        create_df(spark, LEGACY_EMPLOYEE, employees)
    )
    estimates_df = phones.estimate_distinct_phones(
        database.replace(phones.PHONE_SKETCHES, sketches_df)
    )
    assert {row[:3]: row.approx_numbers for row in estimates_df.collect()} == {
        **{
            ("site", site, 20_000): pytest.approx(10_001, rel=0.03)
            for site in (None, 1, 2)
        },
        ("site", 4, 1): 1,
        ("total", None, 60_001): pytest.approx(15_001, rel=0.03),
    }


def test_tenure_quantiles_are_within_rank_error_tolerance(spark):
    cutover = datetime(2024, 1, 1)
    tenures = {
        None: sorted(n * n % 40_000 for n in range(20_000)),
        1: [0],
        2: [5, 5, 9],
    }
    employees = [
        employee(
            0, dept_id=department, anniversary=cutover - timedelta(days, hours=-23)
        )
        for department, tenure_days in tenures.items()
        for days in (*tenure_days, -1)
    ]
    employees_df = create_df(
        spark, LEGACY_EMPLOYEE, [*employees, employee(0, dept_id=3)]
    )
    estimates = staffing.estimate_tenure_quantiles(
        employees_df, date(2024, 1, 1)
    ).collect()
    assert {row.dept_id: row.employees for row in estimates} == {
        None: 20_000,
        1: 1,
        2: 3,
    }
    for row in estimates:
        tenure_days, tolerance = tenures[row.dept_id], 0.002 * row.employees + 1
        for name, quantile in staffing.TENURE_QUANTILES.items():
            min_rank = bisect_left(tenure_days, row[name]) + 1
            max_rank = bisect_right(tenure_days, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.employees
                <= max_rank + tolerance
            )


def test_frequent_lookups_are_detected_in_long_tailed_data(spark):
    counts = {"8005550100": 20_000, "": 300, " 1": 160, "rare": 70, None: 9_000}
    searches = [phone for phone, count in counts.items() for _ in range(count)]
    searches += ["8005550100  "] * 100 + [str(n) for n in range(59_000)]
    requests_df = create_df(
        spark, LOOKUP_REQUESTS, [{"phone": phone} for phone in searches]
    )
    estimated_counts = dict(
        phones.find_frequent_lookups(requests_df.repartition(4)).collect()
    )
    assert estimated_counts == pytest.approx(
        {"8005550100": 20_100, "": 300, " 1": 160}, abs=25
    )


@pytest.mark.parametrize("size", [0, 3, 20_000])
def test_payroll_filter_is_compact_and_has_no_false_negatives(spark, database, size):
    export_df = create_df(spark, DIRECTORY_EXPORT, [account(n) for n in range(size)])
    filter_df = accounts.build_payroll_filter(select_staff_accounts(export_df))
    stored_filter_df = database.replace(accounts.PAYROLL_FILTER, filter_df)
    assert (
        sum(path.stat().st_size for path in get_file_mtimes(database.root))
        <= 3 * size + 4096
    )

    employees = [employee(n, payroll_id=f"p{n} ") for n in range(size + 5000)]
    employees = create_df(
        spark, LEGACY_EMPLOYEE, [*employees, employee(-1, payroll_id=None)]
    )
    screened_rows = accounts.screen_payroll_ids(employees, stored_filter_df).collect()
    confusion_matrix = Counter(
        (row.id < size, row.maybe_has_account) for row in screened_rows
    )
    assert confusion_matrix[True, True] == size
    assert (
        confusion_matrix[False, False] >= 4975
        and confusion_matrix.total() == size + 5000
    )


def test_stratified_sample_is_exact_sized_uniform_and_deterministic(spark):
    stratum_sizes = {None: 10_000, 1: 1, 2: 50, 3: 51}
    strata = [
        department for department, size in stratum_sizes.items() for _ in range(size)
    ]
    employees = [
        employee(id, dept_id=department) for id, department in enumerate(strata)
    ]
    employees_df = create_df(
        spark, LEGACY_EMPLOYEE, [*employees, employee(-1, dept_id=4, status="T")]
    )

    sample = readiness.sample_for_review(employees_df).collect()
    assert to_multiset([row[1:] for row in sample]) == {
        (department, size, math.ceil(size / 50)): math.ceil(size / 50)
        for department, size in stratum_sizes.items()
    }
    assert all(strata[row.old_id] == row.dept_id for row in sample)
    assert sum(row.old_id < 5000 for row in sample) == pytest.approx(100, abs=25)
    assert to_multiset(
        readiness.sample_for_review(employees_df.repartition(3))
    ) == to_multiset(sample)
    assert to_multiset(
        readiness.sample_for_review(employees_df, seed=1)
    ) != to_multiset(sample)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("approx_distinct_phones", [("total", None, 0, 0)]),
        ("approx_tenure_quantiles", []),
        ("approx_frequent_lookups", []),
        ("approx_account_membership", []),
        ("sample_for_review", []),
    ],
)
def test_estimates_run_on_edge_case_and_empty_extracts(spark, folders, name, rows):
    assert get_all_queries()[name](spark, folders["awkward"]).collect()
    assert to_multiset(get_all_queries()[name](spark, folders["empty"])) == to_multiset(
        rows
    )
