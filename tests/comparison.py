"""Compare Spark query results with DuckDB results computed from the same extracts."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

# Physical operators that compare every pair of rows or evaluate Python UDFs.
_UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB with each extract in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def assert_matches_sql(actual, folder, sql):
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = run_sql(folder, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows = Counter(_to_hashable(row) for row in actual.collect())
    expected_rows = Counter(_to_hashable(row) for row in expected.to_pylist())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def check_query(spark, query, folder, sql):
    result = query(spark, folder)
    assert_matches_sql(result, folder, sql)
    assert_scalable(result)


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]


def install_plan_checks(monkeypatch, df_class):
    """Patch ``df_class`` to run ``assert_scalable`` before every write and checkpoint."""

    def with_plan_check(method):
        def wrapper(df):
            assert_scalable(df)
            return method(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "checkpoint", with_plan_check(df_class.checkpoint))


@contextmanager
def started_ahead(request, check):
    """Submit ``check(**params)`` for each selected test in a module and yield futures by test ID.

    Jobs on small tables spend most of their time waiting, so running them concurrently is faster.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value
