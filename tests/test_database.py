from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, isnull, raise_error

from staffloom import scratch
from staffloom.operators import pruning
from staffloom.operators.constraints import ConstraintViolation, require_unique_key
from staffloom.operators.mutations import merge_update, next_key
from staffloom.operators.pruning import key_range_predicate
from staffloom.plans.migration.loads import load_table
from staffloom.schemas.staff import TITLE
from staffloom.sources.database import TableNotFoundError
from tests.builders import to_multiset, get_file_mtimes, create_df


@pytest.fixture
def titles(spark):
    return lambda *rows: create_df(spark, TITLE, list(rows))


def test_failed_write_leaves_table_unchanged(database, titles):
    database.replace(TITLE, titles((1, "a")))
    failing_df = database.read(TITLE).withColumn("title", raise_error("disk on fire"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        database.replace(TITLE, failing_df)
    assert to_multiset(database.read(TITLE)) == to_multiset([(1, "a")])
    assert to_multiset(database.replace(TITLE, titles((2, "b")))) == to_multiset(
        [(2, "b")]
    )


def test_read_ignores_uncommitted_files(database, titles):
    database.replace(TITLE, titles((1, "a")))
    uncommitted_dir = Path(database.root, "title", "000000002-snapshot")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut short")
    assert to_multiset(database.read(TITLE)) == to_multiset([(1, "a")])


def test_later_writes_override_earlier_ones(database, titles):
    database.compact_after = 4
    load_table(database, TITLE, titles((1, "a"), (2, "b"), (9, "x" * 51)))
    initial_df = database.read(TITLE)
    database.append(TITLE, titles((3, "c")))
    database.upsert(TITLE, titles((1, "A"), (2, "B"), (4, "d")), tag="first")
    changes_df = titles((1, None), (2, None), (3, None)).withColumn(
        "removed", expr("title_id > 1")
    )
    database.upsert(TITLE, changes_df)
    assert to_multiset(database.read(TITLE)) == to_multiset([(1, None), (4, "d")])

    database.append(TITLE, titles((3, "again")))
    compacted_df = database.read(TITLE)
    assert to_multiset(compacted_df) == to_multiset([(1, None), (3, "again"), (4, "d")])
    assert all("snapshot" in path for path in compacted_df.inputFiles())
    assert database.last_tag(TITLE) == "first"
    assert database.read_quarantine(TITLE).count() == 1
    assert to_multiset(initial_df) == to_multiset([(1, "a"), (2, "b")])
    superseded = [Path(folder).name for folder in database.superseded_folders(TITLE)]
    assert superseded == ["000000005-append", "000000004-upsert", "000000002-append"]


def test_compaction_preserves_columns_missing_from_writer_schema(database, titles):
    database.compact_after = 2
    extended_table = TITLE.plus(note="struct<by: string>")
    load_table(database, TITLE, titles((1, "a"), (9, "x" * 51)))
    database.upsert(
        extended_table, titles((1, "A")).withColumn("note", expr("struct('me' as by)"))
    )
    database.append(TITLE, titles((2, "b")))
    compacted_df = database.read(extended_table)
    assert all("snapshot" in path for path in compacted_df.inputFiles())
    assert to_multiset(compacted_df, "title", "note.by") == to_multiset(
        [("A", "me"), ("b", None)]
    )


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_large_snapshot(
    spark, database, titles, write
):
    database.compact_after = 4
    large_df = spark.range(50_000).selectExpr("id as title_id", "uuid() as title")
    snapshot_df = database.replace(TITLE, large_df)
    expected = dict(snapshot_df.filter("title_id < 20").collect())
    for n in range(1, 15):
        if write == "upsert" and n % 3 == 0:
            changes_df = titles((n, None), (1 - n, "again")).withColumn(
                "removed", isnull("title")
            )
            database.upsert(TITLE, changes_df)
            expected[1 - n] = "again"
            del expected[n]
        else:
            database.append(TITLE, titles((-n, "new")))
            expected[-n] = "new"

    stored_df = database.read(TITLE)
    assert to_multiset(stored_df.filter("title_id < 20")) == to_multiset(
        [*expected.items()]
    )
    assert set(snapshot_df.inputFiles()) < set(stored_df.inputFiles())
    assert len({Path(file).parent for file in stored_df.inputFiles()}) <= 4


def test_key_range_predicate_prunes_scan(spark, database, titles):
    df = spark.range(800_000, numPartitions=8).selectExpr(
        "id as title_id", "'a' as title"
    )
    database.replace(TITLE, df)
    database.upsert(TITLE, titles((5, "b")))
    predicate = key_range_predicate(
        titles((5, ""), (9, ""), (700_000, ""), (None, "")), "title_id"
    )
    filtered_df = database.read(TITLE).filter(predicate)
    assert sorted(row.title_id for row in filtered_df.collect()) == [
        5,
        6,
        7,
        8,
        9,
        700_000,
    ]

    snapshot_df = database.replace(TITLE, df).filter(predicate)
    snapshot_df.collect()
    scan = snapshot_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200_000


@pytest.mark.parametrize("limits", [(1, 100), (3, 100), (3, 2)])
def test_key_range_predicate_matches_all_batch_keys(titles, monkeypatch, limits):
    monkeypatch.setattr(pruning, "MAX_RANGES", limits[0])
    monkeypatch.setattr(pruning, "MAX_BLOCKS", limits[1])
    keys = [-(2**63), -1, 0, 5_000, 2**40, 2**63 - 1]
    batch_df = titles(*zip(keys, ["", "5125550100", "5125559", "é", "\uffff", "🌻"]))
    for column in TITLE.columns:
        assert batch_df.filter(key_range_predicate(batch_df, column)).count() == len(
            keys
        )
        assert batch_df.filter(key_range_predicate(titles(), column)).isEmpty()


def test_drop_hides_table_without_deleting_files(database, titles):
    database.drop(TITLE)
    load_table(database, TITLE, titles((1, "a"), (2, "x" * 51)))
    mtimes_before = get_file_mtimes(database.root)
    database.drop(TITLE)
    with pytest.raises(TableNotFoundError):
        database.read(TITLE)
    database.create(TITLE)
    assert database.read(TITLE).isEmpty() and database.read_quarantine(TITLE).isEmpty()
    assert mtimes_before.items() <= get_file_mtimes(database.root).items()


def test_load_quarantines_each_violation_type(database, titles):
    at_limit = "é" * 50 + "  "
    too_wide = " " + "é" * 50
    load_table(
        database,
        TITLE,
        titles((1, at_limit), (2, too_wide), (3, "a"), (3, "b"), (None, "c")),
    )
    assert to_multiset(database.read(TITLE)) == to_multiset([(1, at_limit)])
    assert to_multiset(
        database.read_quarantine(TITLE), "title_id", "reject_reason"
    ) == to_multiset(
        [
            (2, "too_wide"),
            (3, "repeated_key"),
            (3, "repeated_key"),
            (None, "null_value"),
        ]
    )


def test_require_unique_key_raises_on_duplicate_or_null_key(titles):
    unique_rows = [(key, "a") for key in (-(2**63), *range(-70, 70), 2**63 - 1)]
    require_unique_key(titles(*unique_rows), TITLE)
    for key in (-1, 63, None):
        with pytest.raises(ConstraintViolation):
            require_unique_key(titles(*unique_rows, (key, "b")), TITLE)


def test_next_key_starts_above_max_positive_key(titles):
    dfs = (titles(), titles((-4, "a")), titles((7, "a"), (2**40, "b")))
    assert [next_key(df, "title_id") for df in dfs] == [1, 1, 2**40 + 1]


def test_merge_updates_only_rows_matched_exactly_once(titles):
    target_df = titles((1, "a"), (2, "b"), (3, "c"), (4, "d"))
    source_df = titles(
        (1, "A"), (2, None), (3, "C"), (3, "C"), (9, "x"), (None, "y"), (None, "z")
    )
    assert to_multiset(
        merge_update(target_df, source_df, "title_id", ["title"])
    ) == to_multiset(
        [
            (1, "A", "updated"),
            (2, None, "updated"),
            (3, "c", "conflict"),
            (4, "d", "unmatched"),
        ]
    )


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    with scratch.materialized(spark, spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert path.is_relative_to(
            scratch.get_checkpoint_folder(spark).removeprefix("file:")
        )
        assert path.exists()
    assert not path.exists()


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
