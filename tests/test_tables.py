"""Tests for versioned Parquet tables."""

import logging
import random
import re
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.operators.dedup import DuplicateKeyError
from larder.operators.layout import Layout
from larder.sources.files import Location
from larder.sources.snapshots import TableNotFoundError, publish_snapshot
from larder.sources.tables import Table
from tests.helpers import (
    row_multiset,
    make_df,
    physical_plan,
    session_settings,
    stopped_before_publishing,
)

SCHEMA = "id int, day date, v string"
KEY = ["id", "day"]
JAN, FEB, MAR = (date(2025, month, 5) for month in (1, 2, 3))
ROWS = [(1, JAN, "a"), (2, FEB, "b"), (3, None, "c")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark, str(tmp_path / "odd [name], {x}"), layout=Layout("day", ("day",))
    )
    table.merge(make_df(SCHEMA, ROWS), KEY)
    return table


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout("day"), Layout("day", ("day",), files=4), Layout(None, ("id",))],
)
def test_random_writes_match_dict_reference_model(spark, tmp_path, layout):
    rng = random.Random(str(layout))
    keys = list(
        product([None, 1, 2], [None, JAN, FEB, date(2025, 2, 6), date(1, 1, 1)])
    )
    table, expected = Table(spark, str(tmp_path), layout=layout), {}
    table.create(SCHEMA)
    for operation in rng.sample(["merge", "latest", "missing", "delete"] * 2, k=8):
        batch = {key: rng.choice("abc") for key in rng.sample(keys, rng.randint(1, 9))}
        batch_df = make_df(SCHEMA, [(*key, value) for key, value in batch.items()])
        match operation:
            case "merge":
                table.merge(batch_df, KEY)
                expected |= batch
            case "latest":
                table.merge_latest(batch_df, KEY, ["v"])
                expected |= {
                    key: max(value, expected.get(key, ""))
                    for key, value in batch.items()
                }
            case "missing":
                table.append_missing(batch_df, KEY)
                expected = batch | expected
            case "delete":
                table.delete(batch_df, KEY)
                expected = {
                    key: value for key, value in expected.items() if key not in batch
                }
        assert row_multiset(table.read()) == row_multiset(
            (*key, value) for key, value in expected.items()
        )


def test_reading_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"))
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_changes_since_version_zero_are_inserts(table):
    assert row_multiset(table.changes(0, KEY)) == row_multiset(
        (*row, "insert") for row in ROWS
    )
    with pytest.raises(TableNotFoundError, match="no version 2"):
        table.changes(2, KEY)


def test_merge_rewrites_only_affected_partitions(table):
    unchanged_files = set(table.read(months=[202501, 0]).inputFiles())
    table.merge(make_df(SCHEMA, [(2, FEB, "new"), (4, MAR, "d")]), KEY)
    assert row_multiset(table.read()) == row_multiset(
        [ROWS[0], (2, FEB, "new"), ROWS[2], (4, MAR, "d")]
    )
    assert table.changed_months(since=1) == {202502, 202503}
    assert unchanged_files < set(table.read().inputFiles())
    assert row_multiset(table.read(version=1)) == row_multiset(ROWS)


def test_merge_rewrites_only_files_with_matching_keys(table):
    table.append(make_df(SCHEMA, [(row_id, FEB, "x") for row_id in range(10, 20)]))
    with session_settings({"spark.sql.files.maxRecordsPerFile": 2}):
        table.compact()
    for version, (row, max_rows_written) in enumerate(
        [((4, FEB, "new"), 1), ((15, FEB, "fixed"), 2)], 3
    ):
        table.merge(make_df(SCHEMA, [row]), KEY)
        assert 1 <= table.read_added(version).count() <= max_rows_written
    assert table.read().count() == 14 and table.snapshot().superseded
    assert row_multiset(table.changes(4, KEY).select("v")) == row_multiset(
        zip(["x", "fixed"])
    )
    table.compact()
    assert table.changes(5).isEmpty() and not table.snapshot().superseded


def test_date_and_month_filters_prune_partitions(table):
    table.append(make_df(SCHEMA, [(4, MAR, "d")]))
    month_filtered_df = (
        table.read_by_month().filter("_month BETWEEN 202412 AND 202501").drop("_month")
    )
    for df in (table.read().filter(F.col("day") == JAN), month_filtered_df):
        assert re.search(r"PartitionFilters: \[[^]]*202501", physical_plan(df))
        assert row_multiset(df) == row_multiset(ROWS[:1])


def test_read_between_scans_only_partitions_in_range(table):
    table.append(make_df(SCHEMA, [(4, date(2025, 2, 6), "d"), (5, MAR, "e")]))
    df = table.read_between(date(2024, 12, 31), FEB)
    assert row_multiset(df) == row_multiset(ROWS[:2])
    assert set(df.inputFiles()) == set(table.read(months=[202501, 202502]).inputFiles())


def test_merge_overwrites_target_with_null_or_smaller_source_value(table):
    table.merge(
        make_df(f"{SCHEMA}, extra int", [(1, JAN, None, None), (3, None, "a", 7)]), KEY
    )
    assert row_multiset(table.read()) == row_multiset(
        [(1, JAN, None, None), (2, FEB, "b", None), (3, None, "a", 7)]
    )


def test_merge_moves_updated_row_across_partitions(table):
    table.merge(make_df(SCHEMA, [(1, MAR, "moved")]), ["id"])
    assert row_multiset(table.read()) == row_multiset([(1, MAR, "moved"), *ROWS[1:]])


def test_merge_is_idempotent_with_null_keys(table):
    table.merge(make_df(SCHEMA, ROWS), KEY)
    assert row_multiset(table.read()) == row_multiset(ROWS)
    assert table.changes(1, KEY).isEmpty()


def test_merge_rejects_duplicate_source_keys(table):
    with pytest.raises(DuplicateKeyError):
        table.merge(make_df(SCHEMA, [(1, JAN, "x"), (1, JAN, "x")]), KEY)
    assert (table.version, row_multiset(table.read())) == (1, row_multiset(ROWS))


def test_new_columns_read_as_null_in_unchanged_partitions(table):
    table.merge(make_df("id int, day date, extra int", [(1, JAN, 9)]), KEY)
    table.append(make_df("EXTRA int, id int", [(8, 5)]))
    assert row_multiset(table.read()) == row_multiset(
        [
            (1, JAN, "a", 9),
            (2, FEB, "b", None),
            (3, None, "c", None),
            (5, None, None, 8),
        ]
    )


def test_merge_latest_keeps_highest_version(table):
    table.merge_latest(make_df(SCHEMA, [(1, JAN, "z"), (2, FEB, "a")]), KEY, ["v"])
    assert row_multiset(table.read()) == row_multiset([(1, JAN, "z"), *ROWS[1:]])


def test_delete_can_empty_a_partition(table):
    table.delete(make_df(SCHEMA, ROWS[1:]), KEY)
    assert row_multiset(table.read()) == row_multiset(ROWS[:1])
    assert row_multiset(table.changes(1, KEY)) == row_multiset(
        (*row, "delete") for row in ROWS[1:]
    )


def test_overwrite_replaces_schema_and_can_read_from_target(table):
    table.overwrite(table.read().select(F.col("id").cast("string"), "day"))
    assert row_multiset(table.read()) == row_multiset(
        [("1", JAN), ("2", FEB), ("3", None)]
    )


def test_interrupted_write_leaves_table_unchanged(table):
    with stopped_before_publishing(table):
        table.merge(make_df(SCHEMA, [(1, JAN, "lost")]), KEY)
    with stopped_before_publishing(table):
        table.optimize(["day", "v"])
    assert row_multiset(table.read()) == row_multiset(ROWS)
    assert table.unused_paths(keep_versions=2) == []
    table.merge(make_df(SCHEMA, [(1, JAN, "kept")]), KEY)
    assert row_multiset(table.read()) == row_multiset([(1, JAN, "kept"), *ROWS[1:]])
    orphaned_paths = table.unused_paths(keep_versions=2)
    assert len(orphaned_paths) == 2
    assert not any(
        path.startswith(tuple(orphaned_paths)) for path in table.data_paths()
    )


def test_failing_merge_is_logged_and_raised(table, caplog):
    with caplog.at_level(logging.ERROR), pytest.raises(Exception, match="broken value"):
        table.merge(table.read().withColumn("v", F.raise_error("broken value")), KEY)
    assert "merge failed" in caplog.text
    assert row_multiset(table.read()) == row_multiset(ROWS)


def test_conflicting_commit_is_rejected(spark, table):
    with pytest.raises(FileExistsError):
        publish_snapshot(Location(spark, table.path), table.snapshot())


def test_truncate_drop_and_restore_preserve_data_files(table, tmp_path):
    files = set(Path(tmp_path).rglob("*.parquet"))
    table.truncate()
    assert (table.read().columns, table.read().count()) == (["id", "day", "v"], 0)
    table.drop()
    assert not table.exists()
    table.restore(1)
    assert row_multiset(table.read()) == row_multiset(ROWS)
    assert set(Path(tmp_path).rglob("*.parquet")) == files


def test_unused_paths_lists_paths_unreferenced_by_retained_versions(table):
    february_paths = []
    for value in ("second", "third"):
        february_paths += [
            path for path in table.data_paths() if path.endswith("202502")
        ]
        table.merge(make_df(SCHEMA, [(2, FEB, value)]), KEY)
    expected_unused = [
        february_paths[0],
        february_paths[1].removesuffix("/_month=202502"),
    ]
    assert [table.unused_paths(keep_versions) for keep_versions in (1, 2, 3)] == [
        expected_unused,
        expected_unused[:1],
        [],
    ]
    assert [snapshot.version for snapshot in table.history(2)] == [3, 2]
    with pytest.raises(ValueError, match="current version"):
        table.unused_paths(0)


def test_adopted_external_data_is_read_in_place_and_never_modified(spark, tmp_path):
    make_df(SCHEMA, ROWS).write.parquet(str(tmp_path / "theirs"))
    table = Table(spark, str(tmp_path / "ours"))
    table.adopt(str(tmp_path / "theirs"), SCHEMA)
    table.append(make_df(SCHEMA, [(4, MAR, "d")]))
    table.adopt(str(tmp_path / "theirs"), SCHEMA)
    with pytest.raises(FileExistsError):
        table.adopt(str(tmp_path), SCHEMA)
    assert row_multiset(table.read_added(since=1)) == row_multiset([(4, MAR, "d")])
    _, appended_path = table.data_paths()
    table.delete(make_df(SCHEMA, ROWS), KEY)
    assert table.read().count() == 1
    assert (table.data_paths()[0], table.unused_paths(keep_versions=1)) == (
        appended_path,
        [],
    )
    assert row_multiset(spark.read.parquet(str(tmp_path / "theirs"))) == row_multiset(
        ROWS
    )
