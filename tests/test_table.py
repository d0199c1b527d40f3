"""Tests for stored tables: atomic updates, idempotent steps and retention of old files."""

from pathlib import Path

import pytest

from gridframe.schemas import BIGINT, STRING, SchemaError, struct
from gridframe.sources.files import Folder
from gridframe.sources.table import Step, Table
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, tmp_path / "my table", struct(value=BIGINT, part=STRING), "part"
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "value long, part string", values)


def test_missing_table_reads_as_empty_but_cannot_be_opened(spark, table):
    assert not table.exists()
    assert table.read().columns == ["value", "part"] and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table.open(spark, table.path)


def test_replace_affects_only_written_and_specified_partitions(spark, table, rows):
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    table.append(rows((4, "a")))
    table.replace(rows((5, "b")), ["c"])
    assert collect_sorted_rows(Table.open(spark, table.path).read()) == [
        (1, "a"),
        (4, "a"),
        (5, "b"),
    ]
    assert all("part=b" in path for path in table.read(["b", "c"]).inputFiles())


def test_self_overwrite_preserves_reader_snapshot(table, rows):
    table.append(rows((1, "a")))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("value + 1 AS value", "'b' AS part"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "a")],
        [(2, "b")],
    )
    (unused_folder,) = table.unused_folders()
    assert list(Path(unused_folder).glob("part=a/*.parquet"))


def test_unused_folders_lists_replaced_partitions_and_aborted_writes(table, rows):
    table.append(rows((1, "a"), (2, "b")))
    replaced_folder = table.data_folders()[0]
    table.replace(rows((3, "a")))
    aborted_folder = Path(table.path) / "_data" / "write=killed"
    (aborted_folder / "_temporary").mkdir(parents=True)
    assert set(table.unused_folders()) == {replaced_folder, str(aborted_folder)}


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, "a")))
    value_expr = "if(id < 7, id, raise_error('boom')) AS value"
    failing_df = spark.range(8).selectExpr(value_expr, "'a' AS part")
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df, ["a"])
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_append_skips_duplicate_and_stale_steps(table, rows):
    steps = [Step("x", 0), Step("x", 0), Step("x", 2), Step("x", 1), Step("y", 0)]
    for value, step in enumerate(steps):
        table.append(rows((value, "a")), step)
    assert collect_sorted_rows(table.read(), "value") == [(0,), (2,), (4,)]


def test_commit_rejects_existing_version(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        table.commit(table.version())


def test_changes_are_available_while_replaced_files_exist(table, rows, monkeypatch):
    for value in range(5):
        table.append(rows((value, "ab"[value % 2])))
        assert table.version().number == value + 1
    v3_stamp = table.version(3).stamp
    added_df, removed_df = table.changes_since(v3_stamp)
    assert collect_sorted_rows(added_df, "value") == [(3,), (4,)] and removed_df is None

    table.replace(rows((9, "a")))
    added_df, removed_df = table.changes_since(v3_stamp)
    assert (
        collect_sorted_rows(added_df, "value"),
        collect_sorted_rows(removed_df, "value"),
    ) == ([(3,), (9,)], [(0,), (2,)])

    original_has = Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: "part=" not in name and original_has(self, name),
    )
    assert table.changes_since(v3_stamp) is None


def test_changes_since_returns_none_for_version_of_another_table(
    spark, tmp_path, table, rows
):
    other_table = Table.like(rows(), tmp_path / "other")
    table.append(rows((1, "a")))
    for _ in range(2):
        other_table.append(rows((2, "a")))
        assert table.changes_since(other_table.version().stamp) is None
    assert table.changes_since(None) is None


def test_consolidate_compacts_to_one_folder_per_partition_and_preserves_rows(
    table, rows
):
    table.append(rows((1, "a"), (2, "b")))
    table.append(rows((3, "a")))
    table.consolidate()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "a")]
    assert len(table.data_folders()) == len(table.unused_folders()) == 2


def test_schema_is_validated_on_write_and_read(spark, table, rows):
    with pytest.raises(SchemaError, match="value is string, not bigint"):
        table.append(create_df(spark, "value string, part string", []))
    table.append(rows((1, "a")))
    with pytest.raises(SchemaError, match="other is missing"):
        Table(spark, table.path, struct(other=BIGINT)).read()
