import pytest

from ledgermill.operators.frames import literal_table
from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.versioned import VersionedTable
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    with_executor_failure,
    get_query_plan,
    settings,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), statistics=True)


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, "key string, amount double")


def test_overwrite_preserves_previous_versions_and_reader_snapshots(table, rows):
    table.write(rows(("a", 1.0)))
    snapshot_df = table.read()
    table.write(rows(("b", 2.0)))
    assert_rows(table.read(), [("b", 2.0)])
    assert_rows(table.read(0), [("a", 1.0)])
    assert_rows(snapshot_df, [("a", 1.0)])
    with pytest.raises(FileNotFoundError, match="version 2"):
        table.read(2)


def test_commit_records_mode_schema_and_statistics(table, rows):
    table.write(rows(("a", 1.5), ("c", None), (None, -2.0)))
    (commit,) = table.history()
    assert (commit.version, commit.mode, commit.row_count) == (0, "overwrite", 3)
    assert [field["name"] for field in commit.schema["fields"]] == ["key", "amount"]
    assert commit.columns == {
        "key": {"min": "a", "max": "c", "null_count": 1},
        "amount": {"min": -2.0, "max": 1.5, "null_count": 1},
    }


def test_failed_or_uncommitted_writes_are_not_visible(table, rows, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    table.write(rows(("a", 1.0)))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(with_executor_failure(rows(("b", 2.0)).repartition(2)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "publish_text", interrupt_commit)
        table.upsert(rows(("a", 9.0)), ["key"])
    assert_rows(table.read(), [("a", 1.0)])
    assert len(table.history()) == 1


@pytest.mark.parametrize(
    ("layout", "sizes"), [(None, {}), ("ascii(key)", LARGE_DATA_SETTINGS)]
)
def test_upsert_updates_inserts_and_deletes_rows(spark, tmp_path, rows, layout, sizes):
    table = VersionedTable(spark, str(tmp_path), layout=layout)
    with settings(spark, sizes):
        table.write(rows(("a", 1.0), ("a", 1.0), ("b", 2.0), (None, 3.0)))
        table.upsert(rows(("a", 10.0), (None, 30.0), ("c", 4.0)), ["key"])
        table.upsert(
            rows(("a", None), ("c", 5.0), ("c", 6.0)),
            ["key"],
            delete_where="amount IS NULL",
        )
        assert_rows(table.read(), [("b", 2.0), (None, 30.0), ("c", 5.0), ("c", 6.0)])
        table.upsert(rows(), ["key"])
        table.upsert(rows(("a", 7.0)), ["key"])
        table.write(rows(("a", 8.0)), "append")
    assert_rows(
        table.read(),
        [("a", 7.0), ("a", 8.0), ("b", 2.0), (None, 30.0), ("c", 5.0), ("c", 6.0)],
    )
    assert [commit.mode for commit in table.history()] == [
        "overwrite",
        "replace",
        "replace",
        "replace",
        "append",
    ]


def test_repeated_upserts_preserve_other_partitions_and_add_no_shuffle_on_read(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), layout="ascii(key)")
    table.write(rows(("a", 1.0), ("b", 2.0)))
    other_partition_files = set(table.read(partitions=["98"]).inputFiles())
    for i in range(20):
        VersionedTable(spark, str(tmp_path)).upsert(rows(("a", float(i))), ["key"])
    assert_rows(table.read(), [("a", 19.0), ("b", 2.0)])
    assert other_partition_files and other_partition_files < set(
        table.read().inputFiles()
    )
    assert "Exchange" not in get_query_plan(table.read())


def test_progress_persists_across_commits(table, rows):
    assert not table.has_reached(0)
    table.upsert(rows(("a", 1.0)), ["key"], progress=4)
    table.upsert(rows(("b", 1.0)), ["key"])
    assert table.has_reached(4)
    assert not table.has_reached(5)


def test_append_rejects_schema_mismatch(spark, table, rows):
    table.write(rows(("a", 1.0)))
    with pytest.raises(ValueError, match="has columns"):
        table.write(spark.range(1), "append")


def test_commit_record_cannot_be_overwritten(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    commit_path = str(tmp_path / "record")
    fs.publish_text(commit_path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(commit_path, "second")
    assert fs.read_text(commit_path) == "first"
