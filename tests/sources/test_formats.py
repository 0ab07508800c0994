from datetime import datetime

import pytest

from ledgermill import schemas
from ledgermill.operators.frames import literal_table
from ledgermill.sources.formats import (
    FILE_FORMATS,
    publish,
    read_table,
    replace_partitions,
    write_table,
)
from ledgermill.sources.versioned import TableExists
from tests.odd_bank import NAMES
from tests.support import assert_rows


@pytest.mark.parametrize("table_format", [*FILE_FORMATS, "versioned"])
def test_edge_case_values_round_trip_in_every_format(spark, tmp_path, table_format):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [(name, 2**62, 0.1 + 0.2, timestamp) for name in [*NAMES, *NAMES[:2]]] + [
        (None,) * 4
    ]
    df = literal_table(
        spark, rows, "name string, id bigint, amount double, moment timestamp_ntz"
    )
    assert_rows(publish(df, str(tmp_path / "table"), table_format), rows)


@pytest.mark.parametrize("table_format", ["parquet", "versioned"])
def test_save_modes(spark, tmp_path, table_format):
    path = str(tmp_path / "table")
    schema = spark.range(0).schema
    writes = [
        (1, "error", [1]),
        (2, "append", [1, 2]),
        (3, "ignore", [1, 2]),
        (4, "overwrite", [4]),
    ]
    for row_id, mode, expected in writes:
        write_table(
            spark.range(row_id, row_id + 1, numPartitions=1), path, table_format, mode
        )
        assert_rows(read_table(spark, path, table_format, schema), zip(expected))
    with pytest.raises(TableExists):
        write_table(spark.range(1), path, table_format, "errorifexists")


def test_rejects_unknown_formats_and_save_modes(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format 'xlsx'"):
        write_table(spark.range(1), str(tmp_path), "xlsx")
    with pytest.raises(ValueError, match="unknown format 'xlsx'"):
        read_table(spark, str(tmp_path), "xlsx", schemas.ACCOUNTS)
    with pytest.raises(ValueError, match="unknown save mode 'merge'"):
        write_table(spark.range(1), str(tmp_path), mode="merge")


def test_rejects_delta_format_when_session_lacks_delta_support(spark, tmp_path):
    with pytest.raises(ValueError, match="'delta' needs"):
        write_table(spark.range(1), str(tmp_path / "table"), "delta")
    with pytest.raises(ValueError, match="'delta' needs"):
        read_table(spark, str(tmp_path), "delta", schemas.ACCOUNTS)
    assert not (tmp_path / "table").exists()


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_partitions(
        literal_table(spark, [("old", 1), ("old", 2)], "text string, day int"),
        path,
        "day",
    )
    replace_partitions(
        literal_table(spark, [("new", 2), ("new", 3)], "text string, day int"),
        path,
        "day",
    )
    assert_rows(spark.read.parquet(path), [("old", 1), ("new", 2), ("new", 3)])
