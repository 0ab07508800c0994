"""Test the CSV reader. All garbled strings and malformed files are synthetic test data."""

import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from ledgermill import schemas
from ledgermill.operators.cleaning import cleaning_counts, drop_incomplete
from ledgermill.operators.frames import literal_table
from ledgermill.sources.csv_files import read_csv
from ledgermill.sources.formats import write_table
from tests.support import LARGE_DATA_SETTINGS, assert_rows, settings

HEADER = ",".join(schemas.ACCOUNTS.names)
SMALL_SPLIT_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.files.maxPartitionBytes": "4k",
}


@pytest.mark.parametrize("max_record_lines", [1, 10])
def test_csv_round_trips_special_characters(spark, tmp_path, max_record_lines):
    alphabet = 'a ,"\\#\t\0\x1a\x85\u2028\ufeff𠮷' + (
        "\r\n" if max_record_lines > 1 else ""
    )
    rng = random.Random(1)
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(2))
        for _ in range(5000)
    ]
    df = literal_table(spark, rows, "first string, last string")
    write_table(df, str(tmp_path / "table"), "csv")
    assert_rows(
        read_csv(spark, str(tmp_path / "table"), df.schema, max_record_lines), rows
    )


@pytest.mark.parametrize("name", ['Lee, "Al"', "three\nlines,like,records\n"])
def test_one_large_csv_file_is_read_in_splits(spark, tmp_path, name):
    rows = [(f"cust_{i}", name, "2024-01-05") for i in range(1500)]
    write_table(
        literal_table(spark, rows, schemas.CUSTOMERS).coalesce(1),
        str(tmp_path / "table"),
        "csv",
    )
    with settings(spark, SMALL_SPLIT_SETTINGS):
        customers_df = read_csv(spark, str(tmp_path / "table"), schemas.CUSTOMERS)
        assert_rows(customers_df, rows)
        assert customers_df.select(spark_partition_id()).distinct().count() > 1


def test_malformed_records_yield_nulls_instead_of_wrong_values(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}" + HEADER,
        "a,c,savings,5",
        "",
        "b,c",
        "c,c,savings,$5",
        "d,c,savings,1,250",
    ]
    (tmp_path / "accounts.csv").write_bytes("\r\n".join(lines).encode())
    expected = [
        ("a", "c", "savings", 5.0),
        ("b", "c", None, None),
        ("c", "c", "savings", None),
        (None,) * 4,
    ]
    assert_rows(read_csv(spark, str(tmp_path), schemas.ACCOUNTS), expected)


def test_numeric_columns_accept_only_decimal_notation(spark, tmp_path):
    expected_by_text = {
        "140D": None,
        "12f": None,
        "0x1p3": None,
        "1.0E7": 1e7,
        "-.5": -0.5,
        '"3."': 3.0,
        "-Infinity": -math.inf,
    }
    (tmp_path / "numbers.csv").write_text(
        "\n".join(
            ["id,amount", *(f"{n},{text}" for n, text in enumerate(expected_by_text))]
        )
    )
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("id long, amount double"))
    assert_rows(df, enumerate(expected_by_text.values()))


@pytest.mark.parametrize("sizes", [{}, SMALL_SPLIT_SETTINGS])
def test_unbalanced_quote_counts_as_one_dropped_row_for_any_column_and_split_size(
    spark, tmp_path, sizes
):
    valid_rows = [
        (txn_id, "a", "2024-01-05", 5.0, "two\nlines" if txn_id % 9 == 0 else "fee")
        for txn_id in range(1000)
    ]
    records = [
        f"{txn_id},a,2024-01-05,5,"
        + (f'"{txn_type}"' if "\n" in txn_type else txn_type)
        for txn_id, *_, txn_type in valid_rows
    ]
    malformed_lines = {
        1: '1,a,2024-01-05,5,"deposit',
        3: '1,a,2024-01-05,5,deposit"',
        100: '"1,a,2024-01-05,5,deposit',
        200: '1,"a,2024-01-05,5,deposit',
        300: '1,a"x,2024-01-05,5,"deposit',
        400: '1,a,2024-01-05,"5,deposit',
        500: ",".join(schemas.TRANSACTIONS.names),
        2000: '1,a,2024-01-05,5,"deposit',
    }
    for index, line in malformed_lines.items():
        records.insert(index, line)
    (tmp_path / "damaged.csv").write_text(
        "\n".join([",".join(schemas.TRANSACTIONS.names), *records])
    )
    (tmp_path / "plain.csv").write_text(
        ",".join(schemas.TRANSACTIONS.names) + "\n7,b,2024-01-05,5,fee\n"
    )
    with settings(spark, sizes):
        df = read_csv(spark, str(tmp_path), schemas.TRANSACTIONS)
        assert_rows(
            drop_incomplete(df), [*valid_rows, (7, "b", "2024-01-05", 5.0, "fee")]
        )
        assert_rows(
            cleaning_counts(df),
            [(len(records) + 1, len(malformed_lines), len(valid_rows) + 1)],
        )


def test_ambiguous_boundary_line_closes_the_open_multiline_record(spark, tmp_path):
    rows = [("\n", "a,")] * 5 + [("a", "\n,\n")] * 4 + [("\n", "\n")] * 3
    df = literal_table(spark, rows, "first string, last string").coalesce(1)
    write_table(df, str(tmp_path / "two"), "csv")
    assert_rows(read_csv(spark, str(tmp_path / "two"), df.schema), rows)
    (tmp_path / "one.csv").write_text("first\n" + '"\n"\n' * 5)
    assert_rows(
        read_csv(spark, str(tmp_path / "one.csv"), df.select("first").schema),
        [("\n",)] * 5,
    )
