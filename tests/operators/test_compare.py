from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgermill.operators import sizing
from ledgermill.operators.compare import (
    CheckFailed,
    multiset_difference,
    require_same_rows,
    has_same_rows,
)
from ledgermill.operators.frames import literal_table
from tests.support import assert_rows, rows_of


def test_difference_is_symmetric_null_safe_and_counts_duplicates(spark):
    left_df = literal_table(
        spark, [("a", 1), ("a", 1), (None, None), ("b", 2)], "name string, number int"
    )
    right_df = literal_table(
        spark, [(1, "a"), (None, None), (3, "c")], "number bigint, name string"
    )
    assert_rows(
        multiset_difference(left_df, right_df),
        [("a", 1, 2, 1), ("b", 2, 1, 0), ("c", 3, 0, 1)],
    )
    with pytest.raises(CheckFailed, match="export: 3 distinct rows differ"):
        require_same_rows(left_df, right_df, "export")


def test_date_strings_equal_matching_timestamps(spark):
    strings_df = literal_table(spark, [("2024-07-05",), (None,)], "day string")
    timestamps_df = literal_table(
        spark, [(datetime(2024, 7, 5),), (None,)], "day timestamp_ntz"
    )
    assert has_same_rows(strings_df, timestamps_df)
    assert has_same_rows(timestamps_df, strings_df)


def test_unparseable_date_string_does_not_equal_null(spark):
    strings_df = literal_table(spark, [("pending",)], "day string")
    assert not has_same_rows(
        strings_df, literal_table(spark, [(None,)], "day timestamp_ntz")
    )


def test_rejects_mismatched_columns(spark):
    with pytest.raises(CheckFailed, match="can't compare"):
        has_same_rows(spark.range(1), spark.range(1).toDF("other"))


@pytest.mark.parametrize("size", [5000, 20_000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, as_if_large, monkeypatch, size
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    df = spark.range(size).selectExpr("id", "id / 7 AS amount")
    diff_df = multiset_difference(df, df.filter("id < 10"), mostly_distinct=True)
    actual = rows_of(diff_df.withColumn("task", spark_partition_id()))
    assert sorted(row[:4] for row in actual) == [
        (i, i / 7, 1, 0) for i in range(10, size)
    ]
    assert max(Counter(row[-1] for row in actual).values()) <= 1200


def test_large_comparison_counts_heavily_duplicated_rows_exactly(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id < 2000, id, -1) AS id", "0d AS amount"
    )
    edge_cases = [(None, None), (-2, float("nan"))]
    left_df = skewed_df.union(
        literal_table(
            spark, [*edge_cases, (-3, 0.0), (-1, -0.0)], "id long, amount double"
        )
    )
    right_df = skewed_df.union(
        literal_table(
            spark, [*edge_cases, (-3, -0.0), (5, 0.0)], "id long, amount double"
        )
    )
    assert_rows(
        multiset_difference(left_df, right_df, mostly_distinct=True),
        [(-1, 0.0, 18_001, 18_000), (5, 0.0, 1, 2)],
    )
