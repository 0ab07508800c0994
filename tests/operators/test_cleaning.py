import math
from datetime import date

from ledgermill.functions.missing import MISSING_MARKERS
from ledgermill.operators.cleaning import (
    ObservedCleaning,
    cleaning_counts,
    drop_incomplete,
    incomplete_rows,
    missing_to_null,
)
from ledgermill.operators.frames import literal_table
from tests.odd_bank import NULL_LIKE_STRINGS
from tests.support import assert_rows

SCHEMA = "id bigint, `the.name` string, amount float, day date"
DAY = date(2024, 1, 5)
ROWS = [
    (1, "a", 1.0, DAY),
    (1, "a", 1.0, DAY),
    (2, "NA", math.nan, DAY),
    (None, "b", 0.0, None),
]


def test_markers_match_exactly(spark):
    strings_df = literal_table(
        spark, zip([*MISSING_MARKERS, *NULL_LIKE_STRINGS]), "text string"
    )
    assert_rows(
        missing_to_null(strings_df),
        zip([None] * len(MISSING_MARKERS) + NULL_LIKE_STRINGS),
    )


def test_missing_to_null_handles_every_type_and_is_idempotent(spark):
    normalized_df = missing_to_null(literal_table(spark, ROWS, SCHEMA))
    expected = [*ROWS[:2], (2, None, None, DAY), ROWS[3]]
    assert_rows(normalized_df, expected)
    assert_rows(missing_to_null(normalized_df), expected)


def test_every_row_is_kept_or_rejected_with_missing_columns_listed(spark):
    df = literal_table(spark, ROWS, SCHEMA)
    assert_rows(drop_incomplete(df), ROWS[:2])
    assert_rows(
        incomplete_rows(df),
        [(2, None, None, DAY, "the.name,amount"), (*ROWS[3], "id,day")],
    )
    assert_rows(cleaning_counts(df), [(4, 2, 2)])


def test_columns_and_markers_are_configurable(spark):
    assert_rows(drop_incomplete(literal_table(spark, ROWS, SCHEMA), ["id"]), ROWS[:3])
    strings_df = literal_table(
        spark, zip(["NA", "it's", "\\N", "unbekannt ä"]), "text string"
    )
    assert_rows(
        drop_incomplete(strings_df, markers=["it's", "\\N", "unbekannt ä"]), [("NA",)]
    )
    assert drop_incomplete(strings_df, markers=[]).count() == 4


def test_observed_counts_are_unaffected_by_downstream_filters(spark):
    cleaning = ObservedCleaning(literal_table(spark, ROWS, SCHEMA))
    assert cleaning.kept.filter("id > 1").count() == 0
    assert cleaning.counts() == {"input_rows": 4, "dropped_rows": 2, "kept_rows": 2}


def test_observed_counts_stay_exact_when_tasks_run_twice(spark, tmp_path):
    literal_table(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "rows"))
    cleaning = ObservedCleaning(spark.read.parquet(str(tmp_path / "rows")))
    # A sort reads its input twice, as does a stage that is recomputed after executor loss.
    assert_rows(cleaning.kept.orderBy("id"), ROWS[:2])
    assert cleaning.counts() == {"input_rows": 4, "dropped_rows": 2, "kept_rows": 2}
