"""Test medians, percentiles and distinct counts against naive sorting and counting."""

import bisect
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from ledgermill.operators.distinct_counts import rollup_with_members, value_counts
from ledgermill.operators.frames import literal_table
from ledgermill.operators.medians import with_lower_median
from ledgermill.operators.percentiles import weighted_percentiles
from ledgermill.operators.skew import find_hot_keys
from tests.support import assert_rows, rows_of


def test_lower_median_for_hot_and_regular_keys(spark, as_if_large):
    rng = random.Random(4)
    groups = {
        "hot": [rng.random() for _ in range(4000)],
        "hot with ties": [float(rng.randrange(3)) for _ in range(4001)],
        **{
            f"of {size}": [rng.random() - 0.5 for _ in range(size)]
            for size in range(1, 12)
        },
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = literal_table(spark, rows, "key string, value double")
    assert len(find_hot_keys(df, ["key"])) == 2
    expected_stats = {
        key: (statistics.median_low(values), len(values))
        for key, values in groups.items()
    }
    assert_rows(
        with_lower_median(df, ["key"], "value", "median"),
        [row + expected_stats[row[0]] for row in rows],
    )


def test_weighted_percentile_rank_error_is_within_tolerance(spark):
    rng = random.Random(6)
    rows = [
        ("large", rng.lognormvariate(weight, 1), weight)
        for weight in rng.choices([1, 2, 9], k=40_000)
    ]
    rows += [
        ("tiny", 1.0, 1),
        ("tiny", 2.0, 1000),
        ("tiny", 3.0, 20),
        ("single", 5.0, 1),
    ]
    df = literal_table(spark, rows, "key string, value double, weight bigint")
    estimates = rows_of(
        weighted_percentiles(df, ["key"], "value", "weight", [25, 50, 99])
    )
    assert len(estimates) == 9
    for key, percentile, estimate in estimates:
        sorted_values = sorted(
            value
            for group, value, weight in rows
            if group == key
            for _ in range(weight)
        )
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        tolerance = 0.001 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * percentile / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "bigint",
            [
                None,
                None,
                0,
                0,
                63,
                64,
                -1,
                -64,
                -65,
                2**63 - 1,
                -(2**63),
                *range(100, 300),
            ],
        ),
        ("double", [None, 0.0, -0.0, 1.5, 1.5]),
        ("string", [None, "a", "A", "a "]),
        ("bigint", [None]),
        ("string", []),
    ],
)
def test_value_counts(spark, kind, values):
    counts_df = value_counts(literal_table(spark, zip(values), f"cell {kind}"), "cell")
    assert_rows(
        counts_df, [(len(values), values.count(None), len(set(values) - {None}))]
    )


def test_rollup_with_members_matches_native_count_distinct(spark):
    rng = random.Random(8)
    rows = [
        (rng.choice("abc"), rng.choice(["x", "y", None]), rng.randrange(60), 1)
        for _ in range(200)
    ]
    df = literal_table(
        spark, rows, "month string, kind string, member int, number bigint"
    )
    expected_df = df.rollup("month", "kind").agg(
        count_distinct("member"), F.sum("number")
    )
    assert_rows(
        rollup_with_members(df, ["month", "kind"], "member", ["number"]),
        rows_of(expected_df),
    )
