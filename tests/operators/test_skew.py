import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from ledgermill.operators.frames import literal_table
from ledgermill.operators.joins import join_tables
from ledgermill.operators.pruning import (
    filter_candidate_groups,
    prefilter_by_keys,
    semi_join_by_key,
)
from ledgermill.operators.skew import find_hot_keys, skew_join
from tests.support import assert_rows, get_query_plan, rows_of, settings


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, where a third have the key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 997 END AS key"
    return spark.range(30_000).selectExpr(key_expr, "id")


@pytest.fixture
def partners(spark):
    return literal_table(
        spark,
        [(key, f"k{key}") for key in [None, 0, *range(900), 5000]],
        "key bigint, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_results_with_skew_on_either_side(
    as_if_large, lopsided, partners, how
):
    for left_df, right_df in [(lopsided, partners), (partners, lopsided)]:
        assert_rows(
            skew_join(left_df, right_df, "key", how, hot_right=True),
            rows_of(left_df.join(right_df, "key", how)),
        )


def test_null_safe_join_matches_null_keys(as_if_large, lopsided, partners):
    expected_df = lopsided.join(
        partners, lopsided.key.eqNullSafe(partners.key), "left_semi"
    )
    assert_rows(
        skew_join(lopsided, partners, "key", "left_semi", null_safe=True),
        rows_of(expected_df),
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, lookup_df: skew_join(skewed_df, lookup_df, "key", "left"),
        lambda skewed_df, lookup_df: skew_join(
            lookup_df, skewed_df, "key", "left", hot_right=True
        ),
        lambda skewed_df, lookup_df: join_tables(
            lookup_df, skewed_df, [("key", "==", "key")], "full"
        ),
    ],
)
def test_hot_key_is_spread_across_partitions(
    spark, as_if_large, lopsided, partners, join
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join(lopsided, partners.distinct())
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count_if(col("label") == "k0")
        )
        _, row_counts, hot_key_counts = zip(*rows_of(partition_counts_df))
    assert sum(hot_key_counts) == lopsided.filter("key = 0").count()
    assert max(row_counts) < 3_000


def test_detects_only_hot_keys(spark, as_if_large, lopsided):
    assert len(find_hot_keys(lopsided, ["key"])) == 1
    assert find_hot_keys(lopsided, ["id"]) == {}


def test_broadcasts_only_within_threshold(spark, lopsided, partners):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in get_query_plan(
            skew_join(lopsided, partners, "key")
        )
        assert "Broadcast" not in get_query_plan(
            skew_join(lopsided, lopsided.toDF("other", "id"), "id")
        )


@pytest.mark.parametrize(
    ("threshold", "strategy"), [("100k", "ShuffledHashJoin"), ("1k", "SortMergeJoin")]
)
def test_uses_shuffled_hash_join_only_for_small_build_partitions(
    spark, lopsided, threshold, strategy
):
    lookup_df = spark.range(30_000).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = skew_join(lopsided, lookup_df, "key")
        assert strategy in get_query_plan(joined_df)
        assert_rows(joined_df, rows_of(lopsided.dropna()))


def test_prefilter_keeps_all_matching_rows(spark, as_if_large):
    df = spark.range(100)
    lookup_df = literal_table(spark, [(10,), (14,), (None,)], "id bigint")
    assert_rows(prefilter_by_keys(df, lookup_df, "id"), [(10,), (14,)])
    assert_rows(semi_join_by_key(df, lookup_df, "id"), [(10,), (14,)])
    assert_rows(semi_join_by_key(df, lookup_df.limit(0), "id"), [])


def test_candidate_groups_keep_all_rows_including_null_keys(spark, as_if_large):
    duplicate_rows = [("a", 0.0), ("a", -0.0), (None, 1.0), (None, 1.0)]
    df = literal_table(
        spark, [*duplicate_rows, ("a", 1.0), ("b", 0.0)], "name string, amount double"
    )
    assert_rows(
        filter_candidate_groups(df, ["name", "amount"], count("*") > 1), duplicate_rows
    )
