"""Equi-joins that stay balanced when the join keys are skewed.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which
isn't the case when one side is an aggregate. These joins don't depend on it: they detect hot keys in a
sample, salt only those keys, and replicate the matching rows on the other side.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, FractionalType

from ledgermill.functions.columns import quoted
from ledgermill.operators.frames import stack
from ledgermill.operators.sampling import sample_rows
from ledgermill.operators.sizing import (
    is_broadcastable,
    fits_per_partition,
    shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too rare to cause a straggler task.
MIN_SAMPLED_ROWS = 10
# Sample enough files that a key right at the hot threshold accounts for this many files' worth of rows.
FILES_PER_HOT_KEY = 4

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class JoinSide:
    """One input of `salted_join`: its rows, join keys, `find_hot_keys` result, and a DataFrame bounding its size."""

    rows: DataFrame
    keys: Sequence[str]
    hot: dict[int, int]
    bound: DataFrame | None = None


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any number and type to one integer. Callers must tolerate hash collisions."""
    return xxhash64(*map(quoted, keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `key_hash` of each hot key, most frequent first, to its number of salt buckets.

    A key is hot if it would fill more than half a shuffle partition, so there are at most twice as
    many hot keys as partitions. A DataFrame that is small enough to broadcast has none. The sample only
    affects load balancing: an undetected hot key is slower to join, but loses no rows.
    """
    if is_broadcastable(df):
        return {}
    max_keys = 2 * shuffle_partitions(df.sparkSession)
    sample = sample_rows(
        df, SAMPLE_FRACTION, files=FILES_PER_HOT_KEY * max_keys
    ).select(key_hash(keys).alias("key"))
    top_keys = sample.rollup("key").count().orderBy(desc("count")).limit(max_keys + 1)
    counts = dict(top_keys.collect())
    total = counts.pop(None, 0)
    return {
        key: math.ceil(max_keys * row_count / total)
        for key, row_count in counts.items()
        if max_keys * row_count > total and row_count >= MIN_SAMPLED_ROWS
    }


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    hot_left: bool = True,
    hot_right: bool = False,
    right_bound: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on the shared columns ``keys``, using a broadcast join if ``right`` is small and `salted_join` otherwise.

    The result has the columns of ``left``, followed by the non-key columns of ``right``.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot_left: whether ``left`` may be skewed and should be sampled for hot keys.
        hot_right: whether ``right`` may be skewed and should be sampled for hot keys.
        right_bound: a DataFrame at least as large as ``right``, used in its place for size checks. Spark
            estimates a join's size as the product of its inputs, even when the key is unique.
        null_safe: whether null keys match each other.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"unknown join type {how!r}; choose from {', '.join(_JOIN_TYPES)}"
        )
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = [f"_right_{key}" for key in keys]
    right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"{quoted(a)} {equality_op} {quoted(b)}" for a, b in zip(keys, right_keys)
        )
    )
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        right = right.select(*map(quoted, right_keys))
    if is_broadcastable(right if right_bound is None else right_bound):
        return left.join(broadcast(right), condition, how).drop(*right_keys)

    left_side = JoinSide(left, keys, find_hot_keys(left, keys) if hot_left else {})
    if is_semi_or_anti:
        right_side = JoinSide(right.distinct(), right_keys, {}, right_bound)
    else:
        right_side = JoinSide(
            right,
            right_keys,
            find_hot_keys(right, right_keys) if hot_right else {},
            right_bound,
        )
    return salted_join(left_side, right_side, condition, how, compared=right_keys).drop(
        *right_keys
    )


def salted_join(
    left: JoinSide,
    right: JoinSide,
    condition: Column,
    how: str,
    compared: Sequence[str],
) -> DataFrame:
    """Perform a shuffle join, salting each hot key to spread it over several tasks.

    ``condition`` must imply that the join keys of the two sides are pairwise equal, and their types must match.
    ``compared`` lists the right-side columns that it references. If each partition of the right side fits
    in a task's memory, a shuffle hash join is used to avoid sorting.
    """
    if right.hot and how in ("left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join can't split the keys of its right side; pass its distinct rows instead"
        )
    if right.hot and how == "left":
        # Salting the right side replicates left rows, and only an inner join drops the unmatched replicas.
        right_distinct = JoinSide(
            right.rows.select(*map(quoted, compared)).distinct(),
            right.keys,
            {},
            right.bound,
        )
        matched = salted_join(left, right, condition, "inner", compared)
        return stack(
            [
                matched,
                salted_join(left, right_distinct, condition, "left_anti", compared),
            ]
        )

    left_df, right_df = left.rows, right.rows
    if left.hot:
        left_df = left_df.withColumn("_left_piece", _assign_salt(left))
        right_df = right_df.withColumn(
            "_for_left_piece", _explode_salts(right.keys, left.hot)
        )
        condition &= col("_left_piece") == col("_for_left_piece")
    if right.hot:
        right_df = right_df.withColumn("_right_piece", _assign_salt(right))
        left_df = left_df.withColumn(
            "_for_right_piece", _explode_salts(left.keys, right.hot)
        )
        condition &= col("_right_piece") == col("_for_right_piece")
    if not right.rows.isStreaming and fits_per_partition(
        right.rows if right.bound is None else right.bound
    ):
        right_df = right_df.hint("shuffle_hash")
    joined = left_df.join(right_df, condition, how)
    return joined.drop(
        "_left_piece", "_for_left_piece", "_right_piece", "_for_right_piece"
    )


def _salt_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Return the number of salt buckets for a row's key, or null if the key isn't hot."""
    lookup = create_map(*(lit(item) for entry in hot_keys.items() for item in entry))
    return when(key_hash(keys).isin(*hot_keys), lookup[key_hash(keys)])


def _assign_salt(side: JoinSide) -> Column:
    """Return the salt for a row with a hot key, or 0 for any other row.

    The salt is derived from the row's values and input partition, not from its position or a random number,
    so it is deterministic across task retries. Duplicate rows are still spread out,
    because they come from different partitions. Fractional columns are excluded, since the last digit of a
    recomputed sum can differ.
    """
    hash_columns = [
        quoted(field.name)
        for field in side.rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]
    return zeroifnull(
        pmod(
            F.hash(spark_partition_id(), *hash_columns),
            _salt_count(side.keys, side.hot),
        )
    )


def _explode_salts(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Explode a row that matches a hot key into one row per salt value. All other rows get salt 0."""
    return explode(sequence(lit(0), zeroifnull(_salt_count(keys, hot_keys) - 1)))
