"""Prune a large table before an expensive step by dropping only rows that can't affect its result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from ledgermill.operators.sizing import is_broadcastable, materialize_for_sizing
from ledgermill.operators.skew import key_hash, skew_join

BITMAP_WORDS = 1 << 20


def filter_by_key_range(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key lies between the minimum and maximum key of ``keys_df``.

    The bounds are pushed down to the file scan. If keys increase in write order, as booking numbers do,
    older files are skipped entirely.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return rows.filter(col(key).between(min_key, max_key))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without shuffling them. False positives may remain."""
    return split_by_keys(filter_by_key_range(rows, keys_df, key), keys_df, [key])[0]


def semi_join_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose key is in ``keys_df``."""
    candidates = prefilter_by_keys(rows, keys_df, key)
    return (
        candidates
        if is_broadcastable(keys_df.select(key))
        else skew_join(candidates, keys_df, key, "left_semi")
    )


def anti_join_by_keys(
    rows: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose ``keys`` aren't in ``excluded_df``. The join is null-safe and shuffles few rows."""
    candidates, unmatched = split_by_keys(rows, excluded_df, keys)
    if is_broadcastable(excluded_df.select(*keys)):
        return unmatched
    return unmatched.unionByName(
        skew_join(candidates, excluded_df, keys, "left_anti", null_safe=True)
    )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys_df``, without shuffling them.

    Matching on ``keys`` is null-safe. A small key set is broadcast directly, which is exact. A larger one is encoded
    as a bitmap of at most `BITMAP_WORDS` words, whose false positive rate rises as it fills up.
    """
    keys_df = keys_df.select(*keys)
    if is_broadcastable(keys_df):
        return tuple(
            skew_join(rows, keys_df, keys, how, null_safe=True)
            for how in ("left_semi", "left_anti")
        )
    # Nearby integers share a word, so using them directly gives a smaller bitmap than hashing them.
    is_bigint_key = [dtype for _, dtype in keys_df.dtypes] == ["bigint"]
    bit = pmod(
        zeroifnull(keys[0]) if is_bigint_key else key_hash(keys), lit(64 * BITMAP_WORDS)
    )
    word = shiftright(bit, 6)
    mask = call_function("shiftleft", lit(1).cast("bigint"), (bit % 64).cast("int"))
    bitmap = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return tuple(
        rows.join(broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti")
    )


def filter_candidate_groups(
    rows: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of all groups that meet the aggregate ``condition``, with very rare false positives.

    Use this when few groups are expected to qualify. Groups are evaluated by a hash of their key,
    which is far cheaper to shuffle than whole rows. Groups whose hashes collide are aggregated
    together, so the condition must be monotonic: adding rows must never make it false.
    """
    hashed = rows.withColumn("_group", key_hash(keys))
    group_flags = hashed.groupBy("_group").agg(condition.alias("_promising"))
    candidate_groups = materialize_for_sizing(
        group_flags.filter("_promising").select("_group")
    )
    return skew_join(hashed, candidate_groups, "_group", "left_semi").drop("_group")
