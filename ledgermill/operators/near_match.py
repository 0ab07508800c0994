"""Find strings at edit distance 1 without comparing all pairs within a block.

Each string is expanded into the single-wildcard patterns it matches: ``ann`` matches ``?nn``, ``a?n``
and ``an?`` with the wildcard as one character, and ``?ann``, ``a?nn``, ``an?n`` and ``ann?`` with it
empty. Two distinct strings share a pattern if and only if they are one edit apart, so an equi-join
on hashed patterns pairs only matching strings, regardless of block size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, levenshtein, xxhash64

from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize

# Strings up to this length are hashed as a single chunk.
_MIN_CHUNK = 32


def find_one_edit_pairs(
    df: DataFrame, blocking_key: str, text_column: str
) -> DataFrame:
    """Return pairs of strings in the same block that differ by one inserted, deleted or substituted code point.

    Each pair appears once, with the ``blocking_key`` column, ``first_text`` and ``second_text``.
    """
    distinct_df = (
        df.select(blocking_key, text_column)
        .distinct()
        .withColumn("text_id", xxhash64(blocking_key, text_column))
    )
    # Strings matching a pattern differ only at the wildcard, so the alphabet size bounds each window partition.
    match_count = count("*").over(Window.partitionBy("pattern"))
    patterns_df = materialize(
        _hash_edit_patterns(distinct_df, blocking_key, text_column)
        .withColumn("fitting", match_count)
        .filter("fitting > 1")
    )
    candidates_df = (
        patterns_df.selectExpr("pattern", "text_id AS first_id")
        .join(patterns_df.selectExpr("pattern", "text_id AS second_id"), "pattern")
        .filter("first_id <= second_id")
        .select("first_id", "second_id")
        .distinct()
    )
    first_texts_df = distinct_df.selectExpr(
        "text_id AS first_id", blocking_key, f"{text_column} AS first_text"
    )
    second_texts_df = distinct_df.selectExpr(
        "text_id AS second_id", blocking_key, f"{text_column} AS second_text"
    )
    pairs_df = skew_join(candidates_df, first_texts_df, "first_id", hot_left=False)
    pairs_df = skew_join(
        pairs_df, second_texts_df, ["second_id", blocking_key], hot_left=False
    )
    # Hashes can collide, so verify each candidate pair against the actual strings.
    return (
        pairs_df.filter("first_id < second_id OR first_text < second_text")
        .filter(levenshtein("first_text", "second_text", threshold=1) == 1)
        .select(blocking_key, "first_text", "second_text")
    )


def _hash_edit_patterns(
    df: DataFrame, blocking_key: str, text_column: str
) -> DataFrame:
    """Return one row with ``text_id`` and the ``pattern`` hash for each pattern a string matches.

    Hashing every pattern in full would be quadratic in the string length. Instead, a pattern is split
    into chunks of about the square root of its length, and everything outside the wildcard's chunk is
    hashed once for that chunk.
    """
    variants_df = df.selectExpr(
        "text_id",
        f"{blocking_key} AS block",
        f"{text_column} AS text",
        "explode(array(0, 1)) AS filled",
    )
    sized_df = variants_df.withColumn("size", expr("length(text) + 1 - filled")).filter(
        "size > 0"
    )
    offsets_df = sized_df.withColumn(
        "step", expr(f"greatest({_MIN_CHUNK}, int(sqrt(size)))")
    ).withColumn("start", expr("explode(sequence(0, size - 1, step))"))
    chunks_df = offsets_df.selectExpr(
        "text_id",
        "filled",
        "least(step, size - start) AS gaps",
        "substring(text, start + 1, step - 1 + filled) AS chunk",
        "xxhash64(block, size, start, substring(text, 1, start), substring(text, start + step + filled)) AS outside",
    )
    return chunks_df.withColumn(
        "gap", expr("explode(sequence(0, gaps - 1))")
    ).selectExpr(
        "text_id",
        "xxhash64(outside, gap, substring(chunk, 1, gap), substring(chunk, gap + 1 + filled)) AS pattern",
    )
