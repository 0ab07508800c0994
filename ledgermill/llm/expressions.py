"""Shared column expressions for text and arrays. None of them uses a Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split ``text`` into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(pattern), 0)


def content_digest(content: Column) -> Column:
    """Return a 16-byte truncated SHA-256 digest, for use as a fixed-size join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes. ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, idx: when(
                idx >= stride, combine(acc[idx - stride], value)
            ).otherwise(value),
        )

    strides = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return let(
        values,
        lambda bound: aggregate(
            F.filter(strides, lambda s: s < size(bound)), bound, scan_step
        ),
    )
