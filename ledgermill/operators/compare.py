"""Compare DataFrames as multisets and validate their rows and columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StringType

from ledgermill.functions.columns import as_column, quoted
from ledgermill.operators.frames import stack
from ledgermill.operators.sizing import is_broadcastable, choose_partition_count
from ledgermill.operators.skew import find_hot_keys, key_hash


class CheckFailed(Exception):
    """Raised when a DataFrame fails a validation check."""


def multiset_difference(
    left: DataFrame,
    right: DataFrame,
    count_names: tuple[str, str] = ("left_count", "right_count"),
    *,
    mostly_distinct: bool = False,
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames, with both counts.

    Columns are matched by name, comparison is null-safe, and different types are compared by value: the
    string ``2024-07-05`` equals the timestamp at midnight on that date. A single shuffle covers both
    directions, with duplicates combined beforehand by partial aggregation.

    If rows are ``mostly_distinct``, partial aggregation saves nothing and makes each task hold its entire input.
    In that case the inputs are counted and repartitioned according to their size. This never changes the result.
    """
    if sorted(left.columns) != sorted(right.columns):
        raise CheckFailed(f"can't compare columns {left.columns} with {right.columns}")
    left_count, right_count = count_names
    left, right = _cast_string_columns(left, like=right), _cast_string_columns(
        right, like=left
    )
    union_df = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False)), allowMissingColumns=True
    )
    keys = [name for name in union_df.columns if name != "_is_left"]
    count_exprs = count_if("_is_left").alias(left_count), count_if(
        ~col("_is_left")
    ).alias(right_count)
    parts = (
        _split_by_cardinality(union_df, keys)
        if mostly_distinct and not is_broadcastable(union_df)
        else [union_df]
    )
    counts_df = stack(
        part.groupBy(*map(quoted, keys)).agg(*count_exprs) for part in parts
    )
    return counts_df.filter(col(left_count) != col(right_count))


def _split_by_cardinality(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Split ``df`` into DataFrames that are disjoint on ``keys``, limiting the distinct keys per task.

    Hot keys are not repartitioned, so they are partially aggregated before the shuffle.
    """
    num_partitions = choose_partition_count(df.sparkSession, df.count())
    hot_keys = find_hot_keys(df, keys)
    is_hot = key_hash(keys).isin(*hot_keys) if hot_keys else lit(False)
    repartitioned_df = df.filter(~is_hot).repartition(
        num_partitions, *map(quoted, keys)
    )
    return [repartitioned_df, df.filter(is_hot)] if hot_keys else [repartitioned_df]


def _cast_string_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast string columns to their corresponding types in ``like``.

    Values that fail to cast are kept in a ``<name>_text`` column to distinguish them from actual nulls.
    """
    target_types = {
        field.name: field.dataType
        for field in like.schema
        if not isinstance(field.dataType, StringType)
    }
    column_exprs = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType) and field.name in target_types:
            raw_value = as_column(field.name)
            column_exprs[field.name] = raw_value.try_cast(target_types[field.name])
            column_exprs[f"{field.name}_text"] = when(
                column_exprs[field.name].isNull(), raw_value
            )
    return df.withColumns(column_exprs) if column_exprs else df


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames are equal as multisets, as defined by `multiset_difference`."""
    return multiset_difference(left, right, mostly_distinct=True).count() == 0


def require_same_rows(expected: DataFrame, actual: DataFrame, name: str) -> None:
    """Raise `CheckFailed` with a sample mismatch unless the DataFrames satisfy `has_same_rows`."""
    diff_df = multiset_difference(
        expected, actual, ("expected_count", "actual_count"), mostly_distinct=True
    )
    if mismatch_count := diff_df.count():
        raise CheckFailed(
            f"{name}: {mismatch_count} distinct rows differ, such as {diff_df.first()}"
        )


def require_rows(df: DataFrame, name: str) -> None:
    """Raise `CheckFailed` if the DataFrame is empty."""
    if df.isEmpty():
        raise CheckFailed(f"{name} is empty")


def require_columns(df: DataFrame, expected: Sequence[str], name: str) -> None:
    """Raise `CheckFailed` unless the DataFrame has exactly the ``expected`` columns, in order."""
    if df.columns != list(expected):
        raise CheckFailed(
            f"{name} has columns {df.columns} instead of {list(expected)}"
        )
