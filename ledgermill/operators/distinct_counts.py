"""Exact distinct counts that shuffle less data than ``count(DISTINCT ...)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    grouping_id,
    lag,
    row_number,
    shiftright,
    when,
)
from pyspark.sql.types import LongType

from ledgermill.functions.columns import as_column


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's ``row_count``, ``null_count`` and ``distinct_count``.

    Long values are shuffled as bitmaps covering 64 consecutive values each. This shrinks the shuffle
    64-fold for sequential IDs and never enlarges it for other data.
    """
    values_df = df.select(as_column(column).alias("value"))
    if isinstance(df.schema[column].dataType, LongType):
        grouped = values_df.groupBy(shiftright("value", 6))
        distinct_expr = "bit_count(bit_or(shiftleft(1L, int(value & 63))))"
    else:
        grouped = values_df.groupBy("value")
        distinct_expr = "int(value IS NOT NULL)"
    count_exprs = {
        "row_count": "count(*)",
        "null_count": "count_if(value IS NULL)",
        "distinct_count": distinct_expr,
    }
    group_counts_df = grouped.agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )
    return group_counts_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs)
    )


def rollup_with_members(
    df: DataFrame, levels: Sequence[str], member_column: str, measures: Sequence[str]
) -> DataFrame:
    """Roll up by ``levels``, summing ``measures`` and counting distinct ``member_column`` values as ``members``.

    A distinct count inside a rollup shuffles every row once per level. Instead, this sorts each member's
    groups and counts the member only at its first group within each subtotal. Rows are pre-aggregated
    to one per member and group before being partitioned by member.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    member_window = Window.partitionBy(member_column).orderBy(*levels)
    first_change_depth = when(row_number().over(member_window) == 1, 0)
    for depth, level in enumerate(levels, 1):
        first_change_depth = first_change_depth.when(
            ~col(level).eqNullSafe(lag(level).over(member_window)), depth
        )
    aggregated_df = (
        df.groupBy(member_column, *levels)
        .agg(*sum_exprs)
        .withColumn("_depth", first_change_depth)
        .groupBy(*levels, "_depth")
        .agg(count("*").alias("_members"), *sum_exprs)
    )
    depth_counts = array(
        *(
            F.expr(f"sum(if(_depth <= {depth}, _members, 0))")
            for depth in range(len(levels) + 1)
        )
    )
    member_count = depth_counts[len(levels) - bit_count(grouping_id())]
    return aggregated_df.rollup(*levels).agg(member_count.alias("members"), *sum_exprs)
