"""Exact per-group medians, including for skewed groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    ntile,
    spark_partition_id,
    when,
)

from ledgermill.operators.skew import find_hot_keys, key_hash
from ledgermill.workspace import materialize


def with_lower_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add each group's lower median to its rows: the value at position ceil(n / 2) of n ascending values.

    Also adds the group size n as ``group_rows``.

    Non-skewed groups are sorted within a task, in one shuffle. A hot key is never gathered in one task:
    its median is computed across tasks and broadcast, one row per hot key. Keys and values must be non-null.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return _median_within_tasks(df, keys, column, output_column)
    is_hot = key_hash(keys).isin(*hot_keys)
    skewed_df = df.filter(is_hot)
    medians_df = _median_across_tasks(skewed_df, keys, column).withColumnRenamed(
        column, output_column
    )
    non_skewed_df = _median_within_tasks(
        df.filter(~is_hot), keys, column, output_column
    )
    return non_skewed_df.unionByName(skewed_df.join(broadcast(medians_df), list(keys)))


def _median_within_tasks(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # For odd-sized groups ntile(2) puts the extra row in the first tile, so it always ends at the lower median.
    tiled_df = df.withColumn("_half", ntile(2).over(ordered_window))
    median = F.max(when(col("_half") == 1, col(column)))
    return tiled_df.withColumns(
        {
            output_column: median.over(full_window),
            "group_rows": count("*").over(full_window),
        }
    ).drop("_half")


def _median_across_tasks(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Range-partition each group's values, locate the partition containing the median, and sort only that one."""
    counts_df = df.groupBy(*keys, column).agg(count("*").alias("_rows"))
    # Materialize so that both uses below see the same partition boundaries, even if tasks are retried.
    partitioned_df = materialize(
        counts_df.repartitionByRange(*keys, column).withColumn(
            "_slice", spark_partition_id()
        )
    )

    partition_sizes_df = partitioned_df.groupBy(*keys, "_slice").agg(
        F.sum("_rows").alias("_size")
    )
    group_window = Window.partitionBy(*keys)
    row_offset = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    median_partitions_df = (
        partition_sizes_df.withColumn("group_rows", F.sum("_size").over(group_window))
        .withColumn("_position", expr("(group_rows + 1) div 2") - row_offset)
        .filter("_position BETWEEN 1 AND _size")
    )

    # Safe to broadcast: one partition per group contains the median, and `find_hot_keys` bounds the group count.
    candidates_df = partitioned_df.join(
        broadcast(median_partitions_df), [*keys, "_slice"]
    )
    cumulative_df = candidates_df.withColumn(
        "_reached", F.sum("_rows").over(group_window.orderBy(column))
    )
    return (
        cumulative_df.filter("_reached >= _position")
        .groupBy(*keys, "group_rows")
        .agg(F.min(column).alias(column))
    )
