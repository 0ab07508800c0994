"""Approximate weighted percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, percentile_approx

# The rank error is at most 1 / (2 * _QUANTILE_POINTS) + 1 / _ACCURACY of the group's total weight, or 0.07%.
_QUANTILE_POINTS = 1000
_ACCURACY = 5000


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return one row per group and ``pct``, with an observed value at approximately that weighted percentile.

    Spark's quantile sketch doesn't support weights, and replicating each row by its weight could cost far
    more than reading it. Instead, one sketch is built per group and weight and sampled at evenly spaced
    quantiles. These points summarise the rows, so only they need to be sorted.
    """
    quantile_grid = ", ".join(
        f"{(i + 0.5) / _QUANTILE_POINTS}D" for i in range(_QUANTILE_POINTS)
    )
    sketches_df = df.groupBy(*keys, weight_column).agg(
        percentile_approx(
            value_column, expr(f"array({quantile_grid})"), _ACCURACY
        ).alias("_points"),
        F.sum(weight_column).alias("_mass"),
    )
    points_df = (
        sketches_df.select(*keys, "_mass", explode("_points").alias(value_column))
        .groupBy(*keys, value_column)
        .agg(F.sum(col("_mass").cast("double")).alias("_mass"))
    )
    group_window = Window.partitionBy(*keys)
    cumulative_pct = 100 * (
        F.sum("_mass").over(group_window.orderBy(value_column))
        / F.sum("_mass").over(group_window)
    )
    return (
        points_df.withColumn("_reached", cumulative_pct)
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter("_reached >= pct")
        .groupBy(*keys, "pct")
        .agg(F.min(value_column).alias(value_column))
    )
