"""Exact global ranking in one shuffle, without moving the table into a single partition."""

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, rank, spark_partition_id, when

from ledgermill.functions.columns import quoted
from ledgermill.operators.frames import literal_table
from ledgermill.operators.sizing import choose_partition_count

# Ranges are hash-partitioned across tasks, which is balanced only if each task gets several.
_RANGES_PER_TASK = 8


def rank_descending(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add ``output_col``: 1 plus the number of rows with a higher ``value``, a double that is never null or NaN.

    Values are bucketed into ranges by approximate quantiles. Each range is ranked independently and offset by the
    exact row count of the higher ranges, so the quantiles only affect load balancing. A very frequent value is always
    a quantile boundary. Each boundary gets its own range, whose rows all tie and can be salted across tasks.

    ``df`` is read several times and must return the same rows each time. If ``value`` is an expression over
    its columns, it is recomputed after the shuffle and adds nothing to the shuffle size.
    """
    spark = df.sparkSession
    num_partitions = choose_partition_count(spark, df.count())
    num_ranges = _RANGES_PER_TASK * num_partitions
    keyed = df.withColumn(
        "_key", 0.0 - value
    )  # Unlike unary negation, this never produces -0.0.
    bounds = set(
        keyed.approxQuantile(
            "_key", [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
        )
    ) | {0.0}
    splits = sorted(
        {
            -math.inf,
            *bounds,
            *(math.nextafter(bound, math.inf) for bound in bounds),
            math.inf,
        }
    )
    salt = F.hash(spark_partition_id(), *map(quoted, df.columns))
    bucketed = (
        Bucketizer(splits=splits, inputCol="_key", outputCol="_range")
        .transform(keyed)
        # The last bucket includes its upper bound, which needs its own range like any other boundary.
        .withColumn(
            "_range", col("_range").cast("int") + (col("_key") == math.inf).cast("int")
        )
        .withColumn("_piece", when(col("_key").isin(*bounds), salt).otherwise(0))
        .drop("_key")
    )

    counts = dict(sorted(bucketed.groupBy("_range").count().collect()))
    offsets = literal_table(
        spark,
        zip(counts, accumulate(counts.values(), initial=0)),
        "_range int, _above long",
    )
    local_rank = rank().over(
        Window.partitionBy("_range", "_piece").orderBy(value.desc())
    )
    ranked = bucketed.repartition(num_partitions, "_range", "_piece").withColumn(
        "_rank", local_rank
    )
    with_offsets = ranked.join(broadcast(offsets), "_range", "left")
    return with_offsets.select(
        *map(quoted, df.columns), (col("_above") + col("_rank")).alias(output_col)
    )
