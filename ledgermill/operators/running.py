"""Global running totals, without moving the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from ledgermill.workspace import materialize


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum for each of ``amounts``, ordered by ``order_by`` and including the current row.

    The table is range-partitioned by ``order_by``. Each partition is summed independently, then offset by the
    totals of the preceding partitions. Those totals have one row per shuffle partition and are broadcast.

    Rows that tie on ``order_by`` share a partition but have a nondeterministic order, so it should end in a
    unique tiebreaker column. ``df`` is read twice, once to find the range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = struct(
        *(zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in amounts)
    )
    with_offsets = partitioned.join(
        broadcast(totals.select("_range", offsets.alias("_shift"))), "_range"
    )
    running_sums = {
        name: col("_shift")[name] + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return with_offsets.withColumns(running_sums).drop("_range", "_shift")
