"""DataFrame size checks. Data that grows with the bank is broadcast only after passing one of them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from ledgermill.workspace import materialize

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# A task needs a few hundred MB to sort or group this many narrow rows.
ROWS_PER_TASK = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which is based on file sizes. Runs no Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether `estimated_bytes` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df.sparkSession)


def fits_per_partition(df: DataFrame) -> bool:
    """Return whether evenly sized shuffle partitions of ``df`` fit the broadcast threshold, and so a task's memory."""
    return estimate_size_bytes(df) <= shuffle_partitions(
        df.sparkSession
    ) * _broadcast_threshold(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and gives each task at most about `ROWS_PER_TASK` rows.

    Spark sizes partitions by compressed bytes and never exceeds the session's initial partition count.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def materialize_for_sizing(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already known to be small, so that `is_broadcastable` sees its actual size.

    Spark estimates a filter or an aggregate to be as large as its input. Use this on a result that is
    likely far smaller, where an accurate size avoids shuffling the large table it is joined to.
    """
    return df if is_broadcastable(df) else materialize(df)


def measure_size_bytes(df: DataFrame) -> int:
    """Return the size of all rows serialized as JSON, which tends to overestimate. Runs one Spark job."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that is too small to give every core a split, ahead of expensive per-row work.

    A larger scan already has enough parallelism and isn't shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_size_bytes(df) >= num_cores * _MIN_SPLIT_BYTES
        else df.repartition(num_cores, unique_key)
    )
