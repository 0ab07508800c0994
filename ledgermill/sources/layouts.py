"""Partition expressions for a `VersionedTable` whose key has no date to partition by.

The partition count grows with the square root of the row count, which keeps both the data rewritten per change and
the partition list small: 32 partitions for a million rows, and 32,000 for a trillion.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

# Range IDs wrap around at this multiple of the initial range count. This leaves room for new keys
# while preventing sparse keys from each creating their own partition.
_GROWTH_FACTOR = 4


def _partition_count(row_count: int) -> int:
    return max(1, math.ceil(math.sqrt(row_count / 1000)))


def range_partition_expr(df: DataFrame, key: str) -> str:
    """Return a SQL expression that maps an integer key to equal-width ranges, sized for ``df`` excluding outliers."""
    count, bounds = df.agg(
        F.count(key), percentile_approx(key, [0.01, 0.99], 200)
    ).first()
    range_count = _partition_count(count)
    width = (bounds[1] - bounds[0]) // range_count + 1 if count else 1
    return f"pmod({key} div {width}, {_GROWTH_FACTOR * range_count})"


def hash_partition_expr(df: DataFrame, key: str) -> str:
    """Return a SQL expression that hashes a key of any type into buckets, with the bucket count sized for ``df``."""
    return f"pmod(xxhash64({key}), {_partition_count(df.count())})"
