"""Bitmasks of the months in which an account has transactions, with one row per account and year.

Jobs that only check whether an account was active can join and shuffle up to twelve times fewer rows this way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, make_date, struct, year

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.functions.dates import month_of, parse_date


def build_active_month_masks(transactions: DataFrame) -> DataFrame:
    """Build a ``months`` bitmask per ``account_id`` and ``year``, with bit n set if month n has transactions.

    Malformed dates are grouped into a single month with a null year.
    """
    parsed = transactions.withColumn(
        "day", with_pushdown_barrier(parse_date("transaction_date"))
    )
    month_mask = expr("bit_or(shiftleft(1, coalesce(month(day), 1)))")
    return parsed.groupBy("account_id", year("day").alias("year")).agg(
        month_mask.alias("months")
    )


def aggregate_by_active_month(
    masks: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Explode each row's ``year`` and ``months`` bitmask into active months and aggregate by ``key`` and ``year_month``."""
    exploded = masks.withColumn("month", expr("explode(sequence(1, 12))")).filter(
        "bit_get(months, month) = 1"
    )
    totals = exploded.groupBy(key, "year", "month").agg(
        struct(*aggregates).alias("totals")
    )
    return totals.select(
        key,
        month_of(make_date("year", "month", lit(1))).alias("year_month"),
        "totals.*",
    )
