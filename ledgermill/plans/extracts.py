"""Shared filters and lookups for jobs that read the month-end extracts."""

from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add, explode, sequence

from ledgermill.functions.dates import month_of
from ledgermill.operators.frames import literal_table
from ledgermill.plans.ledger import is_dated_before


def select_extract(extracts: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
    """Return one extract's account rows: the earliest with ``agg_func=F.min``, the latest with ``agg_func=F.max``."""
    selected_date = extracts.agg(agg_func("extract_date")).scalar()
    return extracts.filter(col("extract_date") == selected_date).drop("extract_date")


def filter_from_first_extract_month(
    transactions: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Drop transactions dated before the first extract's month, since they cannot match any extract.

    Valid dates sort lexicographically, so filtering on the raw column allows file skipping.
    """
    first_month = extracts.agg(month_of(F.min("extract_date"))).first()[0]
    return transactions.filter(col("transaction_date") >= first_month)


def with_next_extract_date(transactions: DataFrame, extracts: DataFrame) -> DataFrame:
    """Keep transactions with a valid date between two extracts, adding the first ``extract_date`` on or after it.

    The collected extract dates and the broadcast lookup stay small: both have at most one entry per calendar day.
    """
    dates = sorted(
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    )
    intervals = literal_table(
        extracts.sparkSession, pairwise(dates), "previous date, extract_date date"
    )
    days = intervals.withColumn(
        "day", explode(sequence(date_add("previous", 1), "extract_date"))
    )
    date_lookup = days.select(
        col("day").cast("string").alias("transaction_date"), "extract_date"
    )
    since_first_extract = transactions.filter(
        ~is_dated_before(min(dates, default=date.max))
    )
    return since_first_extract.join(broadcast(date_lookup), "transaction_date")
