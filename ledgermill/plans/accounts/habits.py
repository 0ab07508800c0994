"""Month-over-month account behavior. Each window partition has at most one row per calendar month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lag, row_number, trunc, when

from ledgermill.functions.dates import month_index, month_of
from ledgermill.functions.money import amount_class
from ledgermill.operators.pruning import filter_candidate_groups
from ledgermill.plans.ledger import clean_transactions, filter_valid_dates

INACTIVE = "inactive"


def recurring_payments(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find payments with the same account, type and amount in at least ``min_months`` consecutive months.

    Examples are salaries, rent and standing orders. There is one row per streak, so a payment that pauses and
    resumes has two. A ``last_date`` in the past indicates an income or obligation that has stopped.
    """
    payment_keys = ["account_id", "transaction_type", "amount"]
    payments = (
        clean_transactions(spark, data_dir).filter("amount > 0").drop("transaction_id")
    )
    monthly_payments = (
        filter_valid_dates(
            filter_candidate_groups(payments, payment_keys, count("*") >= min_months)
        )
        .groupBy(*payment_keys, month_index("day").alias("month"))
        .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    )
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    streak_id = col("month") - row_number().over(
        Window.partitionBy(*payment_keys).orderBy("month")
    )
    by_streak = monthly_payments.withColumn("run", streak_id).groupBy(
        *payment_keys, "run"
    )
    streaks = by_streak.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("*").alias("month_count"),
    )
    return streaks.filter(col("month_count") >= min_months).drop("run")


def account_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each amount class transition between consecutive months.

    An account's class in a month is that of its largest amount. ``previous_class`` is ``inactive`` if it had no
    transactions in the previous month. This shows whether a class grows from newly active accounts or ones moving up.
    """
    monthly = (
        filter_valid_dates(clean_transactions(spark, data_dir))
        .groupBy("account_id", trunc("day", "month").alias("month"))
        .agg(F.max("amount").alias("amount"))
        .withColumn("classifies", amount_class())
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    is_consecutive = lag("month").over(account_window) == add_months("month", -1)
    prev_class = when(is_consecutive, lag("classifies").over(account_window)).otherwise(
        INACTIVE
    )
    counts = (
        monthly.withColumn("previous_class", prev_class)
        .groupBy("month", "previous_class", "classifies")
        .count()
    )
    return counts.select(
        month_of("month").alias("year_month"),
        "previous_class",
        "classifies",
        col("count").alias("account_count"),
    )
