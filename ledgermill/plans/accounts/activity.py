"""Account activity metrics and transaction outlier detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    isnull,
    lit,
    unix_date,
    when,
)

from ledgermill.functions.dates import parse_date
from ledgermill.functions.money import (
    DEPOSIT,
    DEFAULT_THRESHOLDS,
    WITHDRAWAL,
    has_type,
    is_high,
    round_to_cents,
)
from ledgermill.operators.frames import stack
from ledgermill.operators.medians import with_lower_median
from ledgermill.plans.ledger import (
    read_clean_ledger,
    clean_transactions,
    filter_valid_dates,
)
from ledgermill.workspace import materialize


def account_activity_status(
    spark: SparkSession, data_dir: str, dormant_after_days: int = 90
) -> DataFrame:
    """Return each account's transaction count, last transaction date and ``status``: unused, dormant or active.

    ``idle_days`` is measured up to the latest date in the ledger. Only transactions with a valid date are counted.
    """
    ledger = read_clean_ledger(spark, data_dir)
    transaction_dates = ledger.transactions.select(
        "account_id", parse_date("transaction_date").alias("day")
    )
    listed_accounts = ledger.accounts.select("account_id", lit(True).alias("is_listed"))
    # Union the accounts with their transactions to include unused accounts without a join.
    account_stats = materialize(
        stack([transaction_dates, listed_accounts])
        .groupBy("account_id")
        .agg(
            count("day").alias("transaction_count"),
            F.max("day").alias("last_date"),
            bool_or("is_listed").alias("is_listed"),
        )
    )
    idle_days = datediff(account_stats.agg(F.max("last_date")).scalar(), "last_date")
    status = when(isnull("last_date"), "unused").when(
        col("idle_days") > dormant_after_days, "dormant"
    )
    return (
        account_stats.filter("is_listed")
        .drop("is_listed")
        .withColumn("idle_days", idle_days)
        .withColumn("status", status.otherwise("active"))
    )


def rolling_30_day_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account and withdrawal date, count and sum the withdrawals of that day and the preceding 29 days.

    The window runs over daily totals, so even the busiest account has at most one row per calendar day.
    """
    withdrawals = filter_valid_dates(
        clean_transactions(spark, data_dir).filter(has_type(WITHDRAWAL))
    )
    daily = withdrawals.groupBy("account_id", "day").agg(
        count("*").alias("number"), F.sum("amount").alias("amount")
    )
    last_30_days = (
        Window.partitionBy("account_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-29, Window.currentRow)
    )
    rolling_totals = daily.select(
        "account_id",
        col("day").alias("transaction_date"),
        F.sum("number").over(last_30_days).alias("withdrawal_count"),
        F.sum("amount").over(last_30_days).alias("total_withdraw"),
    )
    return rolling_totals.withColumn("total_withdraw", round_to_cents("total_withdraw"))


def account_amount_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10, min_rows: int = 10
) -> DataFrame:
    """Return transactions that exceed ``factor`` times the median amount for their account and transaction type.

    A group needs at least ``min_rows`` transactions and a positive median to establish a baseline. Amounts are
    compared in whole cents.
    """
    keys = ["account_id", "transaction_type"]
    with_medians = with_lower_median(
        clean_transactions(spark, data_dir), keys, "amount", "median_amount"
    )
    eligible = (
        with_medians.filter(col("group_rows") >= min_rows)
        .filter("median_amount > 0")
        .drop("group_rows")
    )
    return eligible.filter(
        round_to_cents("amount")
        > round_to_cents(factor * round_to_cents("median_amount"))
    )


def split_high_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's deposits or withdrawals below the high class add up to a high amount.

    These amounts never appear in the high class of any report, which may indicate deliberate structuring. Only
    positive amounts are counted, and they must span at least two distinct transaction IDs.
    """
    transactions = clean_transactions(spark, data_dir).filter(
        has_type(DEPOSIT, WITHDRAWAL)
    )
    daily_totals = (
        transactions.filter((col("amount") > 0) & ~is_high())
        .groupBy("account_id", "transaction_date", "transaction_type")
        .agg(
            count("*").alias("part_count"),
            round_to_cents(F.sum("amount")).alias("amount_total"),
            F.max("amount").alias("largest_part"),
            (F.min("transaction_id") < F.max("transaction_id")).alias(
                "has_several_ids"
            ),
        )
    )
    flagged = daily_totals.filter(
        col("has_several_ids") & (col("amount_total") > DEFAULT_THRESHOLDS.medium_to)
    )
    return (
        filter_valid_dates(flagged)
        .withColumn("transaction_date", col("day"))
        .drop("day", "has_several_ids")
    )
