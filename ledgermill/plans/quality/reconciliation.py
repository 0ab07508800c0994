"""Reconcile the month-end extracts with the current accounts and the ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, last, when, zeroifnull

from ledgermill.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    signed_amount,
    has_type,
    round_to_cents,
)
from ledgermill.operators.cleaning import drop_incomplete, missing_to_null
from ledgermill.operators.compare import multiset_difference
from ledgermill.operators.frames import stack
from ledgermill.plans.extracts import select_extract, with_next_extract_date
from ledgermill.sources.bank import Bank


def account_multiset_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose counts differ between the current accounts and the latest extract, with both counts."""
    bank = Bank(spark, data_dir)
    latest = select_extract(bank.extracts, F.max)
    return multiset_difference(
        missing_to_null(bank.accounts),
        missing_to_null(latest),
        ("current_count", "extract_count"),
        mostly_distinct=True,
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance changes between extracts that differ from the net of posted deposits and withdrawals.

    A balance is known on an extract date if all of the account's rows for that date have the same value.
    Each known balance is compared with the previous one.

    Each flow is assigned to the next extract date. Flows and balances are then aggregated to one row per
    account and extract, regardless of transaction volume, which avoids a range join.
    """
    bank = Bank(spark, data_dir)
    transactions = drop_incomplete(bank.transactions).filter(
        has_type(DEPOSIT, WITHDRAWAL)
    )
    flows = with_next_extract_date(transactions, bank.extracts).withColumn(
        "flow", signed_amount()
    )
    timeline = (
        stack([flows, drop_incomplete(bank.extracts)])
        .groupBy("account_id", col("extract_date").alias("day"))
        .agg(
            F.sum("flow").alias("flow"),
            expr("if(min(balance) = max(balance), min(balance), NULL) AS balance"),
        )
        .withColumn("known_day", when(isnotnull("balance"), col("day")))
    )
    preceding_window = (
        Window.partitionBy("account_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = timeline.withColumns(
        {
            "previous_date": last("known_day", ignorenulls=True).over(preceding_window),
            "previous_balance": last("balance", ignorenulls=True).over(
                preceding_window
            ),
        }
    )
    intervals = (
        with_previous.filter("previous_date IS NOT NULL")
        .groupBy("account_id", "previous_date")
        .agg(
            F.max("known_day").alias("extract_date"),
            round_to_cents(expr("max(balance - previous_balance)")).alias(
                "balance_change"
            ),
            round_to_cents(zeroifnull(F.sum("flow"))).alias("net_flow"),
        )
    )
    discrepancies = intervals.filter("balance_change <> net_flow")
    return discrepancies.select(
        "account_id", "extract_date", "previous_date", "balance_change", "net_flow"
    )
