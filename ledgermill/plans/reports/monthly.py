"""Reports over transactions that have a matching account and customer.

Incomplete rows are dropped from all three datasets first, and string comparisons are always exact.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when, zeroifnull

from ledgermill.functions.dates import parse_month
from ledgermill.functions.money import DEPOSIT, WITHDRAWAL, round_to_cents
from ledgermill.operators.skew import skew_join
from ledgermill.plans.active_months import (
    build_active_month_masks,
    aggregate_by_active_month,
)
from ledgermill.plans.ledger import (
    FLOW_TOTALS,
    Ledger,
    aggregate_by_account,
    read_clean_ledger,
    convert_dates,
    logged_cleaning,
    aggregate_by_account_month,
    read_raw_ledger,
)
from ledgermill.sources.formats import publish
from ledgermill.workspace import materialize, resolve_output_folder

# Table names that downstream consumers of the reports depend on.
WITHDRAWALS_TABLE = "totalWithdrawal"
DEPOSITS_TABLE = "totalWithDeposit"
BALANCES_TABLE = "totalBalance"
AVERAGES_TABLE = "avgTransactionAmount"


def withdrawal_report(ledger: Ledger) -> DataFrame:
    """Return total withdrawals per account and month."""
    return _account_totals(
        ledger, aggregate_by_account_month(ledger.of_type(WITHDRAWAL)), "total_withdraw"
    )


def deposit_report(ledger: Ledger) -> DataFrame:
    """Return total deposits per account and month."""
    return _account_totals(
        ledger, aggregate_by_account_month(ledger.of_type(DEPOSIT)), "total_deposit"
    )


def flow_report(ledger: Ledger) -> DataFrame:
    """Return deposit and withdrawal totals per account and month. A total is null if no rows have its type."""
    return _account_totals(
        ledger,
        aggregate_by_account_month(ledger.of_type(DEPOSIT, WITHDRAWAL)),
        *FLOW_TOTALS,
    )


def balance_report(ledger: Ledger) -> DataFrame:
    """Sum balances per account type and month, counting an account's balance once per transaction."""
    return _balance_totals(
        ledger.paired_sums(
            aggregate_by_account_month(ledger.transactions), "account_type", "balance"
        )
    )


def average_report(ledger: Ledger) -> DataFrame:
    """Return the average transaction amount per customer, across accounts and transaction types."""
    return _customer_averages(
        ledger.paired_sums(aggregate_by_account(ledger.transactions), "customer_id")
    )


def paired_reports(ledger: Ledger, sums: DataFrame) -> dict[str, DataFrame]:
    """Build the four standard reports, keyed by table name.

    They share one materialized join of ``sums`` (from `aggregate_by_account_month`) to accounts and customers.
    """
    joined = materialize(
        ledger.paired_sums(sums, "customer_id", "account_type", "balance")
    )

    def sum_by_account_month(column: str) -> DataFrame:
        return (
            joined.dropna(subset=column)
            .groupBy("account_id", "year_month")
            .agg(F.sum(column).alias(column))
        )

    return {
        WITHDRAWALS_TABLE: sum_by_account_month("total_withdraw"),
        DEPOSITS_TABLE: sum_by_account_month("total_deposit"),
        BALANCES_TABLE: _balance_totals(joined),
        AVERAGES_TABLE: _customer_averages(joined),
    }


def _account_totals(ledger: Ledger, sums: DataFrame, *total_columns: str) -> DataFrame:
    return ledger.paired_sums(sums).select("account_id", "year_month", *total_columns)


def _balance_totals(joined: DataFrame) -> DataFrame:
    total = F.sum(col("balance") * col("transaction_count")).alias("total_balance")
    return joined.groupBy("account_type", "year_month").agg(total)


def _customer_averages(joined: DataFrame) -> DataFrame:
    average = (F.sum("amount_total") / F.sum("transaction_count")).alias(
        "avg_transaction_amount"
    )
    return joined.groupBy("customer_id").agg(average)


def _publish_report(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    table: str,
    report: Callable[[Ledger], DataFrame],
) -> DataFrame:
    """Clean the inputs, overwrite ``table`` with the report, and log the dropped rows of each dataset."""
    with logged_cleaning(**read_raw_ledger(spark, data_dir)._asdict()) as cleaned:
        return publish(
            report(Ledger(*cleaned)),
            f"{resolve_output_folder(spark, target_dir)}/{table}",
        )


def monthly_withdrawals(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write total withdrawals per account and month, and return the table."""
    return _publish_report(
        spark, data_dir, target_dir, WITHDRAWALS_TABLE, withdrawal_report
    )


def monthly_deposits(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write total deposits per account and month, and return the table."""
    return _publish_report(spark, data_dir, target_dir, DEPOSITS_TABLE, deposit_report)


def monthly_balance_by_account_type(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the total balance per account type and month, and return the table.

    By the standard report's definition, an account with three transactions in a month contributes its
    balance three times. `monthly_balance_once_per_account` counts it once.
    """
    return _publish_report(spark, data_dir, target_dir, BALANCES_TABLE, balance_report)


def average_amount_per_customer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each customer's average transaction amount, and return the table."""
    return _publish_report(spark, data_dir, target_dir, AVERAGES_TABLE, average_report)


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its month and its account and customer details, with dates parsed."""
    transactions, accounts, customers = read_clean_ledger(spark, data_dir)
    transactions = transactions.withColumn(
        "year_month", parse_month("transaction_date")
    )
    return Ledger(
        convert_dates(transactions), accounts, convert_dates(customers)
    ).paired()


def monthly_balance_once_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active accounts and their total balance, per account type and month.

    Each account counts once. If its rows have conflicting balances, the maximum is used.
    """
    ledger = read_clean_ledger(spark, data_dir)
    matched_accounts = skew_join(
        ledger.accounts, ledger.customers, "customer_id", "left_semi"
    )
    balances = matched_accounts.groupBy("account_id", "account_type").agg(
        F.max("balance").alias("balance")
    )
    active_accounts = skew_join(
        build_active_month_masks(ledger.transactions),
        balances,
        "account_id",
        hot_left=False,
        hot_right=True,
    )
    aggregations = [
        count("*").alias("account_count"),
        F.sum("balance").alias("total_balance"),
    ]
    return aggregate_by_active_month(active_accounts, "account_type", *aggregations)


def monthly_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits, withdrawals and net flow per account and month, with the previous month's net flow.

    ``previous_net_flow`` is null if the account had no flows in the preceding calendar month.
    """
    flows = flow_report(read_clean_ledger(spark, data_dir)).withColumns(
        {
            "net_flow": round_to_cents(
                zeroifnull("total_deposit") - zeroifnull("total_withdraw")
            ),
            "month_index": expr(
                "int(left(year_month, 4)) * 12 + int(right(year_month, 2))"
            ),
        }
    )
    # Window partitions stay small: an account has one row per month, regardless of its transaction count.
    account_window = Window.partitionBy("account_id").orderBy("month_index")
    is_consecutive_month = (
        lag("month_index").over(account_window) == col("month_index") - 1
    )
    previous_net_flow = when(is_consecutive_month, lag("net_flow").over(account_window))
    return flows.withColumn("previous_net_flow", previous_net_flow).drop("month_index")
