"""Management reports over transactions that have a valid date and a matching account and customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, rank, try_divide, zeroifnull

from ledgermill.functions.money import DEPOSIT, amount_class, round_to_cents
from ledgermill.operators.distinct_counts import rollup_with_members
from ledgermill.plans.ledger import (
    FLOW_TOTALS,
    read_clean_ledger,
    aggregate_by_account_month,
)


def management_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction counts, active customers and flows by month, account type and amount class.

    Includes subtotals per month and account type, subtotals per month, and a grand total; rolled-up
    columns are null. Distinct customer counts are exact at every level.
    """
    ledger = read_clean_ledger(spark, data_dir)
    rollup_columns = ["year_month", "account_type", "classifies"]
    sums = aggregate_by_account_month(
        ledger.transactions, amount_class().alias("classifies")
    ).filter("year_month IS NOT NULL")
    joined = ledger.paired_sums(sums, "customer_id", "account_type")
    return rollup_with_members(
        joined, rollup_columns, "customer_id", ["transaction_count", *FLOW_TOTALS]
    ).select(
        *rollup_columns,
        col("transaction_count").alias("number_of_transactions"),
        col("members").alias("active_customers"),
        *(zeroifnull(name).alias(name) for name in FLOW_TOTALS),
    )


def top_customers_per_month(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each month's top customers by deposits, including ties, with their share of the monthly total."""
    ledger = read_clean_ledger(spark, data_dir)
    deposits = aggregate_by_account_month(ledger.of_type(DEPOSIT)).filter(
        "year_month IS NOT NULL"
    )
    customer_totals = (
        ledger.paired_sums(deposits, "customer_id")
        .groupBy("year_month", "customer_id")
        .agg(round_to_cents(F.sum("total_deposit")).alias("total_deposit"))
    )
    # Spark applies the rank limit in each task before the shuffle, so only the top rows per month are shuffled.
    rank_window = Window.partitionBy("year_month").orderBy(desc("total_deposit"))
    top_customers = customer_totals.withColumn(
        "deposit_rank", rank().over(rank_window)
    ).filter(col("deposit_rank") <= top_n)
    monthly_totals = customer_totals.groupBy("year_month").agg(
        round_to_cents(F.sum("total_deposit")).alias("month_total")
    )
    # Safe to broadcast at any data volume: there is only one row per month.
    joined = top_customers.join(broadcast(monthly_totals), "year_month")
    return joined.withColumn(
        "month_share", try_divide("total_deposit", "month_total")
    ).drop("month_total")
