"""Customer-level views. Unlike in the monthly reports, duplicate account or customer rows cause no join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    count,
    count_if,
    lit,
    zeroifnull,
)

from ledgermill.functions.dates import month_of, parse_date
from ledgermill.functions.money import flow_totals, is_high
from ledgermill.operators.cleaning import drop_incomplete
from ledgermill.operators.components import connected_components
from ledgermill.operators.frames import stack
from ledgermill.operators.skew import skew_join
from ledgermill.plans.active_months import (
    build_active_month_masks,
    aggregate_by_active_month,
)
from ledgermill.plans.ledger import read_clean_ledger
from ledgermill.sources.bank import Bank
from ledgermill.workspace import materialize

_OWNERSHIP_KEYS = ["account_id", "customer_id"]


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer, active or not: account and transaction counts, flow totals, and first and last date."""
    ledger = read_clean_ledger(spark, data_dir)
    account_stats = (
        ledger.transactions.withColumn("day", parse_date("transaction_date"))
        .groupBy("account_id")
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_high()).alias("high_count"),
            *flow_totals(),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    holdings = skew_join(
        ledger.accounts.select(*_OWNERSHIP_KEYS).distinct(),
        account_stats,
        "account_id",
        "left",
    )
    listed_customers = ledger.customers.select(
        "customer_id", lit(True).alias("is_listed")
    )
    sum_columns = ("transaction_count", "high_count", "total_deposit", "total_withdraw")
    # Union the customers with their accounts to include inactive customers without an extra join.
    summary = (
        stack([holdings, listed_customers])
        .groupBy("customer_id")
        .agg(
            count("account_id").alias("account_count"),
            *(zeroifnull(F.sum(name)).alias(name) for name in sum_columns),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            bool_or("is_listed").alias("is_listed"),
        )
    )
    return summary.filter("is_listed").drop("is_listed")


def join_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active customers of each monthly signup cohort in each reporting month.

    A customer with multiple join dates is assigned to the cohort of the earliest valid one.
    """
    ledger = read_clean_ledger(spark, data_dir)
    cohorts = (
        ledger.customers.groupBy("customer_id")
        .agg(month_of(F.min(parse_date("join_date"))).alias("cohort_month"))
        .filter("cohort_month IS NOT NULL")
    )
    members = skew_join(
        ledger.accounts.select(*_OWNERSHIP_KEYS).distinct(), cohorts, "customer_id"
    )
    account_masks = build_active_month_masks(ledger.transactions)
    customer_masks = (
        skew_join(
            account_masks,
            members,
            "account_id",
            hot_left=False,
            hot_right=True,
            right_bound=ledger.accounts,
        )
        .groupBy("customer_id", "cohort_month", "year")
        .agg(bit_or("months").alias("months"))
        .filter("year IS NOT NULL")
    )
    active_counts = aggregate_by_active_month(
        customer_masks, "cohort_month", count("*").alias("active_customers")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    # Safe to broadcast at any data volume: there is only one row per calendar month.
    cohort_activity = active_counts.join(broadcast(cohort_sizes), "cohort_month")
    return cohort_activity.select(
        "cohort_month", "year_month", "cohort_size", "active_customers"
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who are connected, directly or transitively, by having held the same account.

    ``group_id`` is the group's minimum customer ID. Each holder is linked only to the account's holder with
    the lowest ID, which yields the same connected components as linking all pairs.
    """
    bank = Bank(spark, data_dir)
    all_holdings = stack(
        drop_incomplete(df, _OWNERSHIP_KEYS).select(*_OWNERSHIP_KEYS)
        for df in (bank.accounts, bank.extracts)
    )
    holdings = materialize(all_holdings.distinct())
    holders = holdings.groupBy("account_id").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("holders")
    )
    edges = skew_join(holdings, holders.filter("holders > 1"), "account_id").filter(
        "customer_id <> anchor"
    )

    components = connected_components(edges.select("anchor", "customer_id").distinct())
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = skew_join(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    customers = holdings.select("customer_id").distinct()
    return skew_join(
        customers, linked, "customer_id", "left", hot_left=False, right_bound=components
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
