"""Approximate aggregates from sketches that each task builds and Spark merges."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
)

from ledgermill.functions.money import amount_class
from ledgermill.operators.percentiles import weighted_percentiles
from ledgermill.plans.ledger import read_clean_ledger, clean_transactions, with_month

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# Tracking this many accounts keeps the frequent-items sketch's count error within 0.03% of all rows.
_TRACKED_ACCOUNTS = 10_000


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct account count per amount class for each month, each year and ``all`` time.

    Only monthly sketches are built from the ledger. Yearly and overall estimates are unions of those sketches.
    """
    monthly_sketches = (
        with_month(clean_transactions(spark, data_dir))
        .groupBy("year_month", amount_class().alias("classifies"))
        .agg(hll_sketch_agg("account_id", _HLL_LOG_REGISTERS).alias("accounts"))
        .filter("year_month IS NOT NULL")
    )
    return (
        monthly_sketches.withColumn(
            "period_label",
            expr("explode(array(year_month, left(year_month, 4), 'all'))"),
        )
        .groupBy("period_label", "classifies")
        .agg(hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"))
    )


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the joined amounts per account type and month, to compare with the class thresholds."""
    ledger = read_clean_ledger(spark, data_dir)
    amounts = (
        with_month(ledger.transactions)
        .select("account_id", "year_month", "amount")
        .dropna(subset="year_month")
    )
    weighted = ledger.with_owners(amounts, "account_type", hot_accounts=True)
    estimates = weighted_percentiles(
        weighted, ["account_type", "year_month"], "amount", "copies", percentiles
    )
    return estimates.withColumnRenamed("amount", "amount_estimate")


def approx_busiest_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the accounts with at least ``min_share`` of all complete transactions, and their estimated counts.

    This takes one scan and doesn't shuffle per-account counts. The sketch never underestimates, so it can't
    miss an account that reaches ``min_share``.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"the sketch can tell shares from 0.001 to 1, not {min_share}")
    top_accounts = expr(
        f"approx_top_k(account_id, {math.ceil(2 / min_share)}, {_TRACKED_ACCOUNTS})"
    )
    sketch = clean_transactions(spark, data_dir).agg(
        top_accounts.alias("commonest"), count("*").alias("all_rows")
    )
    candidates = sketch.select(
        inline("commonest").alias("account_id", "estimated_count"), "all_rows"
    )
    return candidates.filter(
        col("estimated_count") / col("all_rows") >= min_share
    ).drop("all_rows")
