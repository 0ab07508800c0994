"""Impute the missing values that cause cleaning to drop a transaction.

Both models train on transactions before ``check_from``. Later transactions form the validation set: they
are scored without using their own labels, and the resulting validation metrics are logged.
"""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    expm1,
    expr,
    floor,
    isnull,
    lit,
    when,
)

from ledgermill import schemas
from ledgermill.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    has_type,
    is_finite,
    log_magnitude,
)
from ledgermill.operators.cleaning import drop_incomplete, missing_to_null
from ledgermill.operators.sizing import materialize_for_sizing
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import filter_valid_dates, is_dated_before
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import publish
from ledgermill.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

VALIDATION_START_DATE = date(2024, 10, 1)
TYPES_TABLE = "proposed_types"
AMOUNTS_TABLE = "estimated_amounts"


class ShrinkageLevel(NamedTuple):
    """Grouping keys for one shrinkage step, and the weight of the prior estimate as a pseudo-count of rows."""

    keys: Sequence[str]
    prior_rows: float


def with_shrinkage_estimate(
    train_df: DataFrame,
    df: DataFrame,
    levels: Sequence[ShrinkageLevel],
    account_level: ShrinkageLevel,
    start: float,
) -> DataFrame:
    """Add an ``estimate`` column to ``df`` that predicts the ``target`` column of ``train_df``.

    The estimate is initialised to ``start``. Each of the bank-wide ``levels``, which must refine the previous
    one, blends it with the mean of the row's group, giving larger training groups more weight.
    ``account_level`` is applied last, so accounts with a long history rely mostly on their own data and
    new accounts fall back to the bank-wide estimate. Training requires two aggregations.
    """

    def aggregate_totals(stats_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return stats_df.groupBy(*keys).agg(
            F.sum("target").alias("target"), F.sum("number").alias("number")
        )

    def apply_shrinkage(
        estimates_df: DataFrame, stats_df: DataFrame, level: ShrinkageLevel
    ) -> DataFrame:
        prior = lit(level.prior_rows)
        posterior = coalesce(
            (col("target") + prior * col("estimate")) / (col("number") + prior),
            "estimate",
        )
        joined_df = skew_join(
            estimates_df, aggregate_totals(stats_df, level.keys), level.keys, "left"
        )
        return joined_df.withColumn("estimate", posterior).drop("target", "number")

    train_df = train_df.withColumn("number", lit(1))
    population_stats_df = materialize(aggregate_totals(train_df, levels[-1].keys))
    estimates_df = materialize_for_sizing(df).withColumn("estimate", lit(start))
    for level in levels:
        estimates_df = apply_shrinkage(estimates_df, population_stats_df, level)
    return apply_shrinkage(estimates_df, train_df, account_level)


def predict_missing_transaction_type(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    check_from: date = VALIDATION_START_DATE,
) -> DataFrame:
    """Write the deposit probability and predicted type for untyped transactions and the validation set.

    Predictions use the amount's magnitude and roundness, the day of the month, and the types of
    similar amounts on the same account.
    """
    features_df = _read_valid_transactions(spark, data_dir, "amount").withColumns(
        {
            "size_band": floor(2 * log_magnitude("amount")),
            "roundness": expr("int(amount % 1 = 0) + int(amount % 10 = 0)"),
        }
    )
    is_labelled = has_type(DEPOSIT, WITHDRAWAL)
    is_validation = ~is_dated_before(check_from)
    train_df = features_df.filter(is_labelled & ~is_validation).withColumn(
        "target", has_type(DEPOSIT).cast("double")
    )
    to_score_df = features_df.filter(
        isnull("transaction_type") | (is_labelled & is_validation)
    )
    levels = [ShrinkageLevel(["size_band", "roundness", "day_of_month"], prior_rows=2)]
    account_level = ShrinkageLevel(
        ["size_band", "roundness", "account_id"], prior_rows=3
    )
    scored_df = with_shrinkage_estimate(
        train_df, to_score_df, levels, account_level, start=0.5
    )
    predictions_df = scored_df.select(
        *schemas.TRANSACTIONS.names,
        col("estimate").alias("deposit_probability"),
        when(col("estimate") >= 0.5, DEPOSIT)
        .otherwise(WITHDRAWAL)
        .alias("predicted_type"),
    )
    output_df = publish(
        predictions_df, f"{resolve_output_folder(spark, target_dir)}/{TYPES_TABLE}"
    )
    metrics = output_df.selectExpr(
        "count(transaction_type)", "avg(int(predicted_type = transaction_type))"
    ).first()
    logger.info("proposed types: %d check rows, accuracy %s", *metrics)
    return output_df


def estimate_missing_amounts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    check_from: date = VALIDATION_START_DATE,
) -> DataFrame:
    """Write an estimated amount for transactions that lack one and for the validation set.

    Magnitudes are averaged on a log scale, by type and day of the month and then also by account, which
    captures monthly pay and rent. The estimated total missing from the reports is logged as well.
    """
    valid_df = _read_valid_transactions(spark, data_dir, "transaction_type")
    is_validation = ~is_dated_before(check_from)
    train_df = valid_df.filter(is_finite("amount") & ~is_validation).withColumn(
        "target", log_magnitude("amount")
    )
    levels = [
        ShrinkageLevel(["transaction_type"], prior_rows=0),
        ShrinkageLevel(["transaction_type", "day_of_month"], prior_rows=5),
    ]
    account_level = ShrinkageLevel(
        ["transaction_type", "day_of_month", "account_id"], prior_rows=0.5
    )
    scored_df = with_shrinkage_estimate(
        train_df,
        valid_df.filter(isnull("amount") | is_validation),
        levels,
        account_level,
        start=0.0,
    )
    estimates_df = scored_df.select(
        *schemas.TRANSACTIONS.names, expm1("estimate").alias("estimated_amount")
    )
    output_df = publish(
        estimates_df, f"{resolve_output_folder(spark, target_dir)}/{AMOUNTS_TABLE}"
    )
    metrics = output_df.agg(
        count("amount"),
        avg(F.abs(log_magnitude("amount") - log_magnitude("estimated_amount"))),
        F.sum(when(isnull("amount"), col("estimated_amount"))),
    ).first()
    logger.info(
        "estimated amounts: %d check rows, mean log error %s; the missing amounts total about %s",
        *metrics,
    )
    return output_df


def _read_valid_transactions(
    spark: SparkSession, data_dir: str, required_column: str
) -> DataFrame:
    """Read transactions with an account, a valid date and ``required_column``; other missing values become null."""
    complete_df = drop_incomplete(
        Bank(spark, data_dir).transactions, ["account_id", required_column]
    )
    return missing_to_null(filter_valid_dates(complete_df)).withColumn(
        "day_of_month", dayofmonth("day")
    )
