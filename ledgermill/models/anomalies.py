"""Anomaly scoring and ranking of transactions by the magnitude and sign of their amounts."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    when,
    year,
)

from ledgermill.functions.dates import parse_date
from ledgermill.functions.money import is_finite, log_magnitude, round_to_cents
from ledgermill.operators.frames import stack
from ledgermill.operators.ranking import rank_descending
from ledgermill.operators.sizing import materialize_for_sizing
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import Ledger, read_clean_ledger
from ledgermill.workspace import materialize

# Weight of the peer group prior in an account's baseline, as a pseudo-count of transactions.
PEER_WEIGHT = 3.0
# Weight of the account deviation in the magnitude score; the peer deviation gets the remainder.
ACCOUNT_WEIGHT = 0.75
# Floor on the standard deviation of log magnitudes, so that a small raise on a fixed salary isn't flagged.
MIN_STDDEV = 0.25
COHORT_YEARS = 5

_PROFILE_KEYS = ["account_id", "transaction_type"]
_PEER_GROUP_KEYS = ["account_type", "cohort", "transaction_type"]
# Account and peer group baselines are the means of these features.
_FEATURES = ("size", "square", "negative", "non_negative")


def unusual_transaction_scores(
    spark: SparkSession, data_dir: str, review_from: float = 2.0
) -> DataFrame:
    """Score and rank every complete transaction by how anomalous its magnitude and sign are.

    Magnitudes are compared on a log scale within each transaction type. ``account_deviation`` is the
    z-score against the account's other transactions; the baseline is leave-one-out so that an outlier
    can't mask itself. ``peer_deviation`` is the z-score against accounts of the same type whose customers
    are in the same join-year cohort. ``sign_deviation`` is 0 for the account's usual sign, and otherwise
    a z-score about as improbable as the observed sign. ``score`` combines the three. An infinite amount
    gets an infinite score and null deviations, and is excluded from all baselines.

    ``review_rank`` is 1 plus the number of transactions with a higher score. Transactions scoring at least
    ``review_from`` are flagged as ``needs_review``.
    """
    ledger = read_clean_ledger(spark, data_dir)
    log_amount = log_magnitude("amount")
    is_negative = (col("amount") < 0).cast("double")
    features = dict(
        zip(
            _FEATURES,
            (log_amount, log_amount * log_amount, is_negative, 1 - is_negative),
        )
    )
    finite_txns = ledger.transactions.filter(is_finite("amount"))
    profiles = materialize(
        _build_account_profiles(
            Ledger(finite_txns.withColumns(features), ledger.accounts, ledger.customers)
        )
    )
    baselines = skew_join(
        profiles,
        materialize_for_sizing(_build_peer_profiles(profiles)),
        _PEER_GROUP_KEYS,
        null_safe=True,
    )

    def baseline_mean(feature: str) -> Column:
        leave_one_out_sum = col(f"{feature}_sum") - features[feature]
        return (leave_one_out_sum + PEER_WEIGHT * col(f"peer_{feature}")) / (
            col("number") - 1 + PEER_WEIGHT
        )

    sign_probability = when(col("amount") < 0, baseline_mean("negative")).otherwise(
        baseline_mean("non_negative")
    )
    deviations = skew_join(
        finite_txns, baselines, _PROFILE_KEYS, right_bound=profiles
    ).select(
        *ledger.transactions.columns,
        round_to_cents(expm1(baseline_mean("size"))).alias("usual_amount"),
        _z_score(log_amount, baseline_mean("size"), baseline_mean("square")).alias(
            "account_deviation"
        ),
        "peer_size",
        "peer_square",
        sqrt(greatest(-2 * log(2 * sign_probability), lit(0.0))).alias(
            "sign_deviation"
        ),
    )
    # High-cardinality floats compress poorly, so those derivable from other columns aren't materialized.
    materialized = materialize(
        stack([deviations, ledger.transactions.filter(~is_finite("amount"))]),
        compression="zstd",
    )
    peer_deviation = _z_score(log_amount, col("peer_size"), col("peer_square"))
    magnitude_score = ACCOUNT_WEIGHT * F.abs("account_deviation") + (
        1 - ACCOUNT_WEIGHT
    ) * F.abs(peer_deviation)
    score = when(
        is_finite("amount"), magnitude_score + col("sign_deviation")
    ).otherwise(math.inf)
    return rank_descending(materialized, score, "review_rank").select(
        *ledger.transactions.columns,
        "usual_amount",
        "account_deviation",
        peer_deviation.alias("peer_deviation"),
        "sign_deviation",
        score.alias("score"),
        "review_rank",
        (score >= review_from).alias("needs_review"),
    )


def _build_account_profiles(ledger: Ledger) -> DataFrame:
    """Sum the features per account and transaction type, and attach the account's peer group (null if unknown)."""
    join_years = ledger.customers.groupBy("customer_id").agg(
        F.min(year(parse_date("join_date"))).alias("year")
    )
    peer_groups = (
        skew_join(ledger.accounts, join_years, "customer_id", "left")
        .groupBy("account_id")
        .agg(
            expr(
                f"min(struct(account_type, year div {COHORT_YEARS} AS cohort)) AS peer_group"
            )
        )
        .select("account_id", "peer_group.*")
    )
    sums = (F.sum(feature).alias(f"{feature}_sum") for feature in _FEATURES)
    moments = ledger.transactions.groupBy(*_PROFILE_KEYS).agg(
        count("*").alias("number"), *sums
    )
    return skew_join(
        moments,
        peer_groups,
        "account_id",
        "left",
        hot_left=False,
        right_bound=ledger.accounts,
    )


def _build_peer_profiles(profiles: DataFrame) -> DataFrame:
    """Average the features per peer group, weighting accounts equally so that high-volume accounts don't dominate."""
    return profiles.groupBy(*_PEER_GROUP_KEYS).agg(
        *(
            expr(f"avg({feature}_sum / number) AS peer_{feature}")
            for feature in _FEATURES
        )
    )


def _z_score(value: Column, mean: Column, mean_square: Column) -> Column:
    return (value - mean) / sqrt(
        greatest(mean_square - mean * mean, lit(MIN_STDDEV**2))
    )
