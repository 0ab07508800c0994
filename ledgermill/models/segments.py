"""Behavioural customer segmentation."""

import logging
import sys

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    expr,
    least,
    lit,
    ln,
    log1p,
    stddev_pop,
    when,
)

from ledgermill.functions.money import DEPOSIT, has_type
from ledgermill.plans.ledger import Ledger, read_clean_ledger
from ledgermill.workspace import materialize

logger = logging.getLogger(__name__)

# k-means can converge to a poor local optimum. Restart if more than this fraction of the variance is unexplained.
_GOOD_FIT_THRESHOLD = 1 / 3
_MAX_STARTS = 3


def customer_behaviour(ledger: Ledger) -> DataFrame:
    """Return each customer's transaction count, mean absolute amount and deposit share over the joined rows."""
    account_stats_df = ledger.transactions.groupBy("account_id").agg(
        count("*").alias("number"),
        F.sum(F.abs("amount")).alias("size"),
        count_if(has_type(DEPOSIT)).alias("deposits"),
    )
    return (
        ledger.with_owners(account_stats_df, "customer_id")
        .groupBy("customer_id")
        .agg(
            expr("sum(number * copies) AS transaction_count"),
            expr("sum(size * copies) / sum(number * copies) AS mean_size"),
            expr("sum(deposits * copies) / sum(number * copies) AS deposit_share"),
        )
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on transaction count, mean absolute amount and deposit share.

    Counts and amounts are log-transformed so that the largest customers don't form singleton clusters,
    and all three features are standardised.
    """
    customers_df = materialize(customer_behaviour(read_clean_ledger(spark, data_dir)))
    finite_size = least("mean_size", lit(sys.float_info.max))
    features = [ln("transaction_count"), log1p(finite_size), F.col("deposit_share")]
    moment_exprs = [
        when(F.min(col) < F.max(col), array(avg(col), stddev_pop(col)))
        for col in features
    ]
    row_count, *moments = customers_df.agg(count("*"), *moment_exprs).first()
    # Constant features have null moments here. Skip them, as they can't separate customers.
    scaled = [
        (feature - moment[0]) / moment[1]
        for feature, moment in zip(features, moments)
        if moment and moment[1]
    ]
    if not scaled:
        return customers_df.withColumn("segment", lit(0))
    features_df = customers_df.withColumn("features", array_to_vector(array(*scaled)))
    model = _fit_best_kmeans(
        features_df,
        segments,
        seed,
        good_cost=_GOOD_FIT_THRESHOLD * row_count * len(scaled),
    )
    logger.info(
        "customer segments: mean squared distance to the centre %.3f",
        model.summary.trainingCost / row_count,
    )
    return model.transform(features_df).drop("features")


def _fit_best_kmeans(
    features_df: DataFrame, segments: int, seed: int, good_cost: float
) -> KMeansModel:
    models = []
    for attempt in range(_MAX_STARTS):
        models.append(
            KMeans(
                k=segments, seed=seed + attempt, tol=0.03, predictionCol="segment"
            ).fit(features_df)
        )
        if models[-1].summary.trainingCost <= good_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
