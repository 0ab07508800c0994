"""Learn amount class boundaries from the transaction data."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, ln, when

from ledgermill.functions.money import AMOUNT_CLASSES, amount_class, is_finite
from ledgermill.plans.ledger import clean_transactions
from ledgermill.workspace import materialize


def recalibrated_amount_classes(
    spark: SparkSession, data_dir: str, iterations: int = 15
) -> DataFrame:
    """Return each class's range and transaction count after k-means on the log of the positive amounts.

    Clusters are initialised from the fixed classes and keep their names; empty clusters are dropped permanently.
    The ledger is read once. Iterations run over its distinct amounts, weighted by frequency,
    and stop early when the centroids converge.
    """
    positive_df = clean_transactions(spark, data_dir).filter(
        (col("amount") > 0) & is_finite("amount")
    )
    amounts_df = materialize(
        positive_df.groupBy("amount").agg(
            count("*").alias("number"), ln("amount").alias("log")
        )
    )
    assignment, centroids = amount_class(), {}
    for _ in range(iterations):
        new_centroids = dict(
            amounts_df.groupBy(assignment)
            .agg(expr("sum(log * number) / sum(number)"))
            .collect()
        )
        if new_centroids == centroids:
            break
        assignment = _nearest_class(new_centroids)
        centroids = new_centroids
    return amounts_df.groupBy(assignment.alias("classifies")).agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("number").alias("number_of_transactions"),
    )


def _nearest_class(centroids: dict[str, float]) -> Column:
    """Return the class with the centroid nearest to ``log``, the lower on ties. Centroids ascend in class order."""
    ordered_classes = [name for name in AMOUNT_CLASSES if name in centroids]
    distances = {
        name: F.abs(col("log") - centroid) for name, centroid in centroids.items()
    }
    nearest = lit(ordered_classes[-1])
    for lower, higher in reversed(list(pairwise(ordered_classes))):
        nearest = when(distances[lower] <= distances[higher], lower).otherwise(nearest)
    return nearest
