"""Predict the risk that an active account becomes dormant."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from ledgermill.plans.ledger import (
    clean_transactions,
    filter_valid_dates,
    is_dated_before,
)
from ledgermill.workspace import materialize

logger = logging.getLogger(__name__)

# Lookback windows for the transaction count features, in months before the start of a quarter.
_LOOKBACK_MONTHS = (1, 3, 12)


def predict_account_dormancy(
    spark: SparkSession, data_dir: str, quarter_start: date = date(2024, 10, 1)
) -> DataFrame:
    """Score each account that was active in the last quarter by its ``risk`` of having no transactions in the next.

    A logistic regression is trained on features and labels from one quarter earlier, which are known
    by ``quarter_start``. Later transactions determine only the ``went_quiet`` label, which is used to
    log the ROC AUC of the risk scores.
    """
    start = lit(quarter_start)
    before_lookback = is_dated_before(
        quarter_start - timedelta(days=31 * (3 + max(_LOOKBACK_MONTHS)))
    )
    transactions = filter_valid_dates(
        clean_transactions(spark, data_dir).filter(~before_lookback)
    )
    accounts = materialize(
        transactions.groupBy("account_id").agg(
            _features_and_label(add_months(start, -3)).alias("past"),
            _features_and_label(start).alias("next"),
        )
    )
    risk = _fit_risk_model(accounts.select("past.*").filter("was_active"))
    active_accounts = accounts.select("account_id", "next.*").filter("was_active")
    predictions = active_accounts.select("account_id", "went_quiet", risk.alias("risk"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(
        predictions.selectExpr("risk", "double(went_quiet) AS label")
    )
    logger.info("dormancy risk: area under the ROC curve %.3f", auc)
    return predictions


def _features_and_label(start: Column) -> Column:
    """Aggregate an account's features before ``start`` and its dormancy label for the quarter beginning on that date."""
    day = col("day")

    def count_transactions(start_month: int, end_month: int) -> Column:
        return count_if(
            (day >= add_months(start, start_month))
            & (day < add_months(start, end_month))
        )

    days_inactive = datediff(start, F.max(when(day < start, day)))
    counts = [count_transactions(-months, 0) for months in _LOOKBACK_MONTHS]
    return struct(
        (count_transactions(-3, 0) > 0).alias("was_active"),
        array(*map(log1p, [days_inactive, *counts])).alias("features"),
        (count_transactions(0, 3) == 0).alias("went_quiet"),
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return the risk as an expression over ``features``, or a constant if either class is missing."""
    dormant_count, total_count = examples.agg(
        count_if("went_quiet"), count("*")
    ).first()
    if dormant_count in (0, total_count):
        return lit((dormant_count + 1) / (total_count + 2))
    training_data = examples.select(
        array_to_vector("features").alias("features"),
        expr("double(went_quiet) AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-3).fit(training_data)
    # Round the coefficients for reproducibility: their last digits depend on task completion order.
    terms = (
        round(float(weight), 6) * col("features")[index]
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))
