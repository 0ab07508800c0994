"""Forecast next month's deposits per account."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    when,
)

from ledgermill.functions.dates import month_index
from ledgermill.functions.money import (
    DEPOSIT,
    has_type,
    is_finite,
    log_magnitude,
    round_to_cents,
)
from ledgermill.plans.ledger import clean_transactions, filter_valid_dates
from ledgermill.workspace import materialize

logger = logging.getLogger(__name__)

# Candidate window lengths in months, and the number of past months used to backtest them.
_WINDOWS = (1, 3, 5, 7, 9)
_BACKTEST_MONTHS = 3


def forecast_monthly_deposits(
    spark: SparkSession, data_dir: str, month: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast the deposit total in ``month`` for each account with an earlier deposit.

    The forecast is the median of the account's recent monthly totals, which is robust to a missed salary or a
    one-off large deposit and is 0 for an account that rarely deposits. The window length is selected by
    backtesting on the preceding months. The error is logged alongside that of a naive last-month baseline.
    """
    accounts = materialize(_monthly_totals(clean_transactions(spark, data_dir), month))
    window = _select_best_window(accounts)
    forecasts = accounts.select(
        "account_id",
        expr("totals[1] AS last_month_deposit"),
        expr("totals[0] AS actual_deposit"),
        _forecast(lit(0), window).alias("forecast_deposit"),
    )
    prediction_cols = ("forecast_deposit", "last_month_deposit")
    errors = forecasts.agg(
        *(_mean_forecast_error(name, "actual_deposit") for name in prediction_cols)
    ).first()
    logger.info(
        "deposit forecast from %d months: mean log error %s, against %s for last month",
        window,
        *errors,
    )
    return forecasts


def _monthly_totals(transactions: DataFrame, month: date) -> DataFrame:
    """Return each account's monthly deposit ``totals`` as an array in reverse chronological order from ``month``."""
    months_back = month_index(lit(month)) - month_index("day")
    deposits = filter_valid_dates(transactions.filter(has_type(DEPOSIT))).withColumn(
        "back", months_back
    )
    lags = range(1 + _BACKTEST_MONTHS + max(_WINDOWS))
    totals = array(
        *(round_to_cents(expr(f"sum(if(back = {lag}, amount, 0))")) for lag in lags)
    )
    accounts = deposits.groupBy("account_id").agg(
        totals.alias("totals"), F.max("back").alias("oldest")
    )
    return accounts.filter("oldest > 0").drop("oldest")


def _forecast(lag: Column, window: int) -> Column:
    """Forecast ``totals[lag]`` as the median of the preceding ``window`` months."""
    median = sort_array(F.slice("totals", lag + 2, window))[window // 2]
    return when(is_finite(median), median).otherwise(0.0)


def _mean_forecast_error(predicted: Column | str, actual: Column | str) -> Column:
    error = F.abs(log_magnitude(predicted) - log_magnitude(actual))
    return avg(when(is_finite(error), error))


def _select_best_window(accounts: DataFrame) -> int:
    backtest = accounts.withColumn(
        "back", explode(sequence(lit(1), lit(_BACKTEST_MONTHS)))
    )
    lag = col("back")
    errors = backtest.agg(
        *(
            _mean_forecast_error(_forecast(lag, window), col("totals")[lag])
            for window in _WINDOWS
        )
    ).first()
    return min(zip(_WINDOWS, errors), key=lambda result: result[1] or 0.0)[0]
