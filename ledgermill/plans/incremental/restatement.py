"""Report how the feed changes previously published totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, zeroifnull

from ledgermill.functions.money import DEPOSIT, WITHDRAWAL, has_type, round_to_cents
from ledgermill.operators.frames import stack
from ledgermill.operators.pruning import split_by_keys
from ledgermill.operators.skew import skew_join
from ledgermill.plans.feed import (
    TRANSACTION_COLUMNS,
    filter_complete_deliveries,
    get_latest_deliveries,
)
from ledgermill.plans.ledger import read_clean_ledger, with_month
from ledgermill.sources.bank import Bank
from ledgermill.workspace import materialize

_GROUP_KEYS = ["account_id", "year_month", "transaction_type"]


def restated_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of published totals that the feed changes, per account, month and type.

    A month is published if any account has a total for it from the ledger alone. A total with no rows is null
    and is treated as 0 in ``difference``. Old and new totals are computed in one aggregation, and only the
    ledger rows that the feed may correct are shuffled before it.
    """
    ledger = read_clean_ledger(spark, data_dir)
    latest = materialize(
        get_latest_deliveries(
            filter_complete_deliveries(Bank(spark, data_dir).feed)
        ).select(*TRANSACTION_COLUMNS)
    )
    candidates, unaffected = split_by_keys(
        ledger.of_type(DEPOSIT, WITHDRAWAL), latest, ["transaction_id"]
    )
    flagged = skew_join(
        candidates,
        latest.selectExpr("transaction_id", "false AS is_new"),
        "transaction_id",
        "left",
    )
    feed_rows = latest.filter(has_type(DEPOSIT, WITHDRAWAL)).withColumn(
        "is_old", lit(False)
    )
    combined = with_month(stack([unaffected, flagged, feed_rows])).fillna(
        True, ["is_old", "is_new"]
    )

    def scale_total(name: str) -> Column:
        return round_to_cents(col(name) * col("copies")).alias(name)

    sums = combined.groupBy(*_GROUP_KEYS).agg(
        expr("sum(if(is_old, amount, NULL)) AS old_total"),
        expr("sum(if(is_new, amount, NULL)) AS new_total"),
    )
    difference = round_to_cents(
        (zeroifnull("new_total") - zeroifnull("old_total")) * col("copies")
    ).alias("difference")
    totals = materialize(
        ledger.with_owners(sums).select(
            *_GROUP_KEYS, scale_total("old_total"), scale_total("new_total"), difference
        )
    )
    published_months = (
        totals.filter("old_total IS NOT NULL")
        .selectExpr("year_month AS published")
        .distinct()
    )
    changed = totals.filter("old_total IS DISTINCT FROM new_total")
    return changed.join(
        broadcast(published_months), expr("year_month <=> published"), "left_semi"
    )
