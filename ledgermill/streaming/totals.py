"""Streaming aggregations over the feed.

Spark keeps each group's running aggregate in state and emits the updated groups in each micro-batch.
These are upserted into a table, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from ledgermill.functions.dates import hour_start, parse_date
from ledgermill.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    amount_class,
    flow_totals,
    has_type,
)
from ledgermill.operators.cleaning import is_complete
from ledgermill.operators.skew import skew_join
from ledgermill.plans.feed import TRANSACTION_COLUMNS, filter_complete_deliveries
from ledgermill.plans.ledger import read_clean_ledger, with_month
from ledgermill.plans.reports.classes import classify, report_week
from ledgermill.streaming.runner import AVAILABLE_NOW, FeedStream, TriggerConfig
from ledgermill.workspace import materialize


def _upsert_aggregate(
    stream: FeedStream,
    table_name: str,
    aggregate: DataFrame,
    keys: Sequence[str],
    layout: str | None = None,
    *,
    finish: Callable[[DataFrame], DataFrame] = lambda updates: updates,
) -> DataFrame:
    """Apply ``finish`` to the updated rows of ``aggregate``, upsert them into ``table_name``, and return the table."""
    table = stream.table(table_name, layout)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.upsert(finish(updates), keys)
    )
    stream.run({table_name: writer})
    return stream.contents(table, aggregate.schema)


def stream_monthly_account_totals(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly deposit and withdrawal totals for each account with a known customer.

    Every complete delivery is included. Only the updated totals are joined to the accounts, not the
    individual deliveries, so a hot account contributes one row per month to the join.
    """
    stream = FeedStream(spark, data_dir, target_dir, pace, growing_state=True)
    owners = materialize(
        read_clean_ledger(spark, data_dir).owners().filter("copies > 0")
    )
    keys = ["account_id", "year_month"]
    cash_flows = with_month(
        filter_complete_deliveries(stream.deliveries).filter(
            has_type(DEPOSIT, WITHDRAWAL)
        )
    )

    def join_owners(updates: DataFrame) -> DataFrame:
        return skew_join(updates, owners, "account_id", hot_left=False).selectExpr(
            *keys,
            "total_deposit * copies AS total_deposit",
            "total_withdraw * copies AS total_withdraw",
        )

    totals = cash_flows.groupBy(*keys).agg(*flow_totals())
    return _upsert_aggregate(
        stream, "live_monthly_totals", totals, keys, "year_month", finish=join_owners
    )


def stream_weekly_class_counts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count of complete deliveries per month, week and amount class."""
    stream = FeedStream(spark, data_dir, target_dir, pace)
    grouped = classify(filter_complete_deliveries(stream.deliveries)).groupBy(
        *report_week(), "classifies"
    )
    counts = grouped.agg(count("*").alias("number_of_transactions"))
    return _upsert_aggregate(
        stream,
        "live_weekly_counts",
        counts,
        ["year_month", "week_number", "classifies"],
    )


def stream_largest_per_class(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the delivery with the largest amount in each class, breaking ties by the lowest delivery ID."""
    stream = FeedStream(spark, data_dir, target_dir, pace)
    sort_key = struct(
        (-col("amount")).alias("order"), "delivery_id", "transaction_id", "account_id"
    )
    largest_per_class = (
        filter_complete_deliveries(stream.deliveries)
        .groupBy(amount_class().alias("classifies"))
        .agg(F.min(sort_key).alias("leader"))
        .selectExpr("classifies", "-leader.order AS max_trans_amount", "leader.*")
        .drop("order")
    )
    return _upsert_aggregate(stream, "live_largest", largest_per_class, ["classifies"])


def stream_hourly_source_quality(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count total deliveries, incomplete ones, and complete ones with invalid dates, per source and hour."""
    stream = FeedStream(spark, data_dir, target_dir, pace)
    is_complete_row = is_complete(stream.deliveries, TRANSACTION_COLUMNS)
    hourly_metrics = stream.deliveries.groupBy(
        "source_system", hour_start("sent_at").alias("hour_start")
    ).agg(
        count("*").alias("delivered_rows"),
        count_if(~is_complete_row).alias("dropped_rows"),
        count_if(is_complete_row & parse_date("transaction_date").isNull()).alias(
            "bad_date_rows"
        ),
    )
    return _upsert_aggregate(
        stream,
        "live_source_quality",
        hourly_metrics,
        ["source_system", "hour_start"],
        "year(hour_start)",
    )
