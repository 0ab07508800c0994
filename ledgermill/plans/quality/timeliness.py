"""Measure the delivery latency of the transaction feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when

from ledgermill.plans.feed import filter_complete_deliveries
from ledgermill.plans.ledger import filter_valid_dates
from ledgermill.sources.bank import Bank


def feed_delay_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from transaction to delivery per source system, to help set the month-end close cutoff.

    ``median_days`` and ``p99_days`` are nearest-rank percentiles over complete deliveries with valid dates.
    ``after_month_end`` counts late arrivals that would have reopened a month closed on its last day.
    The percentiles are exact: they are computed from a histogram with one row per source and delay in days.
    """
    daily_counts = (
        filter_complete_deliveries(Bank(spark, data_dir).feed)
        .groupBy(
            "source_system",
            "transaction_date",
            col("sent_at").cast("date").alias("sent_on"),
        )
        .count()
    )
    histogram = (
        filter_valid_dates(daily_counts)
        .groupBy("source_system", datediff("sent_on", "day").alias("days"))
        .agg(
            F.sum("count").alias("deliveries"),
            expr("sum(if(sent_on > last_day(day), count, 0))").alias("late"),
        )
    )
    window = Window.partitionBy("source_system")
    cumulative = histogram.withColumns(
        {
            "covered": F.sum("deliveries").over(window.orderBy("days")),
            "total": F.sum("deliveries").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("covered") >= percent * col("total"), col("days")))

    return cumulative.groupBy("source_system").agg(
        F.sum("deliveries").alias("delivery_count"),
        percentile(50).alias("median_days"),
        percentile(99).alias("p99_days"),
        F.max("days").alias("max_days"),
        F.sum("late").alias("after_month_end"),
    )
