"""Daily append loads of classified deliveries, with a quarantine table for incomplete ones.

Both tables are partitioned by ``load_date``, the date a delivery was sent.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledgermill.operators.compare import multiset_difference
from ledgermill.operators.frames import stack
from ledgermill.operators.pruning import anti_join_by_keys
from ledgermill.plans.feed import filter_complete_deliveries, incomplete_deliveries
from ledgermill.plans.reports.classes import classify
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import append_to_partitions, read_if_present
from ledgermill.workspace import resolve_output_folder, run_concurrently

logger = logging.getLogger(__name__)

DAILY_TABLE = "daily_transactions"
QUARANTINE_TABLE = "daily_quarantine"


def daily_append_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load pending days into the daily table and return a summary per day and amount class.

    The backlog and the latest day are loaded as separate batches. The latest day may still be receiving
    deliveries, so it is loaded again at the end. ``late_count`` counts transactions dated before the day
    they were sent.
    """
    bank = Bank(spark, data_dir)
    folder = resolve_output_folder(spark, target_dir)
    days = find_pending_days(bank.feed, folder)
    backlog, latest = days[:-1], days[-1:]
    for batch in (backlog, latest, latest):
        load_days(bank.feed, folder, batch)
    per_day_and_class = _read_target_tables(bank.feed, folder)[DAILY_TABLE].groupBy(
        "load_date", "classifies"
    )
    return per_day_and_class.agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("amount_total"),
        count_if(col("transaction_date").cast("date") < col("load_date")).alias(
            "late_count"
        ),
    )


def find_pending_days(feed: DataFrame, target_dir: str) -> list[date]:
    """Return days with more deliveries than stored rows, due to new data, interrupted loads or late arrivals."""
    stored = stack(
        df.select("load_date") for df in _read_target_tables(feed, target_dir).values()
    )
    counts = multiset_difference(
        _with_load_date(feed).select("load_date"), stored, ("delivered", "stored")
    )
    return sorted(
        row.load_date for row in counts.filter("delivered > stored").collect()
    )


def load_days(feed: DataFrame, target_dir: str, days: Sequence[date]) -> None:
    """Append the deliveries for the given days that have not been loaded yet.

    Existing files are never rewritten, so a late delivery only requires reading the ids stored for its day.
    The load is idempotent: rerunning it, even after an interruption, adds no duplicates.
    """
    if not days:
        return
    # Filter on the raw column so that predicate pushdown can skip files from earlier days.
    recent = feed.filter(col("sent_at") >= lit(min(days)).cast("timestamp_ntz"))
    stored = _read_target_tables(feed, target_dir)
    in_batch = col("load_date").isin(*days)

    def append_new_rows(name: str, df: DataFrame) -> None:
        new_rows = anti_join_by_keys(
            df.filter(in_batch), stored[name].filter(in_batch), ["delivery_id"]
        )
        append_to_partitions(new_rows, f"{target_dir}/{name}", "load_date")

    run_concurrently(
        feed.sparkSession,
        [partial(append_new_rows, *table) for table in _rows_by_table(recent).items()],
    )
    logger.info(
        "loaded %d days from %s to %s into %s",
        len(days),
        min(days),
        max(days),
        target_dir,
    )


def _with_load_date(feed: DataFrame) -> DataFrame:
    return feed.withColumn("load_date", col("sent_at").cast("date"))


def _rows_by_table(feed: DataFrame) -> dict[str, DataFrame]:
    deliveries = _with_load_date(feed)
    return {
        DAILY_TABLE: classify(filter_complete_deliveries(deliveries)),
        QUARANTINE_TABLE: incomplete_deliveries(deliveries),
    }


def _read_target_tables(feed: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    tables = _rows_by_table(feed).items()
    return {
        name: read_if_present(feed.sparkSession, f"{target_dir}/{name}", df.schema)
        for name, df in tables
    }
