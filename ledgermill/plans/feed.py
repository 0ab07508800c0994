"""Validation and deduplication rules for the transaction feed, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ledgermill import schemas
from ledgermill.operators.cleaning import drop_incomplete, incomplete_rows

# The transaction payload columns, excluding delivery metadata.
TRANSACTION_COLUMNS = schemas.TRANSACTIONS.names


def filter_complete_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with no missing values in their transaction columns."""
    return drop_incomplete(feed, TRANSACTION_COLUMNS)


def incomplete_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with missing transaction values, along with the names of the affected columns."""
    return incomplete_rows(feed, TRANSACTION_COLUMNS)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per ``transaction_id`` by ``sent_at``, breaking ties by highest ``delivery_id``.

    Uses an aggregation rather than a ranking window, so each task shuffles only one candidate per id.
    """
    order_columns = ["sent_at", "delivery_id"]
    value_columns = [
        name
        for name in deliveries.columns
        if name not in ("transaction_id", *order_columns)
    ]
    latest = deliveries.groupBy("transaction_id").agg(
        F.max(struct(*order_columns, *value_columns)).alias("winner")
    )
    return latest.select("transaction_id", "winner.*")
