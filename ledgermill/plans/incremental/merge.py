"""Upsert new transactions and corrections from the feed into a ledger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from ledgermill.operators.cleaning import drop_incomplete
from ledgermill.operators.pruning import prefilter_by_keys
from ledgermill.operators.skew import skew_join
from ledgermill.plans.feed import (
    TRANSACTION_COLUMNS,
    filter_complete_deliveries,
    get_latest_deliveries,
)
from ledgermill.sources.bank import Bank
from ledgermill.sources.layouts import range_partition_expr
from ledgermill.sources.versioned import VersionedTable
from ledgermill.workspace import resolve_output_folder, scratch_tables

LEDGER_TABLE = "ledger"


def create_ledger(path: str, transactions: DataFrame) -> VersionedTable:
    """Write the complete transactions, range-partitioned by id, with null provenance columns for later merges."""
    ledger = VersionedTable(
        transactions.sparkSession,
        path,
        layout=range_partition_expr(transactions, "transaction_id"),
    )
    provenance = [
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "CAST(NULL AS bigint) AS delivery_id",
    ]
    ledger.write(
        drop_incomplete(transactions).selectExpr(
            "*", "'untouched' AS outcome", *provenance
        ),
        in_order=True,
    )
    return ledger


def merge_feed(ledger: VersionedTable, feed: DataFrame) -> None:
    """Upsert the latest delivery of each transaction in a single commit.

    A delivery is applied only if it is newer than the one that produced the stored row, so merges are
    idempotent and batches can be merged in any order. Only the id ranges that change are rewritten.
    """
    with scratch_tables(ledger.spark) as stage:
        latest = stage(
            get_latest_deliveries(
                filter_complete_deliveries(feed).drop("source_system")
            )
        )
        stored = (
            prefilter_by_keys(
                ledger.read(partitions=ledger.partitions_of(latest)),
                latest,
                "transaction_id",
            )
            .groupBy("transaction_id")
            .agg(
                F.max(struct("sent_at", "delivery_id")).alias("applied"),
                bool_or(col("outcome") != "inserted").alias("was_booked"),
            )
        )
        changes = (
            skew_join(latest, stored, "transaction_id", "left", hot_left=False)
            .filter("applied IS NULL OR struct(sent_at, delivery_id) > applied")
            .withColumn(
                "outcome", when(col("was_booked"), "updated").otherwise("inserted")
            )
        )
        ledger.upsert(changes.drop("applied", "was_booked"), ["transaction_id"])


def ledger_upsert_from_feed(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the ledger table, creating it on the first run, and return the ledger.

    ``outcome`` indicates whether a row is ``untouched``, ``updated`` by the feed or ``inserted`` from it.
    """
    bank = Bank(spark, data_dir)
    path = f"{resolve_output_folder(spark, target_dir)}/{LEDGER_TABLE}"
    ledger = VersionedTable(spark, path)
    if not ledger.exists():
        ledger = create_ledger(path, bank.transactions)
    merge_feed(ledger, bank.feed)
    return ledger.read().select(*TRANSACTION_COLUMNS, "outcome")
