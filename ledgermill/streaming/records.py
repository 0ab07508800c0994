"""Streaming jobs that classify and deduplicate transaction records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from ledgermill import schemas
from ledgermill.plans.feed import (
    TRANSACTION_COLUMNS,
    filter_complete_deliveries,
    incomplete_deliveries,
)
from ledgermill.plans.reports.classes import classify
from ledgermill.sources.formats import read_if_present, write_table
from ledgermill.streaming.runner import AVAILABLE_NOW, FeedStream, TriggerConfig

CLASSIFIED_TABLE = "classified_deliveries"
QUARANTINE_TABLE = "incomplete_deliveries"
DISTINCT_TABLE = "distinct_records"


def stream_classify_transactions(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append complete deliveries to a table with their month and amount class, and quarantine incomplete ones."""
    stream = FeedStream(spark, data_dir, target_dir, pace)
    classified = classify(
        filter_complete_deliveries(stream.deliveries).select(
            "delivery_id", *TRANSACTION_COLUMNS
        )
    )
    tables = stream.append(
        {
            CLASSIFIED_TABLE: classified,
            QUARANTINE_TABLE: incomplete_deliveries(stream.deliveries),
        }
    )
    return tables[CLASSIFIED_TABLE]


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate transaction records and append each to a table once, however often or late it is redelivered.

    A source stuck in a retry loop can flood the feed with one record, and streaming ``dropDuplicates``
    would shuffle all those duplicates to one task. An aggregation collapses them before the shuffle. It tracks
    each record's first and last micro-batch timestamps, which are equal only while the record is new.
    """
    stream = FeedStream(spark, data_dir, target_dir, pace, growing_state=True)
    table_path = stream.path(DISTINCT_TABLE)
    distinct_records = (
        filter_complete_deliveries(stream.deliveries)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*TRANSACTION_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def append_new_records(updates: DataFrame, batch_id: int) -> None:
        # Each micro-batch overwrites its own partition, so a replay doesn't create duplicates.
        write_table(
            updates.filter("is_new").select(*TRANSACTION_COLUMNS),
            f"{table_path}/batch_id={batch_id}",
        )

    writer = distinct_records.writeStream.outputMode("update").foreachBatch(
        append_new_records
    )
    stream.run({DISTINCT_TABLE: writer})
    return read_if_present(spark, table_path, schemas.TRANSACTIONS)
