"""Detect bursts of account activity by sessionizing the feed.

A session is a sequence of an account's deliveries with no gap longer than 30 minutes, and a burst is a
session with at least three deliveries. A late delivery can extend a session or merge two, regardless of age.

Without a watermark, Spark's session windows would re-emit every session in each micro-batch and sort a
hot account's deliveries in one task. Instead, each micro-batch is pre-aggregated into tumbling windows as
long as the session gap, so a window never spans two sessions. The resulting rows, at most 48 per account
and day, are merged into a table.

That table splits sessions at midnight and is partitioned by day, so a micro-batch reads and writes only the
partitions it has deliveries for. The few partial sessions near midnight are merged when bursts are read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from ledgermill.functions.money import is_high
from ledgermill.operators.frames import stack
from ledgermill.operators.pruning import split_by_keys
from ledgermill.plans.feed import filter_complete_deliveries
from ledgermill.sources.versioned import VersionedTable
from ledgermill.streaming.runner import AVAILABLE_NOW, FeedStream, TriggerConfig
from ledgermill.workspace import scratch_tables

SESSIONS_TABLE = "daily_sessions"

SESSION_GAP = "30 minutes"
MIN_BURST_DELIVERIES = 3

_SESSION_SCHEMA = "account_id string, first_sent timestamp_ntz, last_sent timestamp_ntz, delivery_count bigint, high_count bigint"


def stream_account_bursts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect bursts: three or more deliveries on an account, each within 30 minutes of the previous one.

    Each burst includes its first and last timestamps, delivery count and high-amount count. It is
    reported as soon as it has three deliveries, and may grow afterwards.
    """
    stream = FeedStream(spark, data_dir, target_dir, pace)
    sessions = stream.table(SESSIONS_TABLE, layout="CAST(first_sent AS date)")
    deliveries = filter_complete_deliveries(stream.deliveries).select(
        "account_id", "sent_at", "amount"
    )
    stream.run(
        {
            SESSIONS_TABLE: deliveries.writeStream.foreachBatch(
                partial(_merge_batch, sessions)
            )
        }
    )

    daily_sessions = stream.contents(sessions, _SESSION_SCHEMA)
    gap = expr(f"INTERVAL {SESSION_GAP}")
    is_within_day = (col("first_sent") - gap).cast("date") == (
        col("last_sent") + gap
    ).cast("date")
    full_sessions = daily_sessions.filter(is_within_day).unionByName(
        _merge_sessions(daily_sessions.filter(~is_within_day))
    )
    return full_sessions.filter(col("delivery_count") >= MIN_BURST_DELIVERIES)


def _merge_batch(
    sessions: VersionedTable, deliveries: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch into the stored sessions by account and day, skipping batches already committed."""
    if sessions.has_reached(batch_id):
        return
    day = expr(sessions.layout)
    windows = _aggregate_time_windows(deliveries).withColumn("day", day)
    if not sessions.exists():
        sessions.write(_merge_sessions(windows, "day"), progress=batch_id)
        return
    with scratch_tables(sessions.spark) as materialize:
        windows = materialize(windows)
        partitions = sessions.partitions_of(windows)
        existing = sessions.read(partitions=partitions).withColumn("day", day)
        affected, unaffected = split_by_keys(existing, windows, ["account_id", "day"])
        merged = _merge_sessions(stack([windows, affected]), "day")
        sessions.replace(
            partitions, unaffected.drop("day").unionByName(merged), progress=batch_id
        )


def _aggregate_time_windows(deliveries: DataFrame) -> DataFrame:
    windows = deliveries.groupBy("account_id", window("sent_at", SESSION_GAP)).agg(
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        count("*").alias("delivery_count"),
        count_if(is_high()).alias("high_count"),
    )
    return windows.drop("window")


def _merge_sessions(intervals: DataFrame, *group_columns: str) -> DataFrame:
    """Merge each account's intervals that overlap or are at most `SESSION_GAP` apart.

    Intervals with different values in ``group_columns`` are never merged.
    """
    window_spec = Window.partitionBy("account_id", *group_columns).orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = intervals.withColumn(
        "is_start", col("first_sent") > previous_end + expr(f"INTERVAL {SESSION_GAP}")
    )
    with_session_id = with_start_flag.withColumn(
        "session", count_if("is_start").over(window_spec)
    )
    sessions = with_session_id.groupBy("account_id", *group_columns, "session").agg(
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("delivery_count").alias("delivery_count"),
        F.sum("high_count").alias("high_count"),
    )
    return sessions.select(
        "account_id", "first_sent", "last_sent", "delivery_count", "high_count"
    )
