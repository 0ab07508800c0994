"""A slowly changing dimension (SCD Type 2) that tracks each account's owner and type."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, lit, struct

from ledgermill.operators.cleaning import drop_incomplete
from ledgermill.operators.frames import stack
from ledgermill.sources.bank import Bank
from ledgermill.sources.versioned import VersionedTable
from ledgermill.workspace import resolve_output_folder

HISTORY_TABLE = "account_history"

_KEY_COLUMNS = ["account_id", "valid_from"]
_TRACKED_COLUMNS = ["customer_id", "account_type"]


def build_validity_intervals(extracts: DataFrame) -> DataFrame:
    """Collapse consecutive extracts in which an account has the same owner and type into one interval.

    ``valid_to`` is the start of the next interval, or null for the current one. An account missing from an
    extract keeps its previous values. Conflicting rows within an extract resolve to the smallest.
    """
    states = (
        drop_incomplete(extracts, ["account_id", *_TRACKED_COLUMNS])
        .groupBy("account_id", col("extract_date").alias("valid_from"))
        .agg(F.min(struct(*_TRACKED_COLUMNS)).alias("state"))
    )
    window = Window.partitionBy("account_id").orderBy("valid_from")
    changes = states.withColumn("before", lag("state").over(window)).filter(
        "state IS DISTINCT FROM before"
    )
    return changes.select(
        "account_id",
        "state.*",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def merge_extracts(
    history: VersionedTable, extracts: DataFrame, row_counts: dict[str, int]
) -> None:
    """Recompute the history from the earliest extract that is new or whose row count has changed.

    The table records the ``row_counts`` of each processed day, so the merge is idempotent but still picks up
    late-arriving rows. Only changed intervals are written.
    """
    processed_counts = history.commit().progress
    changed_days = [
        day for day, count in row_counts.items() if processed_counts.get(day) != count
    ]
    if not changed_days:
        return
    cutoff = lit(date.fromisoformat(min(changed_days)))
    stored = history.read()
    active = stored.filter(
        (col("valid_from") < cutoff)
        & (isnull("valid_to") | (col("valid_to") >= cutoff))
    )
    recent_extracts = extracts.filter(col("extract_date") >= cutoff)
    recomputed = build_validity_intervals(
        stack([active.withColumnRenamed("valid_from", "extract_date"), recent_extracts])
    )
    tombstones = stored.filter(col("valid_from") >= cutoff).select(*_KEY_COLUMNS)
    changes = stack([recomputed.exceptAll(active), tombstones])
    history.upsert(
        changes,
        _KEY_COLUMNS,
        delete_where="customer_id IS NULL",
        progress=processed_counts | row_counts,
    )


def account_history_intervals(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update the account history through the latest extract and return the table.

    The first run initializes the table from all earlier extracts; every run merges new and late-arriving data.
    """
    extracts = Bank(spark, data_dir).extracts
    row_counts = {
        day.isoformat(): count
        for day, count in extracts.groupBy("extract_date").count().collect()
    }
    history = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, target_dir)}/{HISTORY_TABLE}",
        layout="valid_from",
    )
    if not history.exists():
        initial_counts = {day: row_counts[day] for day in sorted(row_counts)[:-1]}
        in_initial_load = col("extract_date").isin(
            [date.fromisoformat(day) for day in initial_counts]
        )
        history.write(
            build_validity_intervals(extracts.filter(in_initial_load)),
            progress=initial_counts,
        )
    merge_extracts(history, extracts, row_counts)
    return history.read()
