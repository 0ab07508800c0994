"""Audit missing and invalid values and how cleaning handles them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.functions.dates import parse_date
from ledgermill.operators.cleaning import (
    cleaning_counts,
    drop_incomplete,
    incomplete_rows,
    missing_to_null,
)
from ledgermill.operators.distinct_counts import value_counts
from ledgermill.operators.frames import stack
from ledgermill.plans.ledger import read_clean_ledger, read_raw_ledger
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import publish
from ledgermill.workspace import resolve_output_folder, run_concurrently

CLEAN_TABLE = "clean_transactions"
QUARANTINE_TABLE = "incomplete_transactions"


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops and keeps per dataset. Malformed dates don't count as missing values."""
    datasets = read_raw_ledger(spark, data_dir)._asdict()
    return stack(
        cleaning_counts(df).select(lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )


def missing_cells_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with NaN and missing-value placeholders replaced by null."""
    return missing_to_null(Bank(spark, data_dir).transactions)


def incomplete_row_quarantine(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split the transactions into a clean table and a quarantine table, write both, and return the quarantine.

    Each quarantined row lists the columns with missing values.
    """
    transactions = Bank(spark, data_dir).transactions
    folder = resolve_output_folder(spark, target_dir)
    quarantine, _ = run_concurrently(
        spark,
        [
            partial(
                publish, incomplete_rows(transactions), f"{folder}/{QUARANTINE_TABLE}"
            ),
            partial(publish, drop_incomplete(transactions), f"{folder}/{CLEAN_TABLE}"),
        ],
    )
    return quarantine


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value count and exact distinct count for each column of the three datasets.

    Each column is scanned separately, which costs nothing extra in a columnar format. Multiple distinct
    counts in one aggregation would expand every shuffled value to a full-width row.
    """
    datasets = {
        name: missing_to_null(df)
        for name, df in read_raw_ledger(spark, data_dir)._asdict().items()
    }
    profiles = (
        value_counts(df, column).select(
            lit(dataset).alias("dataset"), lit(column).alias("column_name"), "*"
        )
        for dataset, df in datasets.items()
        for column in df.columns
    )
    return stack(profiles).withColumnRenamed("null_count", "missing_count")


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per date string that passes cleaning but fails to parse, and so is null in the reports."""
    ledger = read_clean_ledger(spark, data_dir)
    dates = stack(
        [
            ledger.transactions.selectExpr(
                "'transactions' AS dataset", "transaction_date AS date_text"
            ),
            ledger.customers.selectExpr(
                "'customers' AS dataset", "join_date AS date_text"
            ),
        ]
    )
    counts = dates.groupBy("dataset", "date_text").agg(count("*").alias("row_count"))
    return (
        counts.withColumn("day", with_pushdown_barrier(parse_date("date_text")))
        .filter("day IS NULL")
        .drop("day")
    )
