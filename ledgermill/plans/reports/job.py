"""The monthly report job, which builds six report tables from three source datasets.

The transactions are scanned twice and never copied or cached. The first pass verifies that they are readable and
aggregates them into a summary that feeds five of the reports. The second classifies them row by row.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from ledgermill import schemas
from ledgermill.config import JobConfig, SourceConfig, TargetConfig
from ledgermill.functions.money import ClassThresholds, amount_class
from ledgermill.operators.cleaning import (
    ObservedCleaning,
    cleaning_counts,
    drop_incomplete,
)
from ledgermill.operators.frames import literal_table, stack
from ledgermill.plans.ledger import (
    SUM_COLUMNS,
    Ledger,
    convert_dates,
    log_cleaning_counts,
    transaction_aggregates,
    with_month,
)
from ledgermill.plans.reports import classes, monthly
from ledgermill.sources.datasets import (
    Outcome,
    RunFailed,
    run_per_table,
    read_dataset,
    write_reports,
)
from ledgermill.sources.formats import require_support
from ledgermill.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# The column of each report whose sum serves as its control total.
MEASURES = {
    monthly.WITHDRAWALS_TABLE: "total_withdraw",
    monthly.DEPOSITS_TABLE: "total_deposit",
    monthly.BALANCES_TABLE: "total_balance",
    monthly.AVERAGES_TABLE: "avg_transaction_amount",
    classes.CLASSIFIED_TABLE: "amount",
    classes.WEEKLY_TABLE: "number_of_transactions",
}

_ACCOUNT_MONTH_KEYS = ["account_id", "year_month"]
_DATE_CLASS_KEYS = ["transaction_date", "classifies"]


@dataclass(frozen=True)
class JobResult:
    """Result of a successful run: dropped row counts per dataset, and the output tables read back after writing."""

    dropped_rows: dict[str, int]
    tables: dict[str, DataFrame]

    def control_totals(self) -> DataFrame:
        """Return each table's row count and measure total, for reconciling one run with another."""
        return stack(
            df.agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                zeroifnull(F.sum(MEASURES[name])).cast("double").alias("measure_total"),
            )
            for name, df in self.tables.items()
        )


def run_report_job(spark: SparkSession, config: JobConfig) -> JobResult:
    """Read, clean, join and classify the sources, show the maximum amount per class, and write the six reports.

    Nothing is written unless all three sources have the declared columns and can be read in full. A failed
    report write doesn't stop the others. In the default ``overwrite`` mode the job is idempotent: rerunning
    after a successful or interrupted run produces the same tables.

    Raises:
        RunFailed: If any dataset can't be read or any report can't be written. Lists every failure.
    """
    require_support(spark, config.target.format)
    logger.info("report job started on %s", config.source.folder)
    sources = _read_validated_datasets(spark, config.source)
    outcomes = run_per_table(
        spark,
        "read",
        sources,
        lambda name: _load_dataset(sources[name], name, config.classes),
    )
    loaded = {outcome.name: outcome.result for outcome in outcomes}
    ledger = Ledger(
        loaded["transactions"].rows,
        loaded["accounts"].stored,
        loaded["customers"].stored,
    )
    summary = loaded["transactions"].stored
    monthly_totals = summary.filter("account_id IS NOT NULL").select(
        *_ACCOUNT_MONTH_KEYS, *SUM_COLUMNS
    )
    daily_totals = summary.filter("classifies IS NOT NULL").withColumnRenamed(
        "transaction_count", "number_of_transactions"
    )

    maxima = daily_totals.groupBy("classifies").agg(
        F.max("largest_amount").alias("max_trans_amount")
    )
    show_maxima = maxima.orderBy("max_trans_amount").show
    monthly_reports, _ = run_concurrently(
        spark, [partial(monthly.paired_reports, ledger, monthly_totals), show_maxima]
    )
    reports = {
        **monthly_reports,
        classes.CLASSIFIED_TABLE: classes.classify(ledger.transactions, config.classes),
        classes.WEEKLY_TABLE: classes.weekly_counts(daily_totals),
    }
    write_outcomes = write_reports(spark, reports, config.target)
    logger.info(
        "report job done: %d reports in %s", len(write_outcomes), config.target.folder
    )
    return JobResult(
        dropped_rows={name: dataset.dropped_rows for name, dataset in loaded.items()},
        tables={outcome.name: outcome.result for outcome in write_outcomes},
    )


def check_sources(spark: SparkSession, source: SourceConfig) -> DataFrame:
    """Read every dataset in full without writing anything, and report its row count or its error."""

    def count_rows(name: str) -> int:
        return cleaning_counts(read_dataset(spark, source, name)).first()["input_rows"]

    outcomes = _collect_outcomes(
        lambda: run_per_table(spark, "read", schemas.DATASETS, count_rows)
    )
    rows = [
        (
            outcome.name,
            "failed" if outcome.error else "read",
            outcome.result,
            outcome.error,
        )
        for outcome in outcomes
    ]
    return literal_table(
        spark, rows, "dataset string, status string, row_count bigint, error string"
    )


def write_with_status(
    spark: SparkSession, reports: Mapping[str, DataFrame], target: TargetConfig
) -> DataFrame:
    """Try to write every report, and return each one's row count (read back after writing) or its error.

    Wraps `write_reports` for callers that want a status table instead of an exception. If any write fails, the
    run is logged as failed.
    """
    rows = [
        (
            (outcome.name, "failed", None, outcome.error)
            if outcome.error
            else (outcome.name, "written", outcome.result.count(), None)
        )
        for outcome in _collect_outcomes(lambda: write_reports(spark, reports, target))
    ]
    return literal_table(
        spark, rows, "table_name string, status string, row_count bigint, error string"
    )


def _collect_outcomes(run: Callable[[], list[Outcome]]) -> list[Outcome]:
    try:
        return run()
    except RunFailed as exc:
        logger.error(
            "the run failed on %s",
            ", ".join(outcome.name for outcome in exc.outcomes if outcome.error),
        )
        return exc.outcomes


def _read_validated_datasets(
    spark: SparkSession, source: SourceConfig
) -> dict[str, DataFrame]:
    """Validate all datasets and return their lazy DataFrames, failing before anything is summarized or materialized.

    If one dataset fails validation, the others are still scanned in full so the error also reports any corrupt ones.
    """
    checks = _collect_outcomes(
        lambda: run_per_table(
            spark, "read", schemas.DATASETS, partial(read_dataset, spark, source)
        )
    )
    validated = {check.name: check.result for check in checks if not check.error}
    if len(validated) == len(checks):
        return validated

    def count_rows(name: str) -> int:
        counts = cleaning_counts(validated[name]).first().asDict()
        log_cleaning_counts(name, counts)
        return counts["input_rows"]

    reads = {
        read.name: read
        for read in _collect_outcomes(
            lambda: run_per_table(spark, "read", validated, count_rows)
        )
    }
    raise RunFailed([reads.get(check.name, check) for check in checks])


class _LoadedDataset(NamedTuple):
    """Result of a dataset's first pass: its complete rows, the materialized output, and the dropped row count."""

    rows: DataFrame
    stored: DataFrame
    dropped_rows: int


def _load_dataset(
    source: DataFrame, name: str, thresholds: ClassThresholds
) -> _LoadedDataset:
    """Read and clean one dataset. Accounts and customers are materialized in full, transactions as a summary."""
    cleaning = ObservedCleaning(source)
    cleaned = cleaning.kept
    materialized = materialize(
        _summarize(cleaned, thresholds)
        if name == "transactions"
        else convert_dates(cleaned)
    )
    counts = cleaning.counts()
    log_cleaning_counts(name, counts)
    return _LoadedDataset(drop_incomplete(source), materialized, counts["dropped_rows"])


def _summarize(transactions: DataFrame, thresholds: ClassThresholds) -> DataFrame:
    """Aggregate by (account, month) and by (date, class). Each grouping set's keys are null in the other's rows."""
    return (
        with_month(transactions)
        .withColumn("classifies", amount_class(thresholds))
        .groupingSets(
            [_ACCOUNT_MONTH_KEYS, _DATE_CLASS_KEYS],
            *_ACCOUNT_MONTH_KEYS,
            *_DATE_CLASS_KEYS
        )
        .agg(*transaction_aggregates(), F.max("amount").alias("largest_amount"))
    )
