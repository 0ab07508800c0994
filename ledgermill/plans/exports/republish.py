"""Atomically overwrite a published report without disrupting readers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermill.operators.frames import stack
from ledgermill.plans.ledger import Ledger, read_clean_ledger, is_dated_before
from ledgermill.plans.reports.monthly import DEPOSITS_TABLE, deposit_report
from ledgermill.sources.versioned import VersionedTable
from ledgermill.workspace import resolve_output_folder


def versioned_report_overwrite(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    interim_until: date = date(2024, 7, 16),
) -> DataFrame:
    """Publish an interim deposit report, overwrite it with the full report, and return both by ``table_version``.

    The interim report covers dates before ``interim_until``; the full report covers all valid dates. Each is a
    single atomic commit to the same `VersionedTable`, and both versions are read after the second commit.
    """
    ledger = read_clean_ledger(spark, data_dir)
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, target_dir)}/{DEPOSITS_TABLE}",
        statistics=True,
    )
    for transactions in (
        ledger.transactions.filter(is_dated_before(interim_until)),
        ledger.transactions,
    ):
        report = deposit_report(Ledger(transactions, ledger.accounts, ledger.customers))
        table.write(report.filter("year_month IS NOT NULL"))
    latest = table.commit().version
    return stack(
        table.read(version).select(lit(version).alias("table_version"), "*")
        for version in (latest - 1, latest)
    )
