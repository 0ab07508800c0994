"""Side effects of the ingest and export jobs: table writes, logging and validation."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgermill.operators.compare import CheckFailed
from ledgermill.plans.exports import acceptance
from ledgermill.plans.exports.acceptance import verified_account_join_export
from ledgermill.plans.exports.republish import versioned_report_overwrite
from ledgermill.plans.ingest.office_files import (
    csv_transactions_ingest,
    office_files_monthly_totals,
)
from ledgermill.plans.quality.completeness import incomplete_row_quarantine
from ledgermill.sources.versioned import VersionedTable
from tests.support import query_duckdb, assert_rows, write_bank_tables

TRANSACTION = (1, "acc_1", "2024-01-05", 5.0, "deposit")
ACCOUNT = ("acc_1", "cust_1", "checking", 10.0)


def test_each_record_is_loaded_or_quarantined_exactly_once_after_rerun(
    spark, odd_bank, tmp_path
):
    for _ in range(2):
        loaded_df = csv_transactions_ingest(spark, odd_bank, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "transactions_quarantine"))
    expected = query_duckdb(
        odd_bank,
        "SELECT line_id, reason FROM screened_lines WHERE dataset = 'transactions'",
    )
    assert_rows(
        quarantined_df.unionByName(loaded_df, allowMissingColumns=True).select(
            "line_id", "reason"
        ),
        expected,
    )


def test_office_totals_log_rejected_files_and_dropped_records(spark, odd_bank, log):
    office_files_monthly_totals(spark, odd_bank)
    [(dropped_count,)] = query_duckdb(
        odd_bank,
        "SELECT count(*) FROM screened_lines WHERE dataset = 'accounts' AND (reason NOT NULL OR list_count(cells) < 4)",
    )
    assert f"accounts: rejected 5 files, dropped {dropped_count} records" in log.text


def test_clean_table_contains_non_quarantined_rows(spark, odd_bank, tmp_path):
    incomplete_row_quarantine(spark, odd_bank, str(tmp_path))
    expected = query_duckdb(
        odd_bank, "FROM nulled_transactions WHERE COLUMNS(*) IS NOT NULL"
    )
    assert_rows(spark.read.parquet(str(tmp_path / "clean_transactions")), expected)


def test_verified_export_rejects_empty_input(spark, tmp_path):
    with pytest.raises(CheckFailed, match="bank_accounts is empty"):
        verified_account_join_export(
            spark, write_bank_tables(tmp_path, bank_transactions=[TRANSACTION])
        )


def test_verified_export_rejects_reordered_columns(spark, tmp_path):
    data_dir = write_bank_tables(
        tmp_path, bank_transactions=[TRANSACTION], bank_accounts=[ACCOUNT]
    )
    (file,) = Path(data_dir, "bank_accounts.parquet").iterdir()
    pq.write_table(pq.read_table(file).select([1, 0, 2, 3]), file)
    with pytest.raises(CheckFailed, match="bank_accounts has columns"):
        verified_account_join_export(spark, data_dir)


def test_verified_export_fails_when_sink_drops_duplicate_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(acceptance, "publish", lambda df, *_: df.distinct())
    data_dir = write_bank_tables(
        tmp_path, bank_transactions=[TRANSACTION] * 2, bank_accounts=[ACCOUNT]
    )
    with pytest.raises(CheckFailed, match="expected_count=2, actual_count=1"):
        verified_account_join_export(spark, data_dir)


def test_report_overwrite_records_both_versions_in_commit_history(
    spark, odd_bank, tmp_path
):
    versions_df = versioned_report_overwrite(spark, odd_bank, str(tmp_path))
    history = VersionedTable(spark, str(tmp_path / "totalWithDeposit")).history()
    max_deposits = [
        (commit.version, commit.columns["total_deposit"]["max"]) for commit in history
    ]
    assert_rows(versions_df.groupBy("table_version").max("total_deposit"), max_deposits)
    assert_rows(
        versions_df.groupBy("table_version").count(),
        [(commit.version, commit.row_count) for commit in history],
    )
