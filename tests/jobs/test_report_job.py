from datetime import datetime

import pytest
from pyspark.sql.functions import contains, lit

from ledgermill import schemas, workspace
from ledgermill.config import JobConfig, SourceConfig, TargetConfig
from ledgermill.functions.money import ClassThresholds
from ledgermill.plans.ledger import read_raw_ledger
from ledgermill.plans.reports.job import (
    MEASURES,
    check_sources,
    run_report_job,
    write_with_status,
)
from ledgermill.plans.reports.monthly import monthly_withdrawals
from ledgermill.sources.datasets import RunFailed, write_reports
from ledgermill.sources.formats import read_table, write_table
from tests.small_sources import FILES, write_sources
from tests.support import (
    query_duckdb,
    assert_matches_sql_definition,
    assert_rows,
    with_executor_failure,
)

# acc_2 is duplicated, so it counts twice. acc_3 has no balance, and the owner of acc_4 has no join date.
EXPECTED = {
    "totalWithdrawal": [("acc_1", "2023-01", 20.0), ("acc_2", "2024-07", 60.0)],
    "totalWithDeposit": [("acc_1", "2024-07", 1500.01), ("acc_2", None, 20.0)],
    "totalBalance": [
        ("checking", "2024-07", 201.0),
        ("checking", "2023-01", 100.5),
        ("savings", "2024-07", 80.0),
        ("savings", None, 80.0),
    ],
    "avgTransactionAmount": [("cust_1", 506.67), ("cust_2", 20.0)],
    "enrichedClassifiedTransaction": [
        (1, "acc_1", datetime(2024, 7, 5), 500.0, "deposit", "2024-07", "medium"),
        (2, "acc_1", datetime(2024, 7, 28), 1000.01, "deposit", "2024-07", "high"),
        (3, "acc_1", datetime(2023, 1, 2), 20.0, "withdrawal", "2023-01", "low"),
        (4, "acc_2", datetime(2024, 7, 5), 30.0, "withdrawal", "2024-07", "low"),
        (5, "acc_2", None, 10.0, "deposit", None, "low"),
        (6, "acc_3", datetime(2024, 7, 5), 5000.0, "deposit", "2024-07", "high"),
        (7, "acc_4", datetime(2024, 7, 6), 1.0, "fee", "2024-07", "low"),
    ],
    "enrichedTransactionCountPerWeek": [
        ("2024-07", 1, "low", 2),
        ("2024-07", 1, "medium", 1),
        ("2024-07", 1, "high", 1),
        ("2024-07", 4, "high", 1),
        ("2023-01", -50, "low", 1),
        (None, None, "low", 1),
    ],
}


def assert_expected_tables(tables: dict) -> None:
    assert list(tables) == list(EXPECTED)
    for name, rows in EXPECTED.items():
        assert_rows(tables[name], rows)


def test_report_job_produces_expected_tables(spark, tmp_path, log, capsys):
    config = JobConfig(
        SourceConfig(write_sources(tmp_path / "in")),
        TargetConfig(str(tmp_path / "out")),
    )
    result = run_report_job(spark, config)
    assert_expected_tables(result.tables)
    assert result.dropped_rows == {"transactions": 3, "accounts": 1, "customers": 1}
    assert "transactions: dropped 3 of 10 rows" in log.text
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|low|30.0|\n|medium|500.0|\n|high|5000.0|" in stdout


def test_failed_write_does_not_block_other_tables_and_rerun_recovers(spark, tmp_path):
    target = tmp_path / "out"
    target.mkdir()
    conflicting_file = target / "totalWithDeposit"
    conflicting_file.write_text("a file where the table belongs")
    config = JobConfig(
        SourceConfig(write_sources(tmp_path / "in")),
        TargetConfig(str(target), "versioned", parallel_writes=1),
    )
    with pytest.raises(RunFailed, match="could not write totalWithDeposit") as exc_info:
        run_report_job(spark, config)
    assert [
        (outcome.name, bool(outcome.error)) for outcome in exc_info.value.outcomes
    ] == [(name, name == "totalWithDeposit") for name in MEASURES]
    conflicting_file.unlink()
    assert_expected_tables(run_report_job(spark, config).tables)


def test_uses_configured_format_write_mode_and_thresholds(spark, tmp_path):
    target = TargetConfig(str(tmp_path / "out"), "json", "append")
    config = JobConfig(
        SourceConfig(write_sources(tmp_path / "in")), target, ClassThresholds(10, 20)
    )
    run_report_job(spark, config)
    tables = run_report_job(spark, config).tables
    expected = [("low", 2), ("medium", 4), ("high", 8)]
    assert_rows(
        tables["enrichedClassifiedTransaction"].groupBy("classifies").count(), expected
    )
    assert_rows(
        tables["enrichedTransactionCountPerWeek"]
        .groupBy("classifies")
        .sum("number_of_transactions"),
        expected,
    )
    assert list((tmp_path / "out" / "totalBalance").glob("*.json"))


def test_reports_all_unreadable_sources_and_writes_nothing(spark, tmp_path):
    swapped_header_csv = FILES["accounts"].replace(
        "account_id,customer_id", "customer_id,account_id"
    )
    source = SourceConfig(
        write_sources(tmp_path / "in", customers=None, accounts=swapped_header_csv)
    )
    with pytest.raises(
        RunFailed, match="could not read accounts.*could not read customers"
    ):
        run_report_job(spark, JobConfig(source, TargetConfig(str(tmp_path / "out"))))
    assert not (tmp_path / "out").exists()
    status_df = check_sources(spark, source).withColumn(
        "error", contains("error", "dataset")
    )
    expected_failures = [
        (name, "failed", None, True) for name in ("accounts", "customers")
    ]
    assert_rows(status_df, [("transactions", "read", 10, None), *expected_failures])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_schema_validation_reports_renamed_column_before_any_write(
    spark, tmp_path, odd_bank, file_format
):
    for name, df in read_raw_ledger(spark, odd_bank)._asdict().items():
        write_table(
            df.withColumnRenamed("amount", "value"), str(tmp_path / name), file_format
        )
    error_pattern = (
        "^could not read transactions: [^;]*'value'[^;]* instead of [^;]*'amount'[^;]*$"
    )
    with pytest.raises(RunFailed, match=error_pattern):
        run_report_job(
            spark,
            JobConfig(
                SourceConfig(str(tmp_path), file_format),
                TargetConfig(str(tmp_path / "out")),
            ),
        )
    assert not (tmp_path / "out").exists()


def test_failed_validation_stages_nothing_and_still_reports_corrupt_source(
    spark, tmp_path, odd_bank, monkeypatch
):
    tables = read_raw_ledger(spark, odd_bank)
    scratch_dir = tmp_path / "scratch"
    write_table(tables.transactions, str(tmp_path / "transactions"))
    # Store balances as strings to simulate corruption that a column name check cannot detect.
    write_table(
        tables.accounts.withColumn("balance", lit("unknown")),
        str(tmp_path / "accounts"),
    )
    write_table(tables.customers.drop("join_date"), str(tmp_path / "customers"))
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(scratch_dir))
    with pytest.raises(
        RunFailed, match="^could not read accounts.*could not read customers"
    ):
        run_report_job(
            spark,
            JobConfig(
                SourceConfig(str(tmp_path), "parquet"),
                TargetConfig(str(tmp_path / "out")),
            ),
        )
    assert not scratch_dir.exists()


def test_empty_source_produces_empty_reports_unless_refuse_empty_is_set(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path / "in", transactions=",".join(schemas.TRANSACTIONS.names)
    )
    target = TargetConfig(str(tmp_path / "out"))
    with pytest.raises(RunFailed, match="could not read transactions: .* is empty"):
        run_report_job(
            spark, JobConfig(SourceConfig(source_dir, refuse_empty=True), target)
        )
    assert not (tmp_path / "out").exists()
    totals_df = run_report_job(
        spark, JobConfig(SourceConfig(source_dir), target)
    ).control_totals()
    assert_rows(totals_df, [(name, 0, 0.0) for name in MEASURES])


def test_failed_overwrite_preserves_previous_report_by_default(spark, tmp_path):
    target = TargetConfig(str(tmp_path))
    original_df = spark.range(5)
    write_reports(spark, {"report": original_df}, target)
    with pytest.raises(RunFailed, match="could not write report"):
        write_reports(
            spark,
            {"report": spark.range(9).union(with_executor_failure(spark.range(1)))},
            target,
        )
    assert_rows(
        read_table(spark, target.path("report"), target.format, original_df.schema),
        zip(range(5)),
    )


def test_failed_write_leaves_no_partial_table(spark, tmp_path, log):
    reports = {
        "broken": spark.range(5).union(with_executor_failure(spark.range(1))),
        "sound": spark.range(3),
    }
    status_df = write_with_status(
        spark, reports, TargetConfig(str(tmp_path), "parquet", parallel_writes=1)
    )
    assert_rows(
        status_df.drop("error"), [("broken", "failed", None), ("sound", "written", 3)]
    )
    assert not list((tmp_path / "broken").glob("*.parquet"))
    assert "the run failed on broken" in log.text


def test_single_report_overwrites_table_and_logs_dropped_row_counts(
    spark, odd_bank, tmp_path, log
):
    spark.range(3).write.parquet(str(tmp_path / "totalWithdrawal"))
    monthly_withdrawals(spark, odd_bank, str(tmp_path))
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "totalWithdrawal")),
        monthly_withdrawals,
        odd_bank,
    )
    for name in ("transactions", "accounts", "customers"):
        [(total_count, valid_count)] = query_duckdb(
            odd_bank, f"SELECT count(*), (SELECT count(*) FROM {name}) FROM bank_{name}"
        )
        assert (
            f"{name}: dropped {total_count - valid_count} of {total_count} rows"
            in log.text
        )
