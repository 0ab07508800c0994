"""Incremental loads are idempotent and produce the same tables regardless of how the input is split across runs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ledgermill.plans.incremental.daily import (
    daily_append_load,
    load_days,
    find_pending_days,
)
from ledgermill.plans.incremental.history import account_history_intervals
from ledgermill.plans.incremental.merge import ledger_upsert_from_feed
from ledgermill.plans.incremental.refresh import (
    late_month_backfill,
    monthly_totals_refresh,
)
from ledgermill.sources.bank import Bank
from ledgermill.sources.versioned import VersionedTable
from tests.odd_bank import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql_definition,
    assert_rows,
    with_executor_failure,
    get_query_plan,
    write_bank_tables,
)

DIMENSION_TABLES = {
    "bank_accounts": [("a", "c", "checking", 0.0)],
    "bank_customers": [("c", "Ann Lee", "2020-01-01")],
}


def make_delivery(delivery_id: int, *record: object) -> tuple:
    return (delivery_id, datetime(2025, 1, delivery_id), "app", *record)


@pytest.mark.parametrize(
    "job", [ledger_upsert_from_feed, monthly_totals_refresh, late_month_backfill]
)
def test_out_of_order_feed_batches_load_idempotently(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    feed = tables["transaction_feed"]
    data_dir = write_bank_tables(
        tmp_path / "bank", **{**tables, "transaction_feed": feed[::2]}
    )
    target = str(tmp_path / "out")
    job(spark, data_dir, target)
    add_rows(data_dir, "transaction_feed", feed[1::2])
    assert_matches_sql_definition(job(spark, data_dir, target), job, data_dir)
    files = set(Path(target).rglob("*"))
    assert_matches_sql_definition(job(spark, data_dir, target), job, data_dir)
    assert set(Path(target).rglob("*")) == files


def test_account_history_loads_extracts_incrementally(spark, tmp_path):
    extracts = generate_edge_case_tables()["account_extracts"]
    target = tmp_path / "out"
    data_dir = write_bank_tables(
        tmp_path / "bank",
        account_extracts=[row for row in extracts if row[-1].month < 8],
    )
    account_history_intervals(spark, data_dir, str(target))
    add_rows(
        data_dir, "account_extracts", [row for row in extracts if row[-1].month >= 8]
    )
    for _ in range(2):
        assert_matches_sql_definition(
            account_history_intervals(spark, data_dir, str(target)),
            account_history_intervals,
            data_dir,
        )
    assert len(VersionedTable(spark, str(target / "account_history")).history()) == 3


def test_refresh_deletes_group_emptied_by_correction(spark, tmp_path):
    transactions = [
        (1, "a", "2024-01-05", 1e300, "deposit"),
        (2, "a", "2024-01-06", 0.07, "deposit"),
    ]
    feed = [make_delivery(1, 1, "a", "2024-02-05", 5.0, "deposit")]
    data_dir = write_bank_tables(
        tmp_path / "bank",
        bank_transactions=transactions,
        transaction_feed=feed,
        **DIMENSION_TABLES,
    )
    totals_df = monthly_totals_refresh(spark, data_dir, str(tmp_path / "out"))
    assert_rows(totals_df, [("a", "2024-01", 0.07, None), ("a", "2024-02", 5.0, None)])
    add_rows(
        data_dir,
        "transaction_feed",
        [make_delivery(2, 1, "a", "someday", 5.0, "withdrawal")],
    )
    totals_df = monthly_totals_refresh(spark, data_dir, str(tmp_path / "out"))
    assert_rows(totals_df, [("a", "2024-01", 0.07, None), ("a", None, None, 5.0)])


def test_backfill_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    transactions = [
        (1, "a", "2024-01-05", 5.0, "deposit"),
        (2, "a", "2024-02-01", 5.0, "deposit"),
    ]
    feed = [
        make_delivery(1, *transactions[0]),
        make_delivery(2, 3, "a", "2024-02-02", 5.0, "fee"),
    ]
    data_dir = write_bank_tables(
        tmp_path / "bank", bank_transactions=transactions, transaction_feed=feed
    )
    counts_df = late_month_backfill(spark, data_dir, str(tmp_path))
    assert_rows(counts_df, [("2024-01", 1, "low", 1, 0), ("2024-02", 1, "low", 2, 1)])
    late_month_backfill(spark, data_dir, str(tmp_path))
    written_partitions = sorted(
        path.name for path in (tmp_path / "weekly_counts").rglob("part=*")
    )
    assert written_partitions == ["part=2024-01", "part=2024-02", "part=2024-02"]


def test_upsert_rewrites_only_affected_id_ranges(spark, tmp_path, as_if_large):
    transactions = [(i, "a", "2024-01-05", 5.0, "fee") for i in range(20_000)]
    feed = [
        make_delivery(1, 19_000, "a", "2024-01-05", 6.0, "fee"),
        make_delivery(2, 20_000, "a", "2025-01-02", 7.0, "fee"),
    ]
    data_dir = write_bank_tables(
        tmp_path / "bank", bank_transactions=transactions, transaction_feed=feed
    )
    merged_df = ledger_upsert_from_feed(spark, data_dir, str(tmp_path))
    expected = [("untouched", 5.0, 19_999), ("updated", 6.0, 1), ("inserted", 7.0, 1)]
    assert_rows(merged_df.groupBy("outcome", "amount").count(), expected)
    assert VersionedTable(spark, str(tmp_path / "ledger")).commit().row_count < 5000
    assert "Exchange" not in get_query_plan(merged_df)


def test_history_with_late_arriving_rows_matches_full_rebuild(spark, tmp_path):
    july = date(2024, 7, 31)
    august = date(2024, 8, 31)
    september = date(2024, 9, 30)
    on_time_rows = [
        ("a", "c", "savings", 0.0, july),
        ("a", "d", "savings", 0.0, september),
    ]
    data_dir = write_bank_tables(tmp_path / "bank", account_extracts=on_time_rows)
    target = str(tmp_path / "out")
    account_history_intervals(spark, data_dir, target)
    add_rows(
        data_dir,
        "account_extracts",
        [("b", "c", "student", 0.0, september), ("a", "d", "savings", 0.0, august)],
    )
    expected = [
        ("a", "c", "savings", july, august),
        ("a", "d", "savings", august, None),
        ("b", "c", "student", september, None),
    ]
    assert_rows(account_history_intervals(spark, data_dir, target), expected)


def test_daily_load_writes_each_delivery_once_and_preserves_existing_files(
    spark, tmp_path
):
    def list_data_files() -> set[Path]:
        return set(Path(target).glob("*/load_date=*/*.parquet"))

    # The first run sees only some of the deliveries for the 8th and none for later days.
    feed = generate_edge_case_tables()["transaction_feed"]
    initial_ids = {
        row[0] for row in feed if row[1].day < 8 or (row[1].day == 8 and row[0] % 2)
    }
    data_dir = write_bank_tables(
        tmp_path / "bank",
        transaction_feed=[row for row in feed if row[0] in initial_ids],
    )
    target = str(tmp_path / "out")
    daily_append_load(spark, data_dir, target)
    initial_files = list_data_files()

    add_rows(
        data_dir, "transaction_feed", [row for row in feed if row[0] not in initial_ids]
    )
    pending_days = find_pending_days(Bank(spark, data_dir).feed, target)
    assert pending_days == [date(2025, 3, day) for day in range(8, 12)]
    with pytest.raises(Exception, match="made-up failure"):
        load_days(
            with_executor_failure(Bank(spark, data_dir).feed), target, pending_days
        )
    for _ in range(2):
        assert_matches_sql_definition(
            daily_append_load(spark, data_dir, target), daily_append_load, data_dir
        )

    assert initial_files and list_data_files() > initial_files
    loaded_df, quarantined_df = (
        spark.read.parquet(f"{target}/daily_{name}")
        for name in ("transactions", "quarantine")
    )
    assert_rows(
        loaded_df.select("delivery_id").union(quarantined_df.select("delivery_id")),
        [row[:1] for row in feed],
    )
