"""Streaming jobs produce the same result regardless of micro-batch boundaries, restarts and replays."""

import math
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.catalog import discover_jobs
from ledgermill.sources.versioned import VersionedTable
from ledgermill.streaming.balances import (
    APPLIED_TABLE,
    BOOKED_TABLE,
    stream_live_balances,
)
from ledgermill.streaming.bursts import stream_account_bursts
from ledgermill.streaming.pass_through import PAIRS_TABLE, stream_pass_through_pairs
from ledgermill.streaming.records import QUARANTINE_TABLE, stream_classify_transactions
from ledgermill.streaming.runner import TriggerConfig
from ledgermill.streaming.totals import stream_largest_per_class
from tests.support import (
    add_rows,
    query_duckdb,
    assert_matches_sql_definition,
    assert_rows,
    settings,
    write_bank_tables,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
NOON = datetime(2025, 1, 5, 12)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def deposit(
    delivery_id: int, offset_minutes: int, account_id: str = "a", amount: float = 5.0
) -> tuple:
    return (
        delivery_id,
        NOON + timedelta(minutes=offset_minutes),
        "app",
        1,
        account_id,
        "2025-01-05",
        amount,
        "deposit",
    )


def delete_last_commits(target: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after the sink write, so Spark replays the batch."""
    commit_dirs = list(target.glob("_checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink()


def test_incomplete_deliveries_are_quarantined(spark, odd_bank, tmp_path):
    stream_classify_transactions(spark, odd_bank, str(tmp_path))
    expected = query_duckdb(
        odd_bank,
        "SELECT delivery_id FROM transaction_feed ANTI JOIN deliveries USING (delivery_id)",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / QUARANTINE_TABLE)).select("delivery_id"),
        expected,
    )


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    data_dir = write_bank_tables(tmp_path / "bank", transaction_feed=[deposit(1, 0)])
    target = str(tmp_path / "out")
    stream_classify_transactions(spark, data_dir, target)
    os.utime(add_rows(data_dir, "transaction_feed", [deposit(2, 0)]), (0, 0))
    assert_rows(
        stream_classify_transactions(spark, data_dir, target).select("delivery_id"),
        [(1,), (2,)],
    )


def test_late_delivery_merges_two_bursts(spark, tmp_path):
    feed = [
        deposit(i, offset_minutes)
        for i, offset_minutes in enumerate([0, 1, 2, 62, 63, 64])
    ]
    data_dir = write_bank_tables(tmp_path / "bank", transaction_feed=feed)
    target = str(tmp_path / "out")
    assert stream_account_bursts(spark, data_dir, target).count() == 2
    add_rows(data_dir, "transaction_feed", [deposit(9, 32, amount=2000.0)])
    assert_rows(
        stream_account_bursts(spark, data_dir, target),
        [("a", NOON, NOON + timedelta(minutes=64), 7, 1)],
    )


def test_burst_spans_midnight_without_rewriting_unchanged_partitions(spark, tmp_path):
    feed = [
        deposit(i, offset_minutes) for i, offset_minutes in enumerate([600, 690, 719])
    ]
    data_dir = write_bank_tables(tmp_path / "bank", transaction_feed=feed)
    target = tmp_path / "out"
    assert stream_account_bursts(spark, data_dir, str(target)).isEmpty()
    add_rows(data_dir, "transaction_feed", [deposit(9, 749)])
    expected_burst = (
        "a",
        NOON + timedelta(minutes=690),
        NOON + timedelta(minutes=749),
        3,
        0,
    )
    assert_rows(stream_account_bursts(spark, data_dir, str(target)), [expected_burst])
    assert sorted(path.name for path in target.rglob("part=*")) == [
        "part=2025-01-05",
        "part=2025-01-06",
    ]


@pytest.mark.parametrize(
    ("many", "few"), [("deposit", "withdrawal"), ("withdrawal", "deposit")]
)
def test_skewed_batch_after_small_first_run_is_distributed_across_tasks(
    spark, tmp_path, as_if_large, many, few
):
    data_dir = write_bank_tables(
        tmp_path / "bank", transaction_feed=[deposit(-1, 0, "b")]
    )
    target = tmp_path / "out"
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        stream_pass_through_pairs(spark, data_dir, str(target))
        add_rows(
            data_dir,
            "transaction_feed",
            [(*deposit(i, 0)[:-1], many) for i in range(4000)],
        )
        add_rows(data_dir, "transaction_feed", [(*deposit(4000, 0)[:-1], few)])
        pairs_df = stream_pass_through_pairs(
            spark, data_dir, str(target), TriggerConfig(files_per_batch=1)
        )
    assert_matches_sql_definition(pairs_df, stream_pass_through_pairs, data_dir)
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in (target / PAIRS_TABLE).rglob("*.parquet")
    ]
    assert sum(rows_per_task) == 4000
    assert max(rows_per_task) < 2000


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_correcting_extreme_amount_restores_precision_for_any_batch_size(
    spark, tmp_path, files_per_batch
):
    def make_deliveries(first_delivery_id: int, amounts: list[float]) -> list[tuple]:
        return [
            (
                first_delivery_id + i,
                NOON,
                "app",
                i,
                account_id,
                "2025-01-05",
                amount,
                "deposit",
            )
            for i, (account_id, amount) in enumerate(zip("abc", amounts))
        ]

    accounts = [(account_id, "c", "checking", 100.37) for account_id in "abc"]
    data_dir = write_bank_tables(
        tmp_path,
        bank_accounts=accounts,
        transaction_feed=make_deliveries(0, [1e17, math.inf, math.inf]),
    )
    add_rows(data_dir, "transaction_feed", make_deliveries(10, [5.0, 5.0]))
    balances_df = stream_live_balances(
        spark, data_dir, pace=TriggerConfig(files_per_batch=files_per_batch)
    )
    assert_rows(balances_df, [("a", 105.37), ("b", 105.37), ("c", math.inf)])


def test_balance_batch_prunes_partitions_by_id_range(spark, tmp_path):
    transactions = [(i, "a", "2024-12-30", 30.0, "deposit") for i in range(20_000)]
    data_dir = write_bank_tables(
        tmp_path / "bank",
        bank_accounts=[("a", "c", "checking", 100.0)],
        bank_transactions=transactions,
    )
    stream_live_balances(spark, data_dir, str(tmp_path))
    other_partition_files = list(
        (tmp_path / BOOKED_TABLE).rglob("part=[1-9]/*.parquet")
    )
    for file in other_partition_files:
        file.write_text("made unreadable for the test")
    add_rows(data_dir, "transaction_feed", [deposit(1, 0)])
    assert other_partition_files
    assert_rows(stream_live_balances(spark, data_dir, str(tmp_path)), [("a", 75.0)])


def test_balances_recover_from_failure_between_commits(spark, tmp_path, monkeypatch):
    data_dir = write_bank_tables(
        tmp_path / "bank",
        bank_accounts=[("a", "c", "checking", 100.0), ("b", "c", "checking", 100.0)],
        bank_transactions=[(1, "a", "2024-12-30", 30.0, "deposit")],
        transaction_feed=[deposit(1, 0, "b", 20.0)],
    )
    target = str(tmp_path / "out")
    original_upsert = VersionedTable.upsert

    def fail_applied_table_upsert(table, *args, **kwargs):
        if table.path.endswith(APPLIED_TABLE):
            raise InterruptedError("made-up stop")
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(VersionedTable, "upsert", fail_applied_table_upsert)
        stream_live_balances(spark, data_dir, target)
    assert_rows(
        stream_live_balances(spark, data_dir, target), [("a", 70.0), ("b", 120.0)]
    )


def test_default_local_session_uses_one_state_store_per_core_and_restores_config(
    spark, odd_bank, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    stream_largest_per_class(session, odd_bank, str(tmp_path))
    assert (
        len(list(tmp_path.glob("_checkpoints/*/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = write_bank_tables(tmp_path / "bank", transaction_feed=[deposit(1, 0)])
    table = VersionedTable(spark, str(tmp_path / "out" / "live_largest"))

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while not table.commit(version):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    trigger = TriggerConfig("200 milliseconds", stop=Event())
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_largest_per_class, spark, data_dir, str(tmp_path / "out"), trigger
        )
        try:
            wait_for_version(0)
            add_rows(data_dir, "transaction_feed", [deposit(2, 0, amount=7.0)])
            wait_for_version(1)
        finally:
            trigger.stop.set()
        assert_rows(future.result(), [("low", 7.0, 2, 1, "a")])
