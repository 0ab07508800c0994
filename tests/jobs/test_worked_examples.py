"""Check jobs against hand-calculated results to catch bugs that they share with their reference SQL."""

from datetime import date, datetime

import pytest

from ledgermill.catalog import discover_jobs
from tests.support import assert_rows, write_bank_tables

CUSTOMER_ROWS = [("c", "Ann Lee", "2020-01-01")]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, write_bank_tables(tmp_path, **tables)
    )


def booked(*records: tuple) -> list[tuple]:
    return [
        (transaction_id, *record) for transaction_id, record in enumerate(records, 1)
    ]


def accounts(**balances: float) -> list[tuple]:
    return [
        (account, "c", "checking", balance) for account, balance in balances.items()
    ]


def delivered(*records: tuple) -> list[tuple]:
    return [
        (seq_num, datetime(2025, 1, seq_num), "app", *record)
        for seq_num, record in enumerate(records, 1)
    ]


def test_overdraft_episodes(run):
    transactions = booked(
        ("cleared", "2024-03-05", 150.0, "deposit"),
        ("dips", "2024-01-10", 130.0, "withdrawal"),
        ("dips", "2024-01-12", 20.0, "withdrawal"),
        ("dips", "2024-01-20", 50.0, "deposit"),
        ("dips", "2024-02-01", 0.01, "withdrawal"),
        ("ancient", "1970-01-01", 9.0, "withdrawal"),
    )
    account_rows = accounts(
        idle=-5.0, sound=0.0, cleared=50.0, dips=-0.01, ancient=-4.0
    )
    expected = [
        ("idle", None, None, None, -5.0),
        ("cleared", None, date(2024, 3, 5), None, -100.0),
        ("dips", date(2024, 1, 10), date(2024, 1, 20), 10, -50.0),
        ("dips", date(2024, 2, 1), None, None, -0.01),
        ("ancient", date(1970, 1, 1), None, None, -4.0),
    ]
    assert_rows(
        run(
            "overdraft_episodes",
            bank_transactions=transactions,
            bank_accounts=account_rows,
        ),
        expected,
    )


def test_average_daily_balances(run):
    months = [
        (n, "month", date(2024, n, 1), date(2024, n, last_day))
        for n, last_day in [(3, 31), (4, 30), (5, 31)]
    ]
    transactions = booked(
        ("busy", "1970-01-01", 7.0, "deposit"),
        ("busy", "2024-04-11", 30.0, "deposit"),
        ("busy", "2024-06-01", 100.0, "withdrawal"),
        ("unknown", "2024-04-11", 30.0, "deposit"),
    )
    balances_df = run(
        "average_daily_balances",
        bank_transactions=transactions,
        bank_accounts=accounts(idle=5.0, busy=-80.0),
        reporting_periods=[*months, (9, "year", date(2023, 1, 1), date(2023, 12, 31))],
    )
    expected = [
        *(
            ("idle", month, 5.0, 5.0, 5.0)
            for month in ("2024-03", "2024-04", "2024-05")
        ),
        ("busy", "2024-03", -10.0, -10.0, -10.0),
        ("busy", "2024-04", -10.0, 20.0, 10.0),
        ("busy", "2024-05", 20.0, 20.0, 20.0),
    ]
    assert_rows(balances_df, expected)


def test_recurring_payments(run):
    rent = [
        ("a", day, 700.0, "withdrawal")
        for day in ("2023-11-30", "2023-12-01", "2024-01-02", "2024-03-01")
    ]
    two_month_fees = [
        ("a", day, 9.0, "fee") for day in ("2024-01-01", "2024-01-15", "2024-02-01")
    ]
    expected = [("a", "withdrawal", 700.0, date(2023, 11, 30), date(2024, 1, 2), 3)]
    assert_rows(
        run("recurring_payments", bank_transactions=booked(*rent, *two_month_fees)),
        expected,
    )


def test_account_class_transitions(run):
    amounts = [
        ("2023-12-05", 5.0),
        ("2023-12-06", 1000.0),
        ("2024-01-05", 1000.01),
        ("2024-03-05", 499.99),
    ]
    result_df = run(
        "account_class_transitions",
        bank_transactions=booked(*(("a", *row, "fee") for row in amounts)),
    )
    expected = [
        ("2023-12", "inactive", "medium", 1),
        ("2024-01", "medium", "high", 1),
        ("2024-03", "inactive", "low", 1),
    ]
    assert_rows(result_df, expected)


def test_split_high_amounts(run):
    amounts = {
        "split": [1000.0, 0.01],
        "at_border": [500.0, 500.0],
        "openly": [2000.0, 900.0],
    }
    rows = booked(
        *(
            (account, "2024-01-05", amount, "deposit")
            for account in amounts
            for amount in amounts[account]
        )
    )
    duplicate_rows = [(99, "repeated", "2024-01-05", 900.0, "deposit")] * 2
    expected = [("split", date(2024, 1, 5), "deposit", 2, 1000.01, 1000.0)]
    assert_rows(
        run("split_high_amounts", bank_transactions=rows + duplicate_rows), expected
    )


def test_repairable_account_ids(run):
    raw_ids = ["ONE", "ONE", "\N{NO-BREAK SPACE}one ", "one", "Two", "three"]
    rows = booked(*((account, "2024-01-05", 2.0, "fee") for account in raw_ids))
    result_df = run(
        "repairable_account_ids",
        bank_transactions=rows,
        bank_accounts=accounts(one=0.0, two=0.0, TWO=0.0),
    )
    assert_rows(result_df, [("ONE", "one", 2, 4.0), (raw_ids[2], "one", 1, 2.0)])


def test_feed_delay_by_source(run):
    days = ["2025-01-01", "2024-12-31", "2025-01-02", "2024-12-05", "soon"]
    feed = delivered(*((1, "a", day, 5.0, "fee") for day in days))
    assert_rows(
        run("feed_delay_by_source", transaction_feed=feed), [("app", 4, 1, 30, 30, 2)]
    )


def test_restated_monthly_totals(run):
    ledger = booked(
        *(
            ("a", day, 10.0, "deposit")
            for day in ("2024-01-05", "2024-02-05", "2024-03-05")
        )
    )
    feed = delivered(
        (1, "a", "2024-02-09", 4.0, "withdrawal"),
        (2, "a", "2024-02-05", 99.0, "deposit"),
        (2, "a", "2024-02-05", 11.0, "deposit"),
        ledger[2],
        (4, "a", "2025-01-05", 10.0, "deposit"),
    )
    tables = {
        "bank_transactions": ledger,
        "bank_accounts": accounts(a=0.0) * 2,
        "bank_customers": CUSTOMER_ROWS,
    }
    expected = [
        ("a", "2024-01", "deposit", 20.0, None, -20.0),
        ("a", "2024-02", "withdrawal", None, 8.0, 8.0),
        ("a", "2024-02", "deposit", 20.0, 22.0, 2.0),
    ]
    assert_rows(
        run("restated_monthly_totals", transaction_feed=feed, **tables), expected
    )


def test_fill_account_gaps_from_extracts(run):
    july = date(2024, 7, 31)
    august = date(2024, 8, 31)
    extracts = [
        ("a", "old", "student", 1.0, july),
        ("a", "c", "NA", 2.0, august),
        ("b", "c", "savings", 1.0, july),
        *(("b", customer_id, "savings", 2.0, august) for customer_id in "cd"),
        (None, "c", "savings", 1.0, july),
    ]
    incomplete_accounts = [
        ("a", "", None, 9.0),
        ("a", "x", None, 9.0),
        ("b", None, "x", None),
        (None,) * 4,
    ]
    filled_df = run(
        "fill_account_gaps_from_extracts",
        bank_accounts=incomplete_accounts + accounts(a=0.0),
        account_extracts=extracts,
        bank_customers=CUSTOMER_ROWS * 2,
        bank_transactions=booked(
            ("a", "someday", 1.0, "fee"), ("a", "2024-01-05", None, "fee")
        ),
    )
    expected = [
        ("a", "c", "student", 9.0, "repaired", 1),
        ("a", "x", "student", 9.0, "repaired", 0),
        ("b", None, "x", 2.0, "incomplete", 0),
        (None, None, None, None, "incomplete", 0),
        ("a", "c", "checking", 0.0, "complete", 0),
    ]
    assert_rows(filled_df, expected)


def test_upsert_replaces_all_rows_for_id_and_breaks_ties_by_highest_sequence_number(
    run,
):
    duplicate_rows = [(n, "a", "2024-01-05", 1.0, "fee") for n in (1, 1, 2, 2)]
    noon = datetime(2025, 1, 1, 12)
    feed = [
        (n, noon, "app", 1, "a", "someday", amount, "fee")
        for n, amount in [(8, 8.0), (7, 7.0), (9, None)]
    ]
    expected = [
        (1, "a", "someday", 8.0, "fee", "updated"),
        *[(*duplicate_rows[2], "untouched")] * 2,
    ]
    assert_rows(
        run(
            "ledger_upsert_from_feed",
            bank_transactions=duplicate_rows,
            transaction_feed=feed,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "weeks"),
    [
        ("weekly_class_counts", [1, -50, 5, -46]),
        ("calendar_week_class_counts", [1, 2, 5, 6]),
    ],
)
def test_week_numbers_at_year_boundary(run, job, weeks):
    days = ["2023-01-01", "2023-01-02", "2024-12-29", "2024-12-30"]
    counts_df = run(
        job, bank_transactions=booked(*(("a", day, 1.0, "fee") for day in days))
    )
    assert_rows(
        counts_df, [(day[:7], week, "low", 1) for day, week in zip(days, weeks)]
    )


def test_max_amount_per_class_at_class_boundaries(run):
    amounts = (-900.0, 499.99, 500.0, 1000.0, 1000.01, float("nan"))
    transactions = booked(*(("a", "2024-01-05", amount, "fee") for amount in amounts))
    expected = [("low", 499.99), ("medium", 1000.0), ("high", 1000.01)]
    assert_rows(run("max_amount_per_class", bank_transactions=transactions), expected)
