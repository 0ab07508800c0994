"""Physical plans include the optimizations needed to scale to large tables."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgermill.operators import sizing
from ledgermill.plans.accounts.balances import (
    average_daily_balances,
    overdraft_episodes,
)
from ledgermill.plans.ledger import read_clean_ledger
from ledgermill.plans.matching.transactions import (
    feed_rows_already_booked,
    transactions_with_month_end_account,
)
from ledgermill.plans.quality.duplicates import probable_duplicate_customers
from ledgermill.plans.quality.reconciliation import balance_reconciliation
from ledgermill.plans.reports import monthly
from ledgermill.plans.reports.classes import (
    class_counts_with_gaps,
    largest_transactions_per_class,
    period_class_totals,
)
from ledgermill.plans.reports.management import top_customers_per_month
from ledgermill.plans.reports.monthly import enriched_transactions, withdrawal_report
from ledgermill.sources.formats import publish
from tests.support import get_query_plan, rows_of, write_bank_tables


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_published_report_counts_dropped_rows_without_extra_scan(
    spark, odd_bank, as_if_large, monkeypatch
):
    def publish_spy(df, path):
        operators.extend(get_plan_operators(df))
        return publish(df, path)

    operators = []
    monkeypatch.setattr(monthly, "publish", publish_spy)
    monthly.monthly_withdrawals(spark, odd_bank)
    assert operators.count("Scan") == operators.count("CollectMetrics") == 3
    assert (
        operators.index("Filter")
        < operators.index("HashAggregate")
        < operators.index("Exchange")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_bank):
    assert "EqualTo(transaction_type,withdrawal)" in get_query_plan(
        withdrawal_report(read_clean_ledger(spark, odd_bank))
    )
    monthly_counts_plan = get_query_plan(class_counts_with_gaps(spark, odd_bank))
    assert (
        "ReadSchema: struct<transaction_date:string,amount:double>"
        in monthly_counts_plan
    )
    month_end_plan = get_query_plan(
        transactions_with_month_end_account(spark, odd_bank)
    )
    assert "GreaterThanOrEqual(transaction_date,2024-07)" in month_end_plan


def test_transactions_are_aggregated_before_shuffle_and_join(
    spark, odd_bank, as_if_large
):
    operators = get_plan_operators(
        withdrawal_report(read_clean_ledger(spark, odd_bank))
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )


def test_small_dimension_tables_are_broadcast(spark, odd_bank):
    assert "Exchange" not in get_plan_operators(enriched_transactions(spark, odd_bank))


def test_large_dimension_tables_are_not_broadcast(spark, odd_bank, as_if_large):
    assert "BroadcastExchange" not in get_plan_operators(
        enriched_transactions(spark, odd_bank)
    )


def test_largest_transactions_per_class_avoids_window_and_sort(
    spark, odd_bank, as_if_large
):
    assert not {"Window", "Sort"} & set(
        get_plan_operators(largest_transactions_per_class(spark, odd_bank))
    )


def test_top_customers_per_month_uses_partial_window_group_limit(
    spark, odd_bank, as_if_large
):
    assert re.search(
        r"rank\(.*\), 10, Partial",
        get_query_plan(top_customers_per_month(spark, odd_bank)),
    )


def test_account_windows_reuse_join_partitioning(spark, odd_bank, as_if_large):
    operators = get_plan_operators(overdraft_episodes(spark, odd_bank))
    assert "Exchange" not in operators[operators.index("SortMergeJoin") :]


@pytest.mark.parametrize(
    "job",
    [
        period_class_totals,
        balance_reconciliation,
        feed_rows_already_booked,
        probable_duplicate_customers,
    ],
)
def test_range_disjunctive_and_fuzzy_matches_use_equi_joins(
    spark, odd_bank, as_if_large, job
):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_plan_operators(job(spark, odd_bank))
    )


@pytest.mark.parametrize("accounts", [500, 2000])
def test_daily_balance_partition_size_stays_bounded_as_account_count_grows(
    spark, tmp_path, monkeypatch, accounts
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    data_dir = write_bank_tables(
        tmp_path,
        bank_transactions=[
            (i, f"a{i}", "2023-12-05", 1.0, "deposit") for i in range(accounts)
        ],
        bank_accounts=[(f"a{i}", "c", "checking", 5.0) for i in range(accounts)],
        reporting_periods=[
            (month, "month", date(2024, month, 1), None) for month in range(1, 13)
        ],
    )
    rows = rows_of(
        average_daily_balances(spark, data_dir).withColumn("task", spark_partition_id())
    )
    assert Counter(row[2:5] for row in rows) == {(5.0, 5.0, 5.0): 12 * accounts}
    assert max(Counter(row[-1] for row in rows).values()) <= 1500
