"""Test that approximate results stay within their documented error bounds."""

import bisect
import math
from collections import Counter

import pytest

from ledgermill.plans.estimates.sampling import SAMPLE_RATES, audit_sample_per_class
from ledgermill.plans.estimates.sketches import (
    approx_active_accounts,
    approx_amount_quantiles,
    approx_busiest_accounts,
)
from tests.support import (
    query_duckdb,
    assert_rows,
    read_rows,
    rows_of,
    sample_dir,
    write_bank_tables,
)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, odd_bank, empty_bank) -> str:
    return {"sample": sample_dir("sf0.1"), "odd": odd_bank, "empty": empty_bank}[
        request.param
    ]


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        """SELECT label, classifies, count(DISTINCT account_id)
           FROM (SELECT *, unnest([year_month, left(year_month, 4), 'all']) AS label FROM transactions)
           WHERE day NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (period, class_name): count
        for period, class_name, count in rows_of(
            approx_active_accounts(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact_counts)
    for period, class_name, count in exact_counts:
        assert estimates[period, class_name] == pytest.approx(count, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        "SELECT account_type, year_month, list(amount ORDER BY amount) FROM paired WHERE day NOT NULL GROUP BY ALL",
    )
    estimates = {
        tuple(key): amount
        for *key, amount in rows_of(approx_amount_quantiles(spark, data_dir))
    }
    assert len(estimates) == 5 * len(groups)
    for account_type, month, sorted_amounts in groups:
        quantiles = {
            percentile: estimates[account_type, month, percentile]
            for percentile in (25, 50, 75, 90, 99)
        }
        assert list(quantiles.values()) == sorted(quantiles.values())
        for percentile, amount in quantiles.items():
            min_rank = bisect.bisect_left(sorted_amounts, amount) + 1
            max_rank = bisect.bisect_right(sorted_amounts, amount)
            tolerance = 0.001 * len(sorted_amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(sorted_amounts) * percentile / 100
                <= max_rank + tolerance
            )


def test_busiest_accounts_include_heavy_hitters_and_exclude_infrequent_accounts(
    spark, data_dir
):
    exact_counts = dict(
        query_duckdb(
            data_dir, "SELECT account_id, count(*) FROM transactions GROUP BY ALL"
        )
    )
    total = sum(exact_counts.values())
    estimates = dict(rows_of(approx_busiest_accounts(spark, data_dir)))
    assert {
        account for account, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for account, estimate in estimates.items():
        assert exact_counts[account] >= 0.004 * total
        assert estimate == pytest.approx(exact_counts[account], abs=0.001 * total)


def test_samples_distinct_ledger_rows_at_per_class_rates(spark, data_dir):
    columns = "transaction_id, account_id, transaction_date, amount, transaction_type, classifies, year_month"
    month_by_row = {
        tuple(row): month
        for *row, month in query_duckdb(data_dir, f"SELECT {columns} FROM transactions")
    }
    sample = {
        tuple(row): rate
        for *row, rate in rows_of(audit_sample_per_class(spark, data_dir))
    }
    assert all(rate == SAMPLE_RATES[row[-1]] for row, rate in sample.items())

    def count_by_stratum(rows) -> Counter:
        return Counter(
            (row[-1], month) for row in rows for month in (month_by_row[row], "all")
        )

    sample_counts = count_by_stratum(sample)
    for (class_name, month), stratum_size in count_by_stratum(month_by_row).items():
        expected = stratum_size * SAMPLE_RATES[class_name]
        assert sample_counts[class_name, month] == pytest.approx(
            expected, abs=5 * math.sqrt(expected) + 3
        )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, odd_bank, tmp_path
):
    sample = rows_of(audit_sample_per_class(spark, odd_bank))
    reordered_dir = write_bank_tables(
        tmp_path, bank_transactions=read_rows(odd_bank, "bank_transactions")[::-1] * 2
    )
    assert_rows(audit_sample_per_class(spark, reordered_dir), sample)
    assert set(rows_of(audit_sample_per_class(spark, odd_bank, seed=1))) != set(sample)
