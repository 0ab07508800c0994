"""Models beat their baselines on holdout data, have no label leakage, and handle edge cases."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from ledgermill import schemas
from ledgermill.models.anomalies import unusual_transaction_scores
from ledgermill.models.dormancy import predict_account_dormancy
from ledgermill.models.forecast import forecast_monthly_deposits
from ledgermill.models.imputation import (
    estimate_missing_amounts,
    predict_missing_transaction_type,
)
from ledgermill.models.recalibration import recalibrated_amount_classes
from ledgermill.models.segments import customer_segments
from tests.support import (
    query_duckdb,
    assert_rows,
    read_rows,
    rows_of,
    sample_dir,
    write_bank_tables,
)

USABLE_ROWS_SQL = "FROM nulled_transactions SEMI JOIN real_days ON date_text = transaction_date WHERE account_id NOT NULL"

# Per model: reference SQL for its non-prediction columns, and a predicate its predictions must satisfy.
OUTPUT_EXPECTATIONS = {
    predict_missing_transaction_type: (
        f"""{USABLE_ROWS_SQL} AND amount NOT NULL AND (transaction_type IS NULL
            OR transaction_type IN ('deposit', 'withdrawal') AND transaction_date >= '2024-10-01')""",
        "deposit_probability BETWEEN 0 AND 1 AND (predicted_type = 'deposit') = (deposit_probability >= 0.5)",
    ),
    estimate_missing_amounts: (
        f"{USABLE_ROWS_SQL} AND transaction_type NOT NULL AND (amount IS NULL OR transaction_date >= '2024-10-01')",
        "estimated_amount BETWEEN 0 AND 1e308",
    ),
    predict_account_dormancy: (
        """SELECT account_id, NOT bool_or(day BETWEEN '2024-10-01' AND '2024-12-31') FROM transactions
           GROUP BY ALL HAVING bool_or(day BETWEEN '2024-07-01' AND '2024-09-30')""",
        "risk BETWEEN 0 AND 1",
    ),
    forecast_monthly_deposits: (
        """SELECT account_id, round(sum(if(year_month = '2024-11', amount, 0)), 2),
                  round(sum(if(year_month = '2024-12', amount, 0)), 2)
           FROM transactions WHERE transaction_type = 'deposit' GROUP BY ALL HAVING min(day) < '2024-12-01'""",
        "abs(forecast_deposit) < 1e308",
    ),
    customer_segments: (
        """SELECT customer_id, count(*), avg(abs(amount)), avg(if(transaction_type = 'deposit', 1, 0))
           FROM paired GROUP BY ALL""",
        "segment BETWEEN 0 AND 4",
    ),
}
PREDICTION_COLUMNS = [
    "deposit_probability",
    "predicted_type",
    "estimated_amount",
    "risk",
    "forecast_deposit",
    "segment",
]


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_dir("sf0.01")


def run_and_validate(spark, model, data_dir: str) -> pd.DataFrame:
    """Run the model, validate its rows and predictions, and return the result as a pandas DataFrame."""
    reference_sql, predicate = OUTPUT_EXPECTATIONS[model]
    result_df = model(spark, data_dir)
    assert_rows(
        result_df.drop(*PREDICTION_COLUMNS), query_duckdb(data_dir, reference_sql)
    )
    assert result_df.filter(f"({predicate}) IS NOT TRUE").isEmpty()
    return result_df.toArrow().to_pandas()


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log1p(np.abs(predicted)) - np.log1p(np.abs(actual))).mean()


@pytest.mark.parametrize("model", OUTPUT_EXPECTATIONS)
def test_handles_edge_cases_with_large_table_plans(spark, odd_bank, as_if_large, model):
    run_and_validate(spark, model, odd_bank)


@pytest.mark.parametrize(
    "model",
    [*OUTPUT_EXPECTATIONS, recalibrated_amount_classes, unusual_transaction_scores],
)
def test_empty_input_returns_no_rows(spark, empty_bank, model):
    assert_rows(model(spark, empty_bank), [])


def test_predicted_types_beat_majority_class_baseline_by_ten_points(spark, sample, log):
    holdout = run_and_validate(spark, predict_missing_transaction_type, sample).dropna(
        subset="transaction_type"
    )
    accuracy = (holdout.predicted_type == holdout.transaction_type).mean()
    assert accuracy >= holdout.transaction_type.value_counts(normalize=True).max() + 0.1
    assert f"{len(holdout)} check rows, accuracy {accuracy}" in log.text


def test_estimated_amounts_beat_median_baseline_by_twenty_percent(spark, sample):
    holdout = run_and_validate(spark, estimate_missing_amounts, sample).dropna(
        subset="amount"
    )
    [(median,)] = query_duckdb(
        sample,
        f"SELECT median(amount) {USABLE_ROWS_SQL} AND transaction_date < '2024-10-01'",
    )
    assert mean_absolute_log_error(
        holdout.estimated_amount, holdout.amount
    ) <= 0.8 * mean_absolute_log_error(median, holdout.amount)


def test_dormancy_risk_meets_minimum_auc(spark, sample):
    accounts = run_and_validate(spark, predict_account_dormancy, sample)
    dormant_risk = accounts.risk[accounts.went_quiet].to_numpy()
    active_risk = accounts.risk[~accounts.went_quiet].to_numpy()
    assert (np.sign(np.subtract.outer(dormant_risk, active_risk)).mean() + 1) / 2 >= 0.7


def test_forecasts_beat_previous_month_baseline(spark, sample):
    accounts = run_and_validate(spark, forecast_monthly_deposits, sample)
    actual = accounts.actual_deposit
    assert mean_absolute_log_error(
        accounts.forecast_deposit, actual
    ) <= 0.95 * mean_absolute_log_error(accounts.last_month_deposit, actual)


def test_five_segments_explain_most_of_the_variance(spark, sample):
    customers = run_and_validate(spark, customer_segments, sample)
    features = [
        np.log(customers.transaction_count),
        np.log1p(customers.mean_size),
        customers.deposit_share,
    ]
    scaled_features = pd.concat(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features],
        axis=1,
    )
    residuals = scaled_features - scaled_features.groupby(customers.segment).transform(
        "mean"
    )
    assert customers.segment.nunique() == 5
    assert (residuals**2).to_numpy().sum() <= 0.4 * (
        scaled_features**2
    ).to_numpy().sum()


@pytest.mark.parametrize("amounts", [[5.0], [0.1, 0.1, 0.1], [5.0, 5.0, 70.0]])
def test_identical_customers_share_segment_with_fewer_points_than_clusters(
    spark, tmp_path, amounts
):
    ids = [f"id_{i}" for i in range(len(amounts))]
    data_dir = write_bank_tables(
        tmp_path,
        bank_transactions=[
            (1, account_id, "2024-01-05", amount, "deposit")
            for account_id, amount in zip(ids, amounts)
        ],
        bank_accounts=[(entity_id, entity_id, "checking", 0.0) for entity_id in ids],
        bank_customers=[(customer_id, "Ann Lee", "2020-01-01") for customer_id in ids],
    )
    assignments = set(
        rows_of(customer_segments(spark, data_dir).select("mean_size", "segment"))
    )
    assert (
        len(assignments)
        == len(set(amounts))
        == len({segment for _, segment in assignments})
    )


@pytest.mark.parametrize(
    ("model", "held_out_from", "column", "new_value", "answers"),
    [
        (
            predict_missing_transaction_type,
            "2024-10",
            "transaction_type",
            "withdrawal",
            "transaction_type",
        ),
        (estimate_missing_amounts, "2024-10", "amount", 77.0, "amount"),
        (
            predict_account_dormancy,
            "2024-10",
            "account_id",
            "someone_else",
            "went_quiet",
        ),
        (forecast_monthly_deposits, "2024-12", "amount", 77.0, "actual_deposit"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_bank, tmp_path, model, held_out_from, column, new_value, answers
):
    def perturb_holdout_row(row: tuple) -> tuple:
        record = dict(zip(schemas.TRANSACTIONS.names, row))
        is_held_out = (record["transaction_date"] or "") >= held_out_from
        if (
            is_held_out
            and record["transaction_type"] == "deposit"
            and math.isfinite(record["amount"] or math.nan)
        ):
            record[column] = new_value
        return tuple(record.values())

    perturbed_dir = write_bank_tables(
        tmp_path,
        bank_transactions=list(
            map(perturb_holdout_row, read_rows(odd_bank, "bank_transactions"))
        ),
    )
    assert_rows(
        model(spark, perturbed_dir).drop(answers),
        rows_of(model(spark, odd_bank).drop(answers)),
    )


def recalibrate_row_by_row(amounts: np.ndarray) -> list[tuple]:
    log_amounts, classes = np.log(amounts), (amounts >= 500).astype(int) + (
        amounts > 1000
    )
    for _ in range(15):
        nonempty_classes = np.unique(classes)
        centroids = np.array(
            [log_amounts[classes == class_id].mean() for class_id in nonempty_classes]
        )
        classes = nonempty_classes[
            np.abs(np.subtract.outer(log_amounts, centroids)).argmin(axis=1)
        ]
    amounts_by_class = {
        name: amounts[classes == class_id]
        for class_id, name in enumerate(["low", "medium", "high"])
    }
    return [
        (name, values.min(), values.max(), len(values))
        for name, values in amounts_by_class.items()
        if len(values)
    ]


def test_recalibration_matches_row_by_row_reference(spark, sample, tmp_path):
    # Both medium amounts are closer to an adjacent class than to each other, so the medium class ends up empty.
    amounts = [499.0, 500.0, 1000.0, 1001.0, 0.0, -3.0, math.inf, math.nan]
    empty_class_dir = write_bank_tables(
        tmp_path,
        bank_transactions=[(1, "a", "someday", amount, "fee") for amount in amounts],
    )
    for data_dir in (sample, empty_class_dir):
        positive_amounts = query_duckdb(
            data_dir,
            "SELECT amount FROM transactions WHERE amount > 0 AND isfinite(amount)",
        )
        assert_rows(
            recalibrated_amount_classes(spark, data_dir),
            recalibrate_row_by_row(np.ravel(positive_amounts)),
        )


def test_flags_per_account_outliers_by_magnitude_sign_or_infinite_amount(
    spark, tmp_path
):
    rng = random.Random(9)
    typical_amounts = {
        f"{account_type}_{i}": amount
        for account_type, amount in [("student", 20), ("business", 9000)]
        for i in range(10)
    }
    normal_rows = [
        (account_id, amount * rng.uniform(0.7, 1.3))
        for account_id, amount in typical_amounts.items()
        for _ in range(20)
    ]
    rows = [
        ("student_0", 9000.0),
        ("business_0", 9000.0),
        ("business_1", -9000.0),
        ("student_1", np.inf),
        *normal_rows,
    ]
    data_dir = write_bank_tables(
        tmp_path,
        bank_transactions=[
            (i, row[0], "2024-01-05", row[1], "withdrawal")
            for i, row in enumerate(rows)
        ],
        bank_accounts=[
            (account_id, "c", account_id.split("_")[0], 0.0)
            for account_id in typical_amounts
        ],
        bank_customers=[("c", "Ann Lee", "2020-01-01")],
    )
    scored_df = unusual_transaction_scores(spark, data_dir)
    assert scored_df.count() == len(rows)
    assert_rows(
        scored_df.filter("needs_review").select("transaction_id", "review_rank"),
        [(3, 1), (0, 2), (2, 3)],
    )


def test_every_complete_transaction_is_ranked(spark, odd_bank, as_if_large):
    scored = unusual_transaction_scores(spark, odd_bank).toArrow().to_pandas()
    assert [(len(scored),)] == query_duckdb(
        odd_bank, "SELECT count(*) FROM transactions"
    )
    assert np.isfinite(scored.score).all()
    assert (
        scored.review_rank == scored.score.rank(method="min", ascending=False)
    ).all()
