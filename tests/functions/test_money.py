import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand

from ledgermill.functions.money import (
    ClassThresholds,
    amount_class,
    signed_amount,
    round_to_cents,
)
from ledgermill.operators.frames import literal_table
from tests.support import assert_rows


def test_amount_class_boundary_values(spark):
    expected = [
        *[(amount, "low") for amount in (-math.inf, -5.0, 0.0, 499.99)],
        *[(amount, "medium") for amount in (500.0, 1000.0)],
        *[(amount, "high") for amount in (1000.01, math.inf)],
        *[(amount, "None") for amount in (None, math.nan)],
    ]
    amounts = literal_table(spark, [row[:1] for row in expected], "amount double")
    assert_rows(amounts.withColumn("classifies", amount_class()), expected)


def test_thresholds_are_configurable_and_must_be_ordered(spark):
    amounts = literal_table(spark, [(9.0,), (10.0,), (21.0,)], "amount double")
    classified = amounts.withColumn("classifies", amount_class(ClassThresholds(10, 20)))
    assert_rows(classified, [(9.0, "low"), (10.0, "medium"), (21.0, "high")])
    with pytest.raises(ValueError, match="from 20 to 10"):
        ClassThresholds(20, 10)


def test_signed_amount_is_zero_unless_type_is_exactly_deposit_or_withdrawal(spark):
    expected = [
        ("deposit", 5.0),
        ("withdrawal", -5.0),
        ("Deposit", 0.0),
        ("fee", 0.0),
        (None, 0.0),
    ]
    transactions = literal_table(
        spark,
        [(transaction_type, 5.0) for transaction_type, _ in expected],
        "transaction_type string, amount double",
    )
    assert_rows(transactions.withColumn("amount", signed_amount()), expected)


def test_round_to_cents_rounds_half_away_from_zero(spark):
    expected = [
        (0.125, 0.13),
        (-0.125, -0.13),
        (1.005, 1.01),
        (0.1 + 0.2, 0.3),
        (1e308, 1e308),
        (None, None),
    ]
    values = literal_table(spark, [row[:1] for row in expected], "value double")
    assert_rows(values.withColumn("rounded", round_to_cents("value")), expected)
    assert math.copysign(1, values.select(round_to_cents(lit(-0.001))).first()[0]) == 1


def test_round_to_cents_matches_builtin_round_exactly(spark):
    values = spark.range(200_000).select(
        ((rand(1) - 0.5) * F.pow(10, col("id") % 13)).alias("value")
    )
    assert values.filter(round_to_cents("value") != F.round("value", 2)).count() == 0
