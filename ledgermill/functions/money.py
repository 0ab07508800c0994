"""Column expressions for a transaction's ``amount`` and ``transaction_type``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, log1p, rint, when

from ledgermill.functions.columns import as_column

DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"

# Amount classes in ascending order, and the label for unclassified amounts.
AMOUNT_CLASSES = ("low", "medium", "high")
UNCLASSIFIED = "None"

# Well above any realistic amount.
DECIMAL_AMOUNT_LIMIT = 1e12


@dataclass(frozen=True)
class ClassThresholds:
    """Inclusive bounds of the medium class. Amounts below the range are low and amounts above it are high."""

    medium_from: float = 500.0
    medium_to: float = 1000.0

    def __post_init__(self) -> None:
        if not self.medium_from <= self.medium_to:
            raise ValueError(
                f"the medium class can't run from {self.medium_from} to {self.medium_to}"
            )


DEFAULT_THRESHOLDS = ClassThresholds()


def amount_class(thresholds: ClassThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Classify the amount as ``low``, ``medium`` or ``high``. Null and NaN map to the string ``None``."""
    amount = col("amount")
    return (
        when(amount < thresholds.medium_from, "low")
        .when(amount <= thresholds.medium_to, "medium")
        .when(is_high(thresholds), "high")
        .otherwise(UNCLASSIFIED)
    )


def is_high(thresholds: ClassThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return true for amounts in the high class. NaN needs its own check, as Spark orders it above every number."""
    return (col("amount") > thresholds.medium_to) & ~isnan("amount")


def has_type(*transaction_types: str) -> Column:
    """Return true if the transaction type is one of those given. Matching is case- and whitespace-sensitive."""
    return col("transaction_type").isin(*transaction_types)


def amount_if_type(transaction_type: str) -> Column:
    """Return the amount for rows of the given transaction type, and null otherwise."""
    return when(has_type(transaction_type), col("amount"))


def signed_amount() -> Column:
    """Return the balance change: the amount for a deposit, its negation for a withdrawal, and 0 otherwise."""
    return coalesce(amount_if_type(DEPOSIT), -amount_if_type(WITHDRAWAL), lit(0.0))


def flow_totals() -> list[Column]:
    """Return the ``total_deposit`` and ``total_withdraw`` aggregates. Each is null if no rows have its type."""
    return [
        F.sum(amount_if_type(DEPOSIT)).alias("total_deposit"),
        F.sum(amount_if_type(WITHDRAWAL)).alias("total_withdraw"),
    ]


def round_to_cents(value: Column | str) -> Column:
    """Round to two decimal places, with ties rounded away from zero.

    ``round`` converts every value to a decimal, so it is only used for values close to a tie.
    """
    cents = as_column(value) * 100
    rounded_cents = rint(cents) + 0.0  # Adding zero normalizes -0.0 to 0.0.
    return when(F.abs(cents - rounded_cents) < 0.25, rounded_cents / 100).otherwise(
        F.round(value, 2)
    )


def exceeds_decimal_limit(value: Column | str) -> Column:
    """Return true if the amount is infinite or out of range for `to_exact_decimal`. Supports pushdown to file scans."""
    return (as_column(value) >= DECIMAL_AMOUNT_LIMIT) | (
        as_column(value) <= -DECIMAL_AMOUNT_LIMIT
    )


def to_exact_decimal(value: Column | str) -> Column:
    """Cast an amount to decimal for exact addition and subtraction, returning null if it is out of range."""
    return when(~exceeds_decimal_limit(value), as_column(value).cast("decimal(25, 12)"))


def log_magnitude(value: Column | str) -> Column:
    """Return ``ln(1 + |value|)``, the log scale that the models use to compare amounts."""
    return log1p(F.abs(value))


def is_finite(value: Column | str) -> Column:
    """Return true if the number is neither NaN nor infinite."""
    return F.abs(value) < float("inf")
