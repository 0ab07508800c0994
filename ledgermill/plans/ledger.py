"""Transactions, accounts and customers, and the two strategies for joining them.

A transaction joins to every account row with its ``account_id``, and each of those to every customer row
with its ``customer_id``. The ids should be unique, but this isn't enforced, so duplicates cause join fan-out.

`Ledger.paired` performs the row-level join. Aggregations avoid it: they pre-aggregate with
`aggregate_by_account`, which collapses hot accounts before any shuffle, and `Ledger.paired_sums` then scales
each sum by its join multiplicity.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.functions.dates import parse_date, parse_date_as_timestamp, parse_month
from ledgermill.functions.money import flow_totals, has_type
from ledgermill.operators.cleaning import ObservedCleaning, drop_incomplete
from ledgermill.operators.sizing import is_broadcastable
from ledgermill.operators.skew import skew_join
from ledgermill.sources.bank import Bank
from ledgermill.workspace import materialize

logger = logging.getLogger(__name__)

DATE_COLUMNS = ("transaction_date", "join_date")
FLOW_TOTALS = ("total_deposit", "total_withdraw")
SUM_COLUMNS = ("transaction_count", "amount_total", *FLOW_TOTALS)


class Ledger(NamedTuple):
    """The bank's three datasets. All methods except `cleaned` expect cleaned data."""

    transactions: DataFrame
    accounts: DataFrame
    customers: DataFrame

    def cleaned(self) -> "Ledger":
        """Return a ledger with incomplete rows dropped from each dataset."""
        return Ledger(*map(drop_incomplete, self))

    def of_type(self, *transaction_types: str) -> DataFrame:
        """Return the transactions whose type exactly matches one of ``transaction_types``."""
        return self.transactions.filter(has_type(*transaction_types))

    def paired(self) -> DataFrame:
        """Inner join transactions, accounts and customers, returning one row per matching combination."""
        if is_broadcastable(self.accounts) and is_broadcastable(self.customers):
            return skew_join(
                skew_join(self.transactions, self.accounts, "account_id"),
                self.customers,
                "customer_id",
            )
        # Join the two smaller tables first so that transactions are shuffled only once.
        # Materialize the result, because duplicate ids make its size unknown until it is computed.
        owners = materialize(
            skew_join(self.accounts, self.customers, "customer_id", hot_right=True)
        )
        return skew_join(self.transactions, owners, "account_id", hot_right=True)

    def owners(self, *account_columns: str) -> DataFrame:
        """Count the account-customer matches per ``account_id`` and ``account_columns``.

        The count, ``copies``, is the join multiplicity. It is 0 for an account with no matching customer.
        """
        customer_counts = self.customers.groupBy("customer_id").agg(
            count("*").alias("copies")
        )
        joined = skew_join(self.accounts, customer_counts, "customer_id", "left")
        return joined.groupBy("account_id", *account_columns).agg(
            zeroifnull(F.sum("copies")).alias("copies")
        )

    def with_owners(
        self,
        df: DataFrame,
        *account_columns: str,
        keep_unpaired: bool = False,
        hot_accounts: bool = False
    ) -> DataFrame:
        """Join ``df`` to `owners` on ``account_id``.

        Args:
            keep_unpaired: keep rows with no matching account (``copies`` is null) or no matching
                customer (``copies`` is 0).
            hot_accounts: ``df`` is not pre-aggregated and may be skewed on ``account_id``.
        """
        owners = self.owners(*account_columns)
        return skew_join(
            df,
            owners if keep_unpaired else owners.filter("copies > 0"),
            "account_id",
            "left" if keep_unpaired else "inner",
            hot_left=hot_accounts,
            hot_right=bool(
                account_columns
            ),  # Without extra columns, duplicate accounts collapse to one row.
            right_bound=self.accounts.select(
                "account_id", *account_columns, lit(0).cast("bigint").alias("copies")
            ),
        )

    def paired_sums(self, sums: DataFrame, *account_columns: str) -> DataFrame:
        """Scale `aggregate_by_account` sums to match those over the `paired` rows, split by ``account_columns``."""
        weighted = {name: col(name) * col("copies") for name in SUM_COLUMNS}
        return (
            self.with_owners(sums, *account_columns)
            .withColumns(weighted)
            .drop("copies")
        )


def read_raw_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the bank's three datasets without cleaning them."""
    bank = Bank(spark, data_dir)
    return Ledger(bank.transactions, bank.accounts, bank.customers)


def read_clean_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the bank's three datasets and drop incomplete rows."""
    return read_raw_ledger(spark, data_dir).cleaned()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank's transactions and drop incomplete rows."""
    return drop_incomplete(Bank(spark, data_dir).transactions)


def transaction_aggregates() -> list[Column]:
    """Return the aggregate expressions for `SUM_COLUMNS`. A flow total is null if no rows have its type."""
    return [
        count("*").alias("transaction_count"),
        F.sum("amount").alias("amount_total"),
        *flow_totals(),
    ]


def aggregate_by_account(
    transactions: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Compute `transaction_aggregates`, grouped by account and ``group_columns``."""
    return transactions.groupBy("account_id", *group_columns).agg(
        *transaction_aggregates()
    )


def aggregate_by_account_month(
    transactions: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Apply `aggregate_by_account` per ``year_month``. Malformed dates are grouped under a null month."""
    return aggregate_by_account(with_month(transactions), "year_month", *group_columns)


def with_month(transactions: DataFrame) -> DataFrame:
    """Add ``year_month``, which is null where the date is malformed."""
    return transactions.withColumn(
        "year_month", with_pushdown_barrier(parse_month("transaction_date"))
    )


def convert_dates(frame: DataFrame) -> DataFrame:
    """Parse any date columns in ``frame`` from strings to timestamps. Malformed values become null."""
    return frame.withColumns(
        {
            name: parse_date_as_timestamp(name)
            for name in DATE_COLUMNS
            if name in frame.columns
        }
    )


def filter_valid_dates(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a valid date and add the parsed date as ``day``."""
    return transactions.withColumn(
        "day", with_pushdown_barrier(parse_date("transaction_date"))
    ).filter("day IS NOT NULL")


def is_dated_before(day: date) -> Column:
    """Check whether ``transaction_date`` is before ``day``. The result is meaningless for malformed dates.

    Valid dates sort lexicographically, so the predicate needs no parsing and allows file skipping.
    """
    return col("transaction_date") < day.isoformat()


def get_consistent_balances(accounts: DataFrame) -> DataFrame:
    """Return the ``balance`` of each ``account_id`` whose rows all have the same balance."""
    balance_ranges = accounts.groupBy("account_id").agg(
        F.min("balance").alias("balance"), F.max("balance").alias("greatest")
    )
    return balance_ranges.filter("balance = greatest").drop("greatest")


def log_cleaning_counts(dataset: str, counts: dict[str, int]) -> None:
    """Log a dataset's `cleaning_counts`."""
    logger.info(
        "%s: dropped %d of %d rows for missing cells",
        dataset,
        counts["dropped_rows"],
        counts["input_rows"],
    )


@contextmanager
def logged_cleaning(**datasets: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield the datasets with incomplete rows dropped, then log the dropped row counts after the block.

    The block must run an action that reads each dataset.
    """
    cleanings = {name: ObservedCleaning(df) for name, df in datasets.items()}
    yield [cleaning.kept for cleaning in cleanings.values()]
    for name, cleaning in cleanings.items():
        log_cleaning_counts(name, cleaning.counts())
