"""Identify transactions excluded from the monthly reports and the reason for each."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    translate,
    when,
)

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.functions.money import DEPOSIT, WITHDRAWAL, has_type
from ledgermill.operators.cleaning import is_complete
from ledgermill.operators.pruning import split_by_keys
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import (
    read_clean_ledger,
    clean_transactions,
    read_raw_ledger,
    with_month,
)
from ledgermill.workspace import materialize

_SPACE_AND_NO_BREAK_SPACE = " \N{NO-BREAK SPACE}"


def report_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions remaining per month after cleaning, the account join and the customer join.

    ``reported_rows`` is the final count in the reports. It exceeds ``with_customer`` by the join fan-out
    from duplicate account and customer records.
    """
    raw = read_raw_ledger(spark, data_dir)
    account_counts = (
        with_month(raw.transactions)
        .groupBy("account_id", "year_month")
        .agg(
            count("*").alias("all_rows"),
            count_if(is_complete(raw.transactions)).alias("kept"),
        )
    )
    joined = raw.cleaned().with_owners(account_counts, keep_unpaired=True)
    return joined.groupBy("year_month").agg(
        F.sum("all_rows").alias("input_rows"),
        F.sum("kept").alias("complete_rows"),
        expr("sum(if(copies IS NOT NULL, kept, 0)) AS with_account"),
        expr("sum(if(copies > 0, kept, 0)) AS with_customer"),
        expr("sum(kept * coalesce(copies, 0)) AS reported_rows"),
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete but unmatched transactions, with a ``reason`` of ``no_account`` or ``no_customer``.

    Orphan account ids are identified first from the distinct ids, so only their transactions are shuffled.
    """
    raw = read_raw_ledger(spark, data_dir)
    ledger = raw.cleaned()
    joined = ledger.with_owners(
        raw.transactions.select("account_id").distinct(), keep_unpaired=True
    )
    reason = when(isnull("copies"), "no_account").when(
        col("copies") == 0, "no_customer"
    )
    orphan_ids = materialize(
        joined.select("account_id", reason.alias("reason")).dropna()
    )
    return skew_join(
        split_by_keys(ledger.transactions, orphan_ids, ["account_id"])[0],
        orphan_ids,
        "account_id",
    )


def unreported_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total amount of each type that is not exactly ``deposit`` or ``withdrawal``.

    ``looks_like`` holds the likely intended type when the value differs only in case or padding.
    """
    unreported = clean_transactions(spark, data_dir).filter(
        ~has_type(DEPOSIT, WITHDRAWAL)
    )
    normalized_type = _normalize_text("transaction_type")
    totals = unreported.groupBy("transaction_type").agg(*_count_and_amount_aggregates())
    return totals.withColumn(
        "looks_like", when(normalized_type.isin(DEPOSIT, WITHDRAWAL), normalized_type)
    )


def repairable_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown account ids in the ledger that match exactly one known id, ignoring case and padding.

    Each row includes the suggested id, plus the row count and total amount that the correction would
    restore to the reports.
    """
    ledger = read_clean_ledger(spark, data_dir)
    account_totals = ledger.transactions.groupBy("account_id").agg(
        *_count_and_amount_aggregates()
    )
    normalized = account_totals.withColumn(
        "tidy_id", with_pushdown_barrier(_normalize_text("account_id"))
    )
    unambiguous_ids = (
        ledger.accounts.groupBy(_normalize_text("account_id").alias("tidy_id"))
        .agg(
            F.min("account_id").alias("suggested_account_id"),
            F.max("account_id").alias("last_spelling"),
        )
        .filter("suggested_account_id = last_spelling")
    )
    return (
        skew_join(normalized, unambiguous_ids, "tidy_id", hot_left=False)
        .filter("account_id <> suggested_account_id")
        .select("account_id", "suggested_account_id", "row_count", "amount_total")
    )


def _count_and_amount_aggregates() -> list[Column]:
    return [count("*").alias("row_count"), F.sum("amount").alias("amount_total")]


def _normalize_text(column: str) -> Column:
    """Trim leading and trailing spaces and no-break spaces, and lowercase ASCII letters."""
    trimmed = btrim(column, lit(_SPACE_AND_NO_BREAK_SPACE))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
