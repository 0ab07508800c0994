"""Join transactions to accounts, extracts, customers and the feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, lit

from ledgermill.functions.dates import month_of, parse_date
from ledgermill.operators.cleaning import drop_incomplete, missing_to_null
from ledgermill.operators.frames import stack
from ledgermill.operators.joins import JoinCondition, join_tables
from ledgermill.operators.pruning import prefilter_by_keys, split_by_keys
from ledgermill.operators.sizing import materialize_for_sizing
from ledgermill.operators.skew import skew_join
from ledgermill.plans.extracts import filter_from_first_extract_month
from ledgermill.plans.ledger import read_clean_ledger, filter_valid_dates, with_month
from ledgermill.sources.bank import Bank
from ledgermill.workspace import materialize, run_concurrently

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")

_ACCOUNT_JOIN_CONDITIONS = [JoinCondition("account_id", "==", "account_id")]


def configured_join_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each join type between the raw transactions and accounts.

    Each side is pre-aggregated to a row count per account id. Summing the products of these counts
    gives the join cardinality without running the row-level join.
    """
    bank = Bank(spark, data_dir)
    key_counts = [
        missing_to_null(df).groupBy("account_id").agg(count("*").alias(name))
        for name, df in {
            "transactions": bank.transactions,
            "accounts": bank.accounts,
        }.items()
    ]
    transactions, accounts = run_concurrently(
        spark, [partial(materialize, df) for df in key_counts]
    )

    def count_rows(join_type: str) -> DataFrame:
        joined = join_tables(
            transactions, accounts, _ACCOUNT_JOIN_CONDITIONS, join_type
        )
        weight = " * ".join(
            f"coalesce({side}, 1)"
            for side in ("transactions", "accounts")
            if side in joined.columns
        )
        return joined.selectExpr(
            f"'{join_type}' AS join_type", f"coalesce(sum({weight}), 0) AS row_count"
        )

    return stack(map(count_rows, JOIN_TYPES))


def transactions_with_optional_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join complete transactions to accounts. Account details are null if the account is unknown."""
    ledger = read_clean_ledger(spark, data_dir)
    return skew_join(
        ledger.transactions, ledger.accounts, "account_id", "left", hot_right=True
    )


def transactions_with_month_end_account(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Enrich transactions with their account's customer, type and balance as of the end of that month."""
    bank = Bank(spark, data_dir)
    transactions = with_month(
        filter_from_first_extract_month(
            drop_incomplete(bank.transactions), bank.extracts
        )
    )
    extracts = drop_incomplete(bank.extracts).withColumn(
        "extract_month", month_of("extract_date")
    )
    return join_tables(
        transactions.select("transaction_id", "account_id", "year_month", "amount"),
        extracts,
        [*_ACCOUNT_JOIN_CONDITIONS, JoinCondition("year_month", "==", "extract_month")],
        child_columns=["customer_id", "account_type", "balance"],
    )


def transactions_before_join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions dated before their customer joined the bank, with the difference in days.

    Accounts are prefiltered on their earliest transaction date, so only affected accounts' transactions are shuffled.
    """
    transactions, accounts, customers = read_clean_ledger(spark, data_dir)
    dated = filter_valid_dates(transactions).selectExpr(
        "transaction_id", "account_id", "day AS transaction_date"
    )
    join_dates = customers.select(
        "customer_id", parse_date("join_date").alias("join_date")
    )
    owners = skew_join(
        accounts.select("account_id", "customer_id"),
        join_dates,
        "customer_id",
        hot_right=True,
    )
    first_dates = dated.groupBy("account_id").agg(
        F.min("transaction_date").alias("first_date")
    )
    affected = materialize(
        owners.join(materialize(first_dates), "account_id").filter(
            "first_date < join_date"
        )
    )
    joined = skew_join(
        split_by_keys(dated, affected, ["account_id"])[0],
        affected,
        "account_id",
        hot_right=True,
    )
    return (
        joined.filter("transaction_date < join_date")
        .select(
            "transaction_id",
            "account_id",
            "customer_id",
            "transaction_date",
            "join_date",
        )
        .withColumn("days_early", datediff("join_date", "transaction_date"))
    )


def feed_rows_already_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows that match each delivery by id, by content (account, date and amount), or by either.

    Unmatched deliveries are excluded, and missing values never match. To avoid an OR join, matches are
    counted per rule and the overlap is subtracted (inclusion-exclusion).
    """
    bank = Bank(spark, data_dir)
    feed = missing_to_null(bank.feed)
    ledger = bank.transactions
    id_keys = ["transaction_id"]
    content_keys = ["account_id", "transaction_date", "amount"]
    same_id = prefilter_by_keys(
        ledger.select(*id_keys), feed, "transaction_id"
    ).withColumn("count", lit(1))
    # A feed covers few of the ledger's dates, so prefilter on them to reduce the shuffle.
    same_day = prefilter_by_keys(
        ledger,
        materialize_for_sizing(feed.select("transaction_date").distinct()),
        "transaction_date",
    )
    same_content = materialize(
        skew_join(same_day, feed, content_keys, "left_semi")
        .groupBy(*id_keys, *content_keys)
        .count()
    )

    def count_matches(
        candidates: DataFrame, keys: list[str], count_column: str
    ) -> DataFrame:
        counts = candidates.groupBy(*keys).agg(F.sum("count").alias(count_column))
        return skew_join(feed.select("delivery_id", *keys), counts, keys).select(
            "delivery_id", count_column
        )

    match_counts = stack(
        [
            count_matches(same_id, id_keys, "by_id"),
            count_matches(same_content, content_keys, "by_content"),
            count_matches(same_content, id_keys + content_keys, "by_both"),
        ]
    )
    return (
        match_counts.fillna(0)
        .groupBy("delivery_id")
        .agg(
            F.sum("by_id").alias("id_matches"),
            F.sum("by_content").alias("content_matches"),
            expr("sum(by_id + by_content - by_both) AS any_matches"),
        )
    )
