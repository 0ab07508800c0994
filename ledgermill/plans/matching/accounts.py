"""Join accounts to their customers, transactions and historical extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from ledgermill.functions.money import is_high
from ledgermill.operators.cleaning import drop_incomplete, missing_to_null
from ledgermill.operators.joins import JoinCondition, join_tables
from ledgermill.plans.extracts import select_extract
from ledgermill.plans.ledger import read_clean_ledger
from ledgermill.sources.bank import Bank

_ACCOUNT_JOIN_CONDITION = JoinCondition("account_id", "==", "account_id")


def account_customer_full_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join accounts and customers, including incomplete rows.

    ``match_state`` is ``both``, ``account_only`` for an account with no matching customer, or
    ``customer_only`` for a customer with no account.
    """
    bank = Bank(spark, data_dir)
    accounts = missing_to_null(bank.accounts).withColumnRenamed(
        "customer_id", "account_customer_id"
    )
    # Any column can be null, so flag each side to distinguish its rows from the outer join's null padding.
    joined = join_tables(
        accounts.withColumn("is_account", lit(True)),
        missing_to_null(bank.customers).withColumn("is_customer", lit(True)),
        [JoinCondition("account_customer_id", "==", "customer_id")],
        "full",
    )
    state = when(isnull("is_customer"), "account_only").when(
        isnull("is_account"), "customer_only"
    )
    return joined.withColumn("match_state", state.otherwise("both")).drop(
        "is_account", "is_customer"
    )


def accounts_with_high_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete account rows with at least one transaction in the high amount class."""
    ledger = read_clean_ledger(spark, data_dir)
    account_ids = ledger.transactions.filter(is_high()).select("account_id")
    return join_tables(
        ledger.accounts, account_ids, [_ACCOUNT_JOIN_CONDITION], "left_semi"
    )


def former_account_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's former owners, with the first and last extract dates on which they appear."""
    bank = Bank(spark, data_dir)
    id_columns = ["account_id", "customer_id"]
    current_owners = drop_incomplete(bank.accounts, id_columns).selectExpr(
        "account_id", "customer_id AS current_customer_id"
    )
    owner_history = (
        drop_incomplete(bank.extracts, id_columns)
        .groupBy("account_id", col("customer_id").alias("former_customer_id"))
        .agg(
            F.min("extract_date").alias("first_seen"),
            F.max("extract_date").alias("last_seen"),
        )
    )
    return join_tables(
        current_owners.distinct(),
        owner_history,
        [
            _ACCOUNT_JOIN_CONDITION,
            JoinCondition("current_customer_id", "!=", "former_customer_id"),
        ],
        child_columns=["former_customer_id", "first_seen", "last_seen"],
    )


def unchanged_accounts_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-extract and current balances of accounts whose owner and type are unchanged.

    The comparison is null-safe: an owner or type that is missing on both sides counts as unchanged.
    """
    bank = Bank(spark, data_dir)
    null_safe_conditions = [
        JoinCondition(name, "<=>", name) for name in ("customer_id", "account_type")
    ]
    return join_tables(
        missing_to_null(select_extract(bank.extracts, F.min)).withColumnRenamed(
            "balance", "earlier_balance"
        ),
        missing_to_null(bank.accounts).withColumnRenamed("balance", "current_balance"),
        [_ACCOUNT_JOIN_CONDITION, *null_safe_conditions],
        child_columns=["current_balance"],
    )
