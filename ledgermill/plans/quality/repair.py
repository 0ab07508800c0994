"""Fill missing values in incomplete rows instead of dropping the rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from ledgermill import schemas
from ledgermill.operators.cleaning import is_complete, missing_to_null
from ledgermill.operators.pruning import split_by_keys
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import read_clean_ledger
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import publish
from ledgermill.workspace import materialize, resolve_output_folder

FILLED_TABLE = "filled_accounts"

_FILLABLE_COLUMNS = ("customer_id", "account_type", "balance")


def fill_account_gaps_from_extracts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the accounts with missing values filled from the extracts, and return the table.

    Each value is filled from the latest extract in which it is present, unless that extract has conflicting values.
    ``status`` is ``complete``, ``repaired`` or ``incomplete``. ``gained_transactions`` counts the complete
    transactions that a repaired row with a known customer adds to the reports.
    """
    bank = Bank(spark, data_dir)
    ledger = read_clean_ledger(spark, data_dir)
    incomplete = materialize(
        missing_to_null(bank.accounts.filter(~is_complete(bank.accounts)))
    )

    def aggregate_for_incomplete_accounts(
        df: DataFrame, *aggregates: Column
    ) -> DataFrame:
        return (
            split_by_keys(df, incomplete, ["account_id"])[0]
            .groupBy("account_id")
            .agg(*aggregates)
        )

    last_known = aggregate_for_incomplete_accounts(
        missing_to_null(bank.extracts), *map(_last_known_value, _FILLABLE_COLUMNS)
    )
    counts = aggregate_for_incomplete_accounts(
        ledger.transactions, count("*").alias("transactions")
    )
    customers = ledger.customers.selectExpr(
        "customer_id", "true AS has_customer"
    ).distinct()
    filled = skew_join(
        incomplete,
        materialize(last_known.join(counts, "account_id", "left")),
        "account_id",
        "left",
    )
    filled = filled.withColumns(
        {name: coalesce(name, f"last_{name}") for name in _FILLABLE_COLUMNS}
    )

    is_repaired = is_complete(filled, schemas.ACCOUNTS.names)
    repair_results = skew_join(filled, customers, "customer_id", "left").select(
        *schemas.ACCOUNTS.names,
        when(is_repaired, "repaired").otherwise("incomplete").alias("status"),
        zeroifnull(when(is_repaired & col("has_customer"), col("transactions"))).alias(
            "gained_transactions"
        ),
    )
    complete = ledger.accounts.selectExpr(
        "*", "'complete' AS status", "0L AS gained_transactions"
    )
    return publish(
        complete.unionByName(repair_results),
        f"{resolve_output_folder(spark, target_dir)}/{FILLED_TABLE}",
    )


def _last_known_value(name: str) -> Column:
    """Return the column's latest non-null value by extract date, or null if the values on that date conflict."""
    day = unix_date("extract_date")
    is_present = isnotnull(name)
    latest_max = F.max(when(is_present, struct(day, name)))[name]
    latest_min = F.min(when(is_present, struct(-day, name)))[name]
    return when(latest_min == latest_max, latest_min).alias(f"last_{name}")
