"""Acceptance checks for a new storage location or format: export real data, then read it back."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from ledgermill import schemas
from ledgermill.operators.cleaning import drop_incomplete, missing_to_null
from ledgermill.operators.compare import (
    require_columns,
    require_rows,
    require_same_rows,
)
from ledgermill.operators.frames import stack
from ledgermill.operators.joins import join_tables
from ledgermill.operators.sizing import repartition_small_scan
from ledgermill.plans.ledger import (
    clean_transactions,
    convert_dates,
    filter_valid_dates,
    is_dated_before,
)
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import (
    FILE_FORMATS,
    SAVE_MODES,
    check_format,
    publish,
    read_table,
    write_table,
)
from ledgermill.sources.versioned import TableExists
from ledgermill.workspace import materialize, resolve_output_folder, run_concurrently

logger = logging.getLogger(__name__)

PAIRS_TABLE = "transactions_with_accounts"


def verified_account_join_export(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Export the complete transactions joined to their accounts, and return the table once it is verified.

    Raises:
        CheckFailed: if an input is empty, its column names or order don't match the declared schema, or
            the rows read back differ from the rows written.
    """
    bank = Bank(spark, data_dir)
    input_schemas = {
        "bank_transactions": schemas.TRANSACTIONS,
        "bank_accounts": schemas.ACCOUNTS,
    }
    for table, schema in input_schemas.items():
        raw_df = spark.read.parquet(bank.path(table))
        require_columns(raw_df, schema.names, table)
        require_rows(raw_df, table)

    joined = join_tables(
        repartition_small_scan(drop_incomplete(bank.transactions), "transaction_id"),
        drop_incomplete(bank.accounts),
        [("account_id", "==", "account_id")],
        child_columns=["customer_id", "account_type", "balance"],
    )
    expected_df = materialize(joined)
    exported_df = publish(
        expected_df,
        f"{resolve_output_folder(spark, target_dir)}/{PAIRS_TABLE}",
        table_format,
    )
    require_same_rows(expected_df, exported_df, PAIRS_TABLE)
    return exported_df


def file_format_round_trip(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    formats: tuple[str, ...] = FILE_FORMATS,
) -> DataFrame:
    """Write the customers in each format, read them back, and return the union tagged with ``file_format``.

    Customer names contain commas, quotes, line breaks and padding, which exercises each format's edge cases.
    """
    customers = convert_dates(missing_to_null(Bank(spark, data_dir).customers))
    output_dir = resolve_output_folder(spark, target_dir)
    export_tasks = [
        partial(publish, customers, f"{output_dir}/customers.{fmt}", check_format(fmt))
        for fmt in formats
    ]
    exported_dfs = run_concurrently(spark, export_tasks)
    return stack(
        df.select(lit(fmt).alias("file_format"), "*")
        for fmt, df in zip(formats, exported_dfs)
    )


def save_mode_outcomes(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    table_format: str = "parquet",
    new_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Report how each save mode behaves when newer transactions are written to a table of older ones.

    Returns one row per mode: whether the write was ``refused``, and the resulting row count and total amount.
    """
    transactions = filter_valid_dates(clean_transactions(spark, data_dir)).drop("day")
    old_df = transactions.filter(is_dated_before(new_from))
    new_df = transactions.filter(~is_dated_before(new_from))
    output_dir = resolve_output_folder(spark, target_dir)

    def run_save_mode(mode: str) -> DataFrame:
        table_path = f"{output_dir}/{mode}"
        refused = False
        write_table(old_df, table_path, table_format)
        try:
            write_table(new_df, table_path, table_format, mode)
        except TableExists:
            logger.info(
                "the mode %s refused to write to the existing table %s",
                mode,
                table_path,
            )
            refused = True
        return read_table(spark, table_path, table_format, old_df.schema).agg(
            lit(mode).alias("save_mode"),
            lit(refused).alias("refused"),
            count("*").alias("row_count"),
            zeroifnull(F.sum("amount")).alias("amount_total"),
        )

    return stack(
        run_concurrently(spark, [partial(run_save_mode, mode) for mode in SAVE_MODES])
    )
