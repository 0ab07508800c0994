"""Read the bank's Parquet tables from a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill import schemas


@dataclass(frozen=True)
class Bank:
    """Reader for the raw tables under ``data_dir``. Each ``<table>.parquet`` is a file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{str(self.data_dir).rstrip('/')}/{table}.parquet"

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def transactions(self) -> DataFrame:
        """Transactions posted to the ledger."""
        return self._scan("bank_transactions", schemas.TRANSACTIONS)

    @property
    def accounts(self) -> DataFrame:
        """Current account records."""
        return self._scan("bank_accounts", schemas.ACCOUNTS)

    @property
    def customers(self) -> DataFrame:
        """Current customer records."""
        return self._scan("bank_customers", schemas.CUSTOMERS)

    @property
    def extracts(self) -> DataFrame:
        """Month-end account snapshots."""
        return self._scan("account_extracts", schemas.EXTRACTS)

    @property
    def feed(self) -> DataFrame:
        """Transactions and corrections delivered after the ledger closed."""
        return self._scan("transaction_feed", schemas.FEED)

    @property
    def csv_lines(self) -> DataFrame:
        """The branch offices' CSV files, one row per line."""
        return self._scan("csv_lines", schemas.CSV_LINES)

    @property
    def periods(self) -> DataFrame:
        """The reporting calendar."""
        return self._scan("reporting_periods", schemas.PERIODS)

    @property
    def transfer_legs(self) -> DataFrame:
        """Outgoing and incoming transfer legs from the payment system."""
        return self._scan("transfer_legs", schemas.TRANSFER_LEGS)
