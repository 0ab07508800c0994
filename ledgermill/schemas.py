"""Explicit schemas for the bank's tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


TRANSACTIONS = StructType(
    _fields(
        transaction_id=LongType(),
        account_id=StringType(),
        transaction_date=StringType(),
        amount=DoubleType(),
        transaction_type=StringType(),
    )
)

ACCOUNTS = StructType(
    _fields(
        account_id=StringType(),
        customer_id=StringType(),
        account_type=StringType(),
        balance=DoubleType(),
    )
)

CUSTOMERS = StructType(
    _fields(
        customer_id=StringType(), customer_name=StringType(), join_date=StringType()
    )
)

EXTRACTS = StructType(ACCOUNTS.fields + _fields(extract_date=DateType()))

FEED = StructType(
    _fields(
        delivery_id=LongType(), sent_at=TimestampNTZType(), source_system=StringType()
    )
    + TRANSACTIONS.fields
)

CSV_LINES = StructType(
    _fields(
        line_id=LongType(),
        dataset=StringType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    )
)

TRANSFER_LEGS = StructType(
    _fields(
        leg_id=LongType(),
        transaction_id=LongType(),
        account_id=StringType(),
        counterparty_account_id=StringType(),
        direction=StringType(),
        transaction_date=StringType(),
        amount=DoubleType(),
    )
)

PERIODS = StructType(
    _fields(
        period_id=LongType(),
        period_kind=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    )
)

# The three input datasets of the monthly reports, keyed by base file name.
DATASETS = {"transactions": TRANSACTIONS, "accounts": ACCOUNTS, "customers": CUSTOMERS}
