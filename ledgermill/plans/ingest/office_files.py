"""Validate and load the CSV files that branch offices send in.

The files arrive as a table of lines, so even a single large file is parsed in parallel.
Every data line is either loaded or quarantined with a reason; none is silently dropped.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from ledgermill import schemas
from ledgermill.functions.columns import any_of, with_pushdown_barrier
from ledgermill.functions.csv_text import split_fields, unquote
from ledgermill.operators.cleaning import missing_to_null
from ledgermill.operators.sizing import repartition_small_scan, materialize_for_sizing
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import Ledger, convert_dates
from ledgermill.plans.reports.monthly import flow_report
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import publish
from ledgermill.workspace import materialize, resolve_output_folder, run_concurrently

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_lines"
TOTALS_TABLE = "office_monthly_totals"

_FILE_KEYS = ["dataset", "file_name"]
_CELL_COLUMNS = [
    f"cell_{position}" for position in range(max(map(len, schemas.DATASETS.values())))
]
_IS_RECORD_LINE = "line_no <> 1 AND line_text <> ''"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Accepted number formats: no plus sign, exponent, padding or thousands separator.
_NUMBER_PATTERNS = {
    LongType(): r"\A[0-9]{1,18}\z",
    DoubleType(): r"\A-?[0-9]++(\.[0-9]++)?\z",
}


def _per_dataset(rule: Callable[[StructType], Column]) -> Column:
    """Apply ``rule`` to the schema of each line's dataset. The result is null for unknown datasets."""
    return coalesce(
        *(
            when(col("dataset") == name, rule(schema))
            for name, schema in schemas.DATASETS.items()
        )
    )


def _is_valid_header() -> Column:
    def matches_schema(schema: StructType) -> Column:
        header = ",".join(schema.names)
        return col("line_text").isin(header, _BYTE_ORDER_MARK + header)

    return (col("line_no") == 1) & _per_dataset(matches_schema)


def _cell_rejection_reason(schema: StructType) -> Column:
    bad_number_checks = [
        ~col(cell).rlike(_NUMBER_PATTERNS[field.dataType])
        for cell, field in zip(_CELL_COLUMNS, schema)
        if field.dataType in _NUMBER_PATTERNS
    ]
    reason = when(col("field_count") > len(schema), "too_many_fields")
    return (
        reason.when(any_of(bad_number_checks), "bad_number")
        if bad_number_checks
        else reason
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's data line count and ``status``: ``bad_header``, ``empty`` or ``ok``."""
    data_lines = count_if(expr(_IS_RECORD_LINE))
    status = (
        when(count_if(_is_valid_header()) == 0, "bad_header")
        .when(data_lines == 0, "empty")
        .otherwise("ok")
    )
    return lines.groupBy(*_FILE_KEYS).agg(
        data_lines.alias("data_lines"), status.alias("status")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into columns (``cell_0`` onward, null if missing) and give invalid lines a ``reason``.

    The reason is the first match among ``bad_header``, ``bad_quoting``, ``too_many_fields`` and
    ``bad_number``. A line with too few fields is valid: the absent fields are treated as missing values.
    """
    valid_files = (
        lines.filter(_is_valid_header())
        .select(*_FILE_KEYS, lit(True).alias("has_header"))
        .distinct()
    )
    records = repartition_small_scan(lines.filter(_IS_RECORD_LINE), "line_id")
    parsed = (
        skew_join(records, materialize_for_sizing(valid_files), _FILE_KEYS, "left")
        .withColumn("fields", with_pushdown_barrier(split_fields("line_text")))
        .withColumn("field_count", array_size("fields"))
        .withColumns(
            {
                cell: unquote(get("fields", position))
                for position, cell in enumerate(_CELL_COLUMNS)
            }
        )
    )
    reason = (
        when(isnull("has_header"), "bad_header")
        .when(isnull("field_count"), "bad_quoting")
        .otherwise(_per_dataset(_cell_rejection_reason))
    )
    return missing_to_null(parsed, _CELL_COLUMNS).select(
        *lines.columns, *_CELL_COLUMNS, with_pushdown_barrier(reason).alias("reason")
    )


def parse_valid_records(screened: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's valid lines as ``line_id`` plus the dataset's columns, cast to their declared types."""
    schema = schemas.DATASETS[dataset]
    columns = [
        col(cell).try_cast(field.dataType).alias(field.name)
        for cell, field in zip(_CELL_COLUMNS, schema)
    ]
    return (
        screened.filter(col("dataset") == dataset)
        .filter("reason IS NULL")
        .select("line_id", *columns)
    )


def get_rejected_lines(screened: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their ``reason``."""
    return screened.filter("reason IS NOT NULL").drop(*_CELL_COLUMNS)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every landed file has its dataset's exact header and at least one record."""
    return validate_files(Bank(spark, data_dir).csv_lines)


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all rejected lines and their reasons to the quarantine table, and return the table."""
    rejected = get_rejected_lines(validate_lines(Bank(spark, data_dir).csv_lines))
    return publish(
        rejected, f"{resolve_output_folder(spark, target_dir)}/{QUARANTINE_TABLE}"
    )


def csv_transactions_ingest(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the transaction files into a typed table, including incomplete records. Dates remain strings."""
    return _ingest(
        spark, data_dir, target_dir, "transactions", finish=lambda records: records
    )


def csv_customers_ingest(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the customer files into a typed table, preserving names exactly and parsing join dates."""
    return _ingest(spark, data_dir, target_dir, "customers", finish=convert_dates)


def _ingest(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    dataset: str,
    finish: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write ``<dataset>`` and ``<dataset>_quarantine``. Both are overwritten, so reruns add no duplicates."""
    screened = validate_lines(
        Bank(spark, data_dir).csv_lines.filter(col("dataset") == dataset)
    )
    table_path = f"{resolve_output_folder(spark, target_dir)}/{dataset}"
    loaded, _ = run_concurrently(
        spark,
        [
            partial(
                publish, finish(parse_valid_records(screened, dataset)), table_path
            ),
            partial(publish, get_rejected_lines(screened), f"{table_path}_quarantine"),
        ],
    )
    return loaded


def office_files_monthly_totals(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write monthly deposits and withdrawals per account, computed directly from the files of all three datasets.

    Invalid and incomplete records are dropped, and their count is logged along with the number of
    rejected files.
    """
    lines = Bank(spark, data_dir).csv_lines
    screened = materialize(
        validate_lines(lines).select("line_id", "dataset", *_CELL_COLUMNS, "reason")
    )
    ledger = Ledger(
        **{
            name: parse_valid_records(screened, name).drop("line_id")
            for name in schemas.DATASETS
        }
    ).cleaned()
    write_totals = partial(
        publish,
        flow_report(ledger),
        f"{resolve_output_folder(spark, target_dir)}/{TOTALS_TABLE}",
    )
    totals, _ = run_concurrently(
        spark, [write_totals, partial(_log_rejection_counts, lines, screened)]
    )
    return totals


def _log_rejection_counts(lines: DataFrame, screened: DataFrame) -> None:
    files = validate_files(lines.filter(col("dataset").isin(*schemas.DATASETS)))
    rejected = files.groupBy("dataset").agg(
        count_if(col("status") == "bad_header").alias("files")
    )
    is_incomplete = _per_dataset(
        lambda schema: any_of(map(isnull, _CELL_COLUMNS[: len(schema)]))
    )
    dropped = screened.groupBy("dataset").agg(
        count_if(isnotnull("reason") | is_incomplete).alias("records")
    )
    for row in rejected.join(dropped, "dataset", "left").collect():
        logger.info(
            "%s: rejected %d files, dropped %d records",
            row.dataset,
            row.files,
            row.records or 0,
        )
