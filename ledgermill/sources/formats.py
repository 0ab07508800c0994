"""Read and write tables in any supported format. All I/O runs on the executors."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledgermill.operators.compare import require_columns
from ledgermill.operators.frames import literal_table
from ledgermill.sources.csv_files import MAX_RECORD_LINES, read_csv
from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.versioned import TableExists, VersionedTable

logger = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "json", "orc", "parquet")
TABLE_FORMATS = (*FILE_FORMATS, "versioned", "delta")
SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# By default, Spark trims whitespace, escapes with backslashes and truncates timestamps to milliseconds.
# These options produce RFC 4180 output and preserve every value.
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIMESTAMP_OPTIONS,
    },
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
}


def check_format(table_format: str) -> str:
    """Return ``table_format`` if it is one of `TABLE_FORMATS`; otherwise raise `ValueError`."""
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"unknown format {table_format!r}; choose from {', '.join(TABLE_FORMATS)}"
        )
    return table_format


def check_save_mode(mode: str) -> str:
    """Validate the save mode and return its canonical name; ``error`` is an alias for ``errorifexists``."""
    canonical_mode = "errorifexists" if mode == "error" else mode
    if canonical_mode not in SAVE_MODES:
        raise ValueError(
            f"unknown save mode {mode!r}; choose from {', '.join(SAVE_MODES)}"
        )
    return canonical_mode


def require_support(spark: SparkSession, table_format: str) -> None:
    """Raise `ValueError` if the format is unknown or requires a package that the session lacks."""
    extensions = spark.conf.get("spark.sql.extensions", None) or ""
    if check_format(table_format) == "delta" and "io.delta." not in extensions:
        raise ValueError(
            "the format 'delta' needs the Delta Lake package and its entry in spark.sql.extensions"
        )


def read_table(
    spark: SparkSession,
    path: str,
    table_format: str,
    schema: StructType,
    *,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read a table with its declared schema. ``max_record_lines`` applies only to CSV; see `read_csv`."""
    require_support(spark, table_format)
    if table_format == "csv":
        return read_csv(spark, path, schema, max_record_lines)
    if table_format in FILE_FORMATS:
        return spark.read.format(table_format).schema(schema).load(path)
    return _read_with_merged_schema(spark, path, table_format).select(*schema.names)


def validate_stored_columns(
    spark: SparkSession, path: str, table_format: str, schema: StructType
) -> None:
    """Fail unless the stored columns match the schema exactly, since `read_table` fills missing ones with nulls.

    JSON keys are unordered, and an empty JSON table has no columns to check. `read_csv` validates headers itself.
    """
    require_support(spark, table_format)
    if table_format == "json":
        json_df = _read_with_merged_schema(spark, path, table_format)
        if json_df.columns:
            require_columns(json_df.drop("_corrupt_record"), sorted(schema.names), path)
    elif table_format != "csv":
        require_columns(
            _read_with_merged_schema(spark, path, table_format), schema.names, path
        )


def _read_with_merged_schema(
    spark: SparkSession, path: str, table_format: str
) -> DataFrame:
    if table_format == "versioned":
        return VersionedTable(spark, path).read()
    return spark.read.format(table_format).option("mergeSchema", True).load(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns of an incrementally loaded Parquet table. The result is empty before the first load."""
    if not FileSystem(spark, path).exists(path):
        return literal_table(spark, [], schema)
    return read_table(spark, path, "parquet", schema).select(*schema.names)


def write_table(
    rows: DataFrame,
    path: str,
    table_format: str = "parquet",
    mode: str = "overwrite",
    **options: str | int,
) -> None:
    """Write a table. In ``errorifexists`` mode, raise `TableExists` if it already exists.

    ``options``, such as ``compression``, are passed to Spark's writer. Versioned tables accept no options.
    """
    mode = check_save_mode(mode)
    require_support(rows.sparkSession, table_format)
    if table_format == "versioned":
        if options:
            raise ValueError(
                f"the format 'versioned' takes no options, but got {', '.join(options)}"
            )
        VersionedTable(rows.sparkSession, path).write(rows, mode)
        return
    try:
        rows.write.format(table_format).mode(mode).options(
            **_WRITE_OPTIONS.get(table_format, {}) | options
        ).save(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_ALREADY_EXISTS", "DELTA_PATH_EXISTS"):
            raise TableExists(path) from error
        raise


def publish(
    rows: DataFrame, path: str, table_format: str = "parquet", mode: str = "overwrite"
) -> DataFrame:
    """Write ``rows`` to the table at ``path``, overwriting by default, and return the table read back from storage."""
    write_table(rows, path, table_format, mode)
    logger.info("wrote %s", path)
    return read_table(rows.sparkSession, path, table_format, rows.schema)


def replace_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions of a Parquet table that occur in ``rows`` (dynamic partition overwrite)."""
    _partition_writer(rows, partition_columns).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(path)


def append_to_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Append ``rows`` to a partitioned Parquet table without modifying existing files."""
    _partition_writer(rows, partition_columns).mode("append").parquet(path)


def _partition_writer(
    rows: DataFrame, partition_columns: tuple[str, ...]
) -> DataFrameWriter:
    """Return a partitioned writer. Rebalancing limits small files and splits skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
