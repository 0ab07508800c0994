"""Helpers for building small bank datasets and validating results against DuckDB."""

import io
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermill import schemas
from ledgermill.definitions import get_job_sql, with_cleaned_tables

TABLES = {
    "bank_transactions": schemas.TRANSACTIONS,
    "bank_accounts": schemas.ACCOUNTS,
    "bank_customers": schemas.CUSTOMERS,
    "account_extracts": schemas.EXTRACTS,
    "transaction_feed": schemas.FEED,
    "csv_lines": schemas.CSV_LINES,
    "reporting_periods": schemas.PERIODS,
    "transfer_legs": schemas.TRANSFER_LEGS,
}

# Disable automatic broadcast joins and partition coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Tests run many short queries that finish too quickly to benefit from the JVM's optimising JIT compiler.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
    "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def local_session(checkpoint_dir: Path) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale. Skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_rows(data_dir: str | Path, table_name: str, rows: Iterable[Sequence]) -> Path:
    """Atomically add a file to a `write_bank_tables` table, so a running stream never reads a partial file."""
    folder = Path(data_dir, f"{table_name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    staging_path = folder / "_draft"
    pq.write_table(
        _arrow_table(rows, to_arrow_schema(TABLES[table_name])), staging_path
    )
    return staging_path.rename(
        folder / f"part-{len(list(folder.glob('part-*'))):03d}.parquet"
    )


def write_bank_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write each table as a directory with one Parquet file. Omitted tables are written empty."""
    for table_name in TABLES:
        add_rows(folder, table_name, tables.pop(table_name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return _to_tuples(pq.read_table(Path(data_dir, f"{table_name}.parquet")))


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table_name in TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference tables from ``cleaned_tables.sql``."""
    return _connect_duckdb(data_dir).sql(with_cleaned_tables(query)).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    return _to_tuples(frame.toArrow())


def get_query_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error in sums can't reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"the nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-7,
                err_msg=field.name,
            )
        elif actual_col != expected_col:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"{field.name} differs"


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Floats have a tolerance for summation order."""
    table = actual_df.toArrow()
    _assert_tables_equal(table, _arrow_table(expected_rows, table.schema))


def assert_matches_sql_definition(
    result_df: DataFrame, job: Callable, data_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the output of the job's SQL definition."""
    _assert_tables_equal(
        result_df.toArrow(),
        _connect_duckdb(data_dir).sql(get_job_sql(job)).to_arrow_table(),
    )


def with_executor_failure(frame: DataFrame) -> DataFrame:
    """Add a filter that raises an error on the executors when the DataFrame is evaluated."""
    return frame.filter(assert_true(rand() > 1, "made-up failure").isNull())
