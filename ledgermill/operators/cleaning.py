"""Detect, nullify and drop missing values in a DataFrame of any schema."""

from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    count,
    expr,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructField

from ledgermill.functions.missing import MISSING_MARKERS, all_present, value_or_null

_COUNT_EXPRS = (
    "count(*) AS input_rows",
    "count_if(NOT _complete) AS dropped_rows",
    "count_if(_complete) AS kept_rows",
)


def _resolve_fields(
    frame: DataFrame, columns: Sequence[str] | None
) -> list[StructField]:
    return (
        frame.schema.fields
        if columns is None
        else [frame.schema[name] for name in columns]
    )


def is_complete(
    frame: DataFrame,
    columns: Sequence[str] | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> Column:
    """Return a predicate matching rows of ``frame`` with no missing values in ``columns`` (default: all)."""
    return all_present(_resolve_fields(frame, columns), markers)


def missing_to_null(
    frame: DataFrame,
    columns: Sequence[str] | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace NaN and missing-value markers with null in ``columns`` (default: all)."""
    return frame.withColumns(
        {
            field.name: value_or_null(field, markers)
            for field in _resolve_fields(frame, columns)
        }
    )


def drop_incomplete(
    frame: DataFrame,
    columns: Sequence[str] | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Drop rows with missing values. Filtering on the source columns allows predicate pushdown to the file scan."""
    return frame.filter(is_complete(frame, columns, markers))


def incomplete_rows(
    frame: DataFrame,
    columns: Sequence[str] | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return the rows `drop_incomplete` drops, with missing fields set to null and listed in ``missing_columns``."""
    fields = _resolve_fields(frame, columns)
    missing_names = [
        when(~all_present([field], markers), field.name) for field in fields
    ]
    nullified_columns = {field.name: value_or_null(field, markers) for field in fields}
    incomplete_df = frame.filter(~all_present(fields, markers))
    return incomplete_df.withColumns(
        {**nullified_columns, "missing_columns": concat_ws(",", *missing_names)}
    )


def cleaning_counts(
    frame: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Return one row with the ``input_rows``, ``dropped_rows`` and ``kept_rows`` counts for `drop_incomplete`."""
    return frame.select(
        is_complete(frame, markers=markers).alias("_complete")
    ).selectExpr(*_COUNT_EXPRS)


class ObservedCleaning:
    """A variant of `drop_incomplete` that collects row counts as observed metrics, avoiding an extra scan."""

    def __init__(self, frame: DataFrame):
        self._frame = frame
        self._observation = Observation()
        # Tag each partition's first row with its partition ID. The monotonic ID's lower 33 bits are the row index.
        task_marker = when(
            monotonically_increasing_id() % 2**33 == 0, spark_partition_id()
        )
        counted_once = (count("_task") == size(collect_set("_task"))).alias(
            "counted_once"
        )
        flagged_df = frame.withColumns(
            {"_complete": is_complete(frame), "_task": task_marker}
        )
        observed_df = flagged_df.observe(
            self._observation, counted_once, *map(expr, _COUNT_EXPRS)
        )
        self.kept = observed_df.filter("_complete").drop("_complete", "_task")

    def counts(self) -> dict[str, int]:
        """Return the exact `cleaning_counts`. An action on ``kept`` must have run first.

        Falls back to a separate scan only if that action read a partition twice (e.g. after executor
        loss), or if Spark discarded the metrics when eliminating a join with an empty side.
        """
        with suppress(Py4JJavaError):
            counts = dict(self._observation.get)
            if counts.pop("counted_once", False):
                return counts
        return cleaning_counts(self._frame).first().asDict()
