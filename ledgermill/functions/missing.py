"""Detection of missing values: null, NaN and sentinel strings such as "N/A"."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from ledgermill.functions.columns import quoted

# Missing-value markers written by spreadsheets, databases and C runtimes. Matching is
# exact: "none", "Null" and " NA" are treated as regular values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_present_sql(field: StructField, markers: Sequence[str]) -> str:
    """Build a SQL predicate that checks the field is not missing. It uses no casts, so it is safe in ANSI mode."""
    name = quoted(field.name)
    if isinstance(field.dataType, StringType) and markers:
        # Most values are longer than any marker, and a length check is cheaper than the IN lookup.
        exceeds_marker_length = (
            f"octet_length({name}) > {max(len(marker.encode()) for marker in markers)}"
        )
        return f"{name} IS NOT NULL AND ({exceeds_marker_length} OR {name} NOT IN ({', '.join(map(_sql_literal, markers))}))"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"{name} IS NOT NULL AND NOT isnan({name})"
    return f"{name} IS NOT NULL"


def all_present(
    fields: Iterable[StructField], markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return true if none of the fields is missing and false otherwise. The result is never null."""
    return expr(
        " AND ".join(_is_present_sql(field, markers) for field in fields) or "true"
    )


def value_or_null(
    field: StructField, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace the field's missing values with null, preserving the column name."""
    return expr(
        f"CASE WHEN {_is_present_sql(field, markers)} THEN {quoted(field.name)} END AS {quoted(field.name)}"
    )
