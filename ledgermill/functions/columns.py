"""Helpers for referencing and combining columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and joins don't re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark can't push
    the filter past a generator, and this one yields exactly one row with the value unchanged.
    """
    return explode(array(column))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)
