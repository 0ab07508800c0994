"""Date expressions that are independent of the session time zone and never fail on malformed strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    extract,
    hour,
    lit,
    make_dt_interval,
    month,
    substring,
    trunc,
    weekofyear,
    when,
    year,
)

from ledgermill.functions.columns import as_column

# Strict yyyy-MM-dd in ASCII digits. The Gregorian calendar has no year 0000.
_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"


def parse_date(date_str: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if it is invalid.

    A plain cast would also accept ``2024``, ``2024-1-5`` and padded strings.
    """
    date_str = as_column(date_str)
    return when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date"))


def parse_date_as_timestamp(date_str: Column | str) -> Column:
    """Parse a date with `parse_date` and return it as a ``timestamp_ntz`` at midnight."""
    return parse_date(date_str).cast("timestamp_ntz")


def parse_month(date_str: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a strict ``yyyy-MM-dd`` string, returning null if the date is invalid."""
    date_str = as_column(date_str)
    return when(parse_date(date_str).isNotNull(), substring(date_str, 1, 7))


def month_of(day: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return substring(as_column(day).cast("string"), 1, 7)


def month_index(day: Column | str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return 12 * year(day) + month(day)


def week_number(day: Column | str) -> Column:
    """Return the week of the month used in reports: the date's ISO week minus that of the 1st, plus 1.

    ISO weeks span year boundaries, so the result can be negative: 2023-01-02 gives -50. Published
    reports are keyed on this value; use `calendar_week` for one that stays between 1 and 6.
    """
    return weekofyear(day) - weekofyear(trunc(day, "month")) + 1


def calendar_week(day: Column | str) -> Column:
    """Return the week of the month, starting at 1 and incrementing on each Monday after the 1st."""
    return (datediff(week_start(day), week_start(trunc(day, "month"))) / 7).cast(
        "int"
    ) + 1


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def iso_year(day: Column | str) -> Column:
    """Return the ISO 8601 week-based year, e.g. 2025 for 2024-12-30."""
    return extract(lit("YEAROFWEEK"), day)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone, where DST transitions skip some hours.
    """
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
