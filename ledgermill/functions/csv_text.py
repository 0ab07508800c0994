"""Strict parsing of a CSV line into fields.

``from_csv`` silently repairs malformed quoting, which would load corrupt records as valid ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from ledgermill.functions.columns import any_of, as_column

# RFC 4180 grammar. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column | str) -> Column:
    """Split a line into raw fields, or return null if it isn't a single valid RFC 4180 record."""
    line = as_column(line)
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_plain = ~any_of(map(line.contains, '"\r\n'))
    return when(is_plain, split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), regex_fields
    )


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a `split_fields` field and unescape doubled quotes, preserving whitespace."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def ends_inside_quotes(line: Column | str) -> Column:
    """Return true if a quoted field is still open at the end of the line."""
    line = as_column(line)
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def starts_multiline_record(line: Column | str) -> Column:
    """Return true if the line is a valid record prefix that ends in an unclosed quoted field."""
    return as_column(line).rlike(rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z')
