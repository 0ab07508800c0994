"""Read CSV files without altering values, dropping records, or accepting malformed records as valid.

Spark's CSV parser lets an unmatched quote consume the following lines, and reads a file with multiline fields in a
single task. This module instead reads files as splittable text and validates them against the strict grammar in
`csv_text`. Lines are merged only when they form one valid record. The result depends only on the content and the
settings, never on file size or cluster size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    get,
    inline,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from ledgermill.functions.columns import all_of, with_pushdown_barrier
from ledgermill.functions.csv_text import (
    ends_inside_quotes,
    starts_multiline_record,
    split_fields,
    unquote,
)
from ledgermill.operators.compare import CheckFailed
from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize

MAX_RECORD_LINES = 1000

# Stricter than Spark's cast, which also accepts Java literals such as 140D, 12f and 0x1p3.
_FLOAT_PATTERN = r"(?i)\A\s*+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan|inf|infinity)\s*+\z"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read RFC 4180 files, returning one row per record, valid or malformed. Empty lines are skipped.

    Empty or missing fields and malformed numbers become null. A line with invalid quoting or too many fields yields
    a row of nulls, since its values may have shifted into the wrong columns. A quote is treated as unmatched if it
    isn't closed within ``max_record_lines`` lines, so a value of 1 disables multiline fields.

    Raises:
        CheckFailed: if a file doesn't start with a header that matches the declared columns.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    header_pattern = ",".join(
        rf'("?)\Q{name}\E\{group}' for group, name in enumerate(schema.names, 1)
    )
    is_header = col("line").contains(schema.names[0]) & col("line").rlike(
        rf"\A\ufeff?{header_pattern}\r?\z"
    )

    files_to_number = _files_needing_line_numbers(lines, is_header, schema)
    records = lines.filter(~col("file").isin(files_to_number) & ~is_header).select(
        "line"
    )
    if files_to_number:
        numbered_lines = _add_line_numbers(
            lines.filter(col("file").isin(files_to_number)), is_header
        )
        records = records.union(
            _assemble_records(numbered_lines, schema, max_record_lines)
        )

    # In a single projection, the generated code would be too large to JIT-compile and would run several times slower.
    tokenized = records.filter(_has_text()).select(
        with_pushdown_barrier(_split_record(col("line"))).alias("fields")
    )
    raw_values = when(
        size("fields") <= len(schema), _unquote_fields(col("fields"), schema)
    )
    unquoted = tokenized.select(with_pushdown_barrier(raw_values).alias("texts"))
    return unquoted.select(inline(array(struct(*_cast_cells(col("texts"), schema)))))


def _has_text() -> Column:
    return ~col("line").isin("", "\r")


def _split_record(record: Column) -> Column:
    return split_fields(
        when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(record)
    )


def _unquote_fields(fields: Column, schema: StructType) -> Column:
    return array(*(unquote(get(fields, position)) for position in range(len(schema))))


def _cast_cells(raw_values: Column, schema: StructType) -> list[Column]:
    def cast_cell(text: Column, field: StructField) -> Column:
        should_cast = (
            text.rlike(_FLOAT_PATTERN)
            if field.dataType in (DoubleType(), FloatType())
            else text != ""
        )
        return when(should_cast, text.try_cast(field.dataType)).alias(field.name)

    return [
        cast_cell(get(raw_values, position), field)
        for position, field in enumerate(schema)
    ]


def _files_needing_line_numbers(
    lines: DataFrame, is_header: Column, schema: StructType
) -> list[str]:
    """Validate every file's header, and return the files with a quote left open on a line or a repeated header.

    Collects at most one row per file to the driver, like Spark's own file listing.
    """
    is_first_split = col("split") == 0
    file_stats = (
        lines.filter(_has_text())
        .withColumn("id", monotonically_increasing_id())
        .groupBy("file")
        .agg(
            F.min(when(is_first_split, col("id"))).alias("first"),
            F.min(when(is_first_split & is_header, col("id"))).alias("header"),
            count_if(is_header | ends_inside_quotes("line")).alias("special"),
        )
    )
    flagged_files = file_stats.filter(
        "special > 1 OR header IS DISTINCT FROM first"
    ).collect()
    for row in flagged_files:
        if row.header != row.first:
            actual_header = (
                lines.filter((col("file") == row.file) & is_first_split & _has_text())
                .first()
                .line.rstrip("\r")
            )
            raise CheckFailed(
                f"{row.file} has the header {actual_header[:500].split(',')} instead of {schema.names}"
            )
    return [row.file for row in flagged_files]


def _add_line_numbers(lines: DataFrame, is_header: Column) -> DataFrame:
    """Return the lines after each file's header with their line ``number``. Windows process only one row per split."""
    lines_with_id = materialize(lines.withColumn("id", monotonically_increasing_id()))
    split_stats = lines_with_id.groupBy("file", "split").agg(
        count("*").alias("lines"),
        F.max("id").alias("last"),
        F.min(when(is_header, col("id"))).alias("header"),
    )
    file_window = Window.partitionBy("file")
    splits_with_offset = split_stats.withColumn(
        "shift", F.sum("lines").over(file_window.orderBy("split")) - col("last")
    )
    header_line_number = F.min(col("header") + col("shift")).over(file_window)
    offsets = materialize(
        splits_with_offset.select(
            "file", "split", "shift", header_line_number.alias("top")
        )
    )
    lines_with_offset = lines_with_id.join(offsets, ["file", "split"])
    return lines_with_offset.filter("id + shift > top").selectExpr(
        "file", "id + shift AS number", "line"
    )


def _assemble_records(
    lines: DataFrame, schema: StructType, max_lines: int
) -> DataFrame:
    """Return each record's text as ``line``, merging multiline records and passing other lines through."""
    spans = materialize(_find_multiline_spans(lines, schema, max_lines))

    # A line can end one valid span and start another. In such a chain, drop every second span, in file order.
    span_ends = spans.selectExpr("file", "last AS first")
    overlapping = skew_join(
        spans.drop("line"), span_ends, ["file", "first"], "left_semi", hot_left=False
    )
    if not overlapping.isEmpty():
        file_window = Window.partitionBy("file").orderBy("first")
        with_chain_start = overlapping.withColumn(
            "opens", lag("last").over(file_window) != col("first")
        )
        with_chain_id = with_chain_start.withColumn(
            "chain", count_if("opens").over(file_window)
        )
        ranked = with_chain_id.withColumn(
            "place",
            row_number().over(Window.partitionBy("file", "chain").orderBy("first")),
        )
        spans = materialize(
            spans.join(ranked.filter("place % 2 = 1"), ["file", "first"], "left_anti")
        )

    covered_lines = spans.select(
        "file", explode(sequence("first", "last")).alias("number")
    )
    return (
        lines.join(covered_lines, ["file", "number"], "left_anti")
        .select("line")
        .union(spans.select("line"))
    )


def _find_multiline_spans(
    lines: DataFrame, schema: StructType, max_lines: int
) -> DataFrame:
    """Find the line spans that each form one valid record.

    A span runs from a line that opens a quoted field to the next line with an odd number of quotes.
    """
    odd_quote_lines = lines.filter(ends_inside_quotes("line")).select(
        "file", "number", starts_multiline_record("line").alias("opens")
    )
    # A closing line within max_lines must be in the same block of lines or in the next one.
    block_id = expr(f"number div {max_lines}")
    with_blocks = odd_quote_lines.withColumn(
        "block", explode(array(block_id, block_id - 1))
    )
    with_span_end = with_blocks.withColumn(
        "last",
        lead("number").over(Window.partitionBy("file", "block").orderBy("number")),
    )
    spans = with_span_end.filter(
        col("opens") & (col("block") == block_id) & (expr("last - number") < max_lines)
    )
    span_lines = spans.selectExpr(
        "file", "number AS first", "last", "explode(sequence(number, last)) AS number"
    )

    candidate_records = (
        lines.join(span_lines, ["file", "number"])
        .groupBy("file", "first", "last")
        .agg(
            array_join(
                sort_array(collect_list(struct("number", "line")))["line"], "\n"
            ).alias("line"),
            bool_or(_is_standalone_record(col("line"), schema)).alias("swallows"),
        )
    )
    is_valid_record = ~col("swallows") & (
        size(_split_record(col("line"))) == len(schema)
    )
    return candidate_records.filter(is_valid_record).drop("swallows")


def _is_standalone_record(line: Column, schema: StructType) -> Column:
    """Check whether a line is a complete record with well-formed numbers or dates.

    Such a line must not be merged into a multiline field when it lies between two stray quotes.
    """
    if all(field.dataType == StringType() for field in schema):
        return lit(False)

    def is_complete(fields: Column) -> Column:
        cells = _cast_cells(_unquote_fields(fields, schema), schema)
        return (size(fields) == len(schema)) & all_of(
            cell.isNotNull() for cell in cells
        )

    return exists(array(_split_record(line)), is_complete)
