"""Tests for CSV parsing. All input lines, including the malformed ones, are synthetic."""

import csv
import io
import random

from pyspark.sql.functions import transform

from ledgermill.functions.csv_text import split_fields, unquote
from ledgermill.operators.frames import literal_table
from tests.support import rows_of


def parse_cells(spark, lines: list[str]) -> dict[str, list[str] | None]:
    cells = transform(split_fields("line"), unquote)
    return dict(
        rows_of(
            literal_table(spark, zip(lines), "line string").withColumn("cells", cells)
        )
    )


def test_csv_writer_output_round_trips(spark):
    rng, records = random.Random(1), {}
    for _ in range(500):
        cells = [
            "".join(rng.choices('a ,"\\\né𠮷', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        records[buffer.getvalue().removesuffix("\r\n")] = cells
    assert parse_cells(spark, list(records)) == records


def test_malformed_quoting_returns_null(spark):
    malformed_lines = [
        '"',
        '"""',
        '1,"open,5',
        '"a"b,c',
        'a"b,c',
        '"1", "2"',
        '"a" ',
        "a\nb",
    ]
    assert parse_cells(spark, malformed_lines) == dict.fromkeys(malformed_lines)


def test_parses_long_line_without_truncation(spark):
    line = '1,"' + 'ab"",' * 50_000 + '",end'
    assert parse_cells(spark, [line]) == {line: ["1", 'ab",' * 50_000, "end"]}
