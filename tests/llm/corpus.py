"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermill.operators.frames import literal_table

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "digest",
    "spans",
    "words",
    "size",
    "copies",
    "kept",
    "node",
    "label",
    "group",
    "weight",
    "content",
    "tokens",
    "failures",
    "n_words",
    "piece",
    "length",
    "score",
    "target",
    "_range",
    "odd.name",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows and add `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(literal_table(spark, rows, schema).repartition(3))


def generate_text(seed: int, num_words: int, alphabet: str = "ghijklmnop") -> str:
    """Generate random words, with no long word sequence repeated within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null IDs, a duplicate, and an ID with two texts."""
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        "😀 ñ 漢字\u00a0\x00",
        generate_text(9001, 60_000),
    ]
    duplicate = (first_id + 10, generate_text(9002, 90))
    null_id_rows = [(None, generate_text(9003, 80)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (first_id + 10, generate_text(9004, 70)),
        *null_id_rows,
    ]


def generate_fuzz_texts(
    seed: int, fragments: Sequence[str], count: int, longest: int = 30
) -> list[str]:
    """Generate texts by randomly concatenating fragments to exercise unanticipated edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    assert (
        actual_counts == expected_counts
    ), f"surplus {str(actual_counts - expected_counts)[:600]}, missing {str(expected_counts - actual_counts)[:600]}"
