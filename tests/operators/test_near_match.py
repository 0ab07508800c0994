import itertools
import random

from ledgermill.operators.frames import literal_table
from ledgermill.operators.near_match import find_one_edit_pairs
from tests.support import rows_of


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force_comparison(spark):
    short_texts = {
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("a𠮷", repeat=length)
    }
    # Edit every position of a string spanning three chunks to cover edits at chunk boundaries.
    long_text = "".join(random.Random(2).choices("abc", k=70))
    edits = [("", 1), ("é", 1), ("é", 0)]
    variants = {
        long_text[:i] + inserted + long_text[i + num_deleted :]
        for i in range(len(long_text) + 1)
        for inserted, num_deleted in edits
    }
    blocks = {1: short_texts, 2: variants, 3: {"a", "abc"}}

    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    actual = rows_of(
        find_one_edit_pairs(
            literal_table(spark, rows + rows[:9], "day int, name string"), "day", "name"
        )
    )
    expected = [
        (block, *pair)
        for block, texts in blocks.items()
        for pair in itertools.combinations(sorted(texts), 2)
        if one_edit_apart(*pair)
    ]
    assert sorted((block, *sorted(pair)) for block, *pair in actual) == sorted(expected)
