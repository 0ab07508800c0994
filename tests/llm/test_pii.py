"""All addresses and numbers in this file are fake test data or published examples."""

import re

from ledgermill.llm.pii import find_personal_data
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
)


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


HIGH_CONFIDENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_pii_spans(spark, texts) -> list[list]:
    return [
        row.spans
        for row in find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_high_confidence_spans_match_reference(spark):
    numbers = ["1.", "255.", "256", "000", "4111 1111", "11111111", "+1"]
    fragments = ["a@b.c", "_", "@", ".", *numbers, " ", "-", "(55)", "😀", "x"]
    rows = [
        *enumerate(
            [*generate_fuzz_texts(2, fragments, 2000), "é a@b.cd 1.2.3.4 " * 10_000]
        ),
        *edge_case_rows(),
    ]
    results = find_personal_data(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, tuple((s.kind, s.start, s.end) for s in row.spans if s.certain))
        for row in results
    ]
    assert_same_rows(
        actual, [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(
        HIGH_CONFIDENCE_PATTERNS
    )


def test_long_inputs_avoid_stack_overflow_and_rescanning(spark):
    long_texts = [
        "7" * 400_000,
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "+1" + " " * 400_000,
        "9" * 400 + ".1.1.1",
    ]
    results = collect_pii_spans(spark, [*long_texts, "a@b" + ".c" * 200_000])
    assert [[(s.kind, s.end) for s in spans] for spans in results] == [[]] * len(
        long_texts
    ) + [[("email", 400_003)]]


def test_detects_additional_pii_kinds_by_checksum_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "to GB83 WEST 1234 5698 7654 32": [],
        "4111 1111 1111 1111 12 29": ["embedded_card"],
        "4111 1111 1111 1112 12 29": [],
        "4111 1111 1111 1111": ["card"],
        "SSN: 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "routing 123456780": ["routing_number"],
        "routing 123456789": [],
        "call (212) 555-0100": ["national_phone"],
        "call +1 (212) 555-0100": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_words_adjust_score(spark):
    texts = [
        "10.0.0.1",
        "login from 10.0.0.1",
        "10.0.0.1 is the version",
        f"login{' ' * 40}10.0.0.1",
    ]
    assert [spans[0].score for spans in collect_pii_spans(spark, texts)] == [
        0.6,
        0.95,
        0.3,
        0.6,
    ]


def test_handles_empty_input(spark):
    assert collect_pii_spans(spark, []) == []
