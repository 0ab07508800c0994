"""All keys, passwords and addresses in this file are fake test data."""

import re

from ledgermill.llm.credentials import PLACEHOLDER, find_secrets, redact_secrets
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
)
from tests.support import get_query_plan

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE012345678"
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_credential_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def detect_credential_kinds(spark, texts, **options) -> list[list[str]]:
    results = (
        find_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[span.kind for span in row.spans] for row in results]


def test_high_confidence_spans_match_reference(spark):
    key_names = ["token", "API_KEY", "Secret", "ſecret"]
    fragments = [
        *key_names,
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abcdef0123",
        "AKIA",
        "XY7ZXY7",
        "-",
    ]
    rows = [
        *enumerate(
            [
                *generate_fuzz_texts(1, fragments, 500),
                "0123456789abcdef é " * 20_000,
                "a" * 300_000,
            ]
        ),
        *edge_case_rows(),
    ]
    results = find_secrets(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, tuple((s.kind, s.start, s.end) for s in row.spans if s.strong))
        for row in results
    ]
    assert_same_rows(
        actual, [(doc_id, reference_credential_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(
        HIGH_CONFIDENCE_PATTERNS
    )


def test_low_confidence_matches_require_complementary_match(spark):
    cases = {
        "password = hunter2": [],
        "user = alice\nhost = db.example.com": [],
        "password = hunter2\npwd = hunter3": [],
        "user = alice\npassword = hunter2": ["login", "password"],
        "pwd: hunter2 for https://db.example.com/x": ["password", "url"],
        "postgres://alice:hunter2@db.example.com/books": ["url", "url_password"],
        f"{FAKE_ACCESS_KEY} {'Zq9' * 14}": ["access", "opaque"],
        "Zq9" * 14: [],
        "see https://example.com and 1234567890123456": ["hex"],
    }
    assert detect_credential_kinds(spark, cases) == list(cases.values())


def test_matches_pair_only_within_same_scope_and_max_gap(spark):
    scope_boundaries = ["\n\n", "\r\n\r\n", "\n[other]\n", "\n---\n", "\n```ini\n"]
    texts = [
        f"user=alice{separator}pwd=hunter2"
        for separator in [*scope_boundaries, " " * 21, " " * 20, "\n"]
    ]
    assert (
        detect_credential_kinds(spark, texts, max_gap=20)
        == [[]] * 6 + [["login", "password"]] * 2
    )


def test_long_run_of_blank_lines_is_one_scope_boundary(spark):
    texts = [
        "user=alice"
        + "\n" * 1_000_000
        + "---\n\n[other]\npwd=hunter2\nhost=db.example.com"
    ]
    assert detect_credential_kinds(spark, texts, max_gap=2_000_000) == [
        ["password", "host"]
    ]


def test_links_many_matches_without_enumerating_pairs(spark):
    assert detect_credential_kinds(spark, ["user=alice pwd=hunter2 " * 20_000]) == [
        ["login", "password"] * 20_000
    ]


def test_redaction_masks_only_merged_secret_spans(spark):
    secret_rows = [(1, f'é token="{"ab12" * 5}" b {FAKE_ACCESS_KEY}'), (2, "ab12" * 4)]
    docs_df = documents(spark, secret_rows + edge_case_rows())
    redacted_df = redact_secrets(docs_df)
    masked_rows = [(1, f'é {PLACEHOLDER}" b {PLACEHOLDER}'), (2, PLACEHOLDER)]
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.collect(),
        documents(spark, masked_rows + edge_case_rows()).collect(),
    )
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
    assert "Exchange" not in get_query_plan(
        find_secrets(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))
    )
