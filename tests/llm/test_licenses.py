import re

import pytest

from ledgermill.llm.license_templates import FAMILY_NAMES, TEMPLATES, Template
from ledgermill.llm.licenses import find_licenses
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
    generate_text,
)

LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_license_matches(text: str | None) -> tuple[int, tuple]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for name, label in LICENSE_FAMILIES.items()
        if words[start : start + len(name.split())] == name.split()
    ]
    return len(words), tuple(matches)


def collect_license_matches(spark, texts, **options) -> list[list]:
    matches_df = find_licenses(documents(spark, enumerate(texts)), **options)
    return [row.matches for row in matches_df.orderBy("doc_id").collect()]


def test_license_family_detection_matches_reference(spark):
    fragments = [
        "MIT ",
        "mit_",
        "MİT ",
        "License ",
        "license",
        "Apache\n",
        "general public ",
        "public-",
        "é",
        "the ",
        "x ",
    ]
    rows = [
        *enumerate([*generate_fuzz_texts(4, fragments, 500), "MIT license. " * 10_000]),
        *edge_case_rows(),
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(
                (m.start, m.label)
                for m in row.matches
                if m.template < len(FAMILY_NAMES)
            ),
        )
        for row in find_licenses(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, *reference_license_matches(text)) for doc_id, text in rows]
    )


def test_each_template_matches_its_own_notice(spark):
    texts = [
        f"{generate_text(1, 7)} {template.notice.upper()} {generate_text(2, 5)}"
        for template in TEMPLATES
    ]
    for index, (template, matches) in enumerate(
        zip(TEMPLATES, collect_license_matches(spark, texts))
    ):
        assert (7, index, template.label, template.confidence) in map(tuple, matches)


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    template = Template(
        "own", "kindly [share alike] with all your [good friends] today"
    )
    texts = [
        "kindly share alike with all your good friends today",
        "kindly share alike with all of your good friends today",
        "so share alike with all your good friends",
        "kindly share alike with all your friends today",
        "kindly share it alike with all your good friends today",
        "kindly share alike with one two three all your good friends today",
    ]
    exact, shifted, partial, *unmatched = collect_license_matches(
        spark, texts, templates=[template]
    )
    assert [match.score for match in exact + shifted] == [1.0, 1.0]
    assert 0.5 < partial[0].score < 1
    assert unmatched == [[], [], []]


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ValueError, match="key phrase"):
        Template("own", "no brackets")
