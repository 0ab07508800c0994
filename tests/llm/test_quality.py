import re
from collections import Counter

import pytest

from ledgermill.llm import quality
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
    generate_text,
)

CLEAN_TEXT = generate_text(1, 60) + "."
# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 19) + ".",
    "repeated_windows": f"{generate_text(3, 10)} {generate_text(4, 40)} {generate_text(3, 10)} end.",
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "x" * 12 + " "),
    "repeated_lines": "".join(
        f"{generate_text(line, 3)}.\nmenu.\nmenu.\n" for line in range(10)
    ),
    "few_letters": CLEAN_TEXT.replace(" ", " 123 "),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "- " + CLEAN_TEXT,
    "trailing_off": CLEAN_TEXT + ".. ",
    "few_sentences": CLEAN_TEXT[:-1],
    "too_many_words": generate_text(5, 100_001) + ".",
}


def reference_quality_counts(text: str | None) -> tuple:
    words = re.findall(r"(?a)\S+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"(?a)\S", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    fragments = [
        "a b c d ",
        "a a a a ",
        "\n",
        "\r\n",
        "#<",
        "😀",
        "\u00a0",
        "\x0b",
        "e\n",
    ]
    rows = [
        *enumerate(
            [
                *generate_fuzz_texts(3, fragments, 400),
                "a " * 9,
                "a " * 8,
                "ab " * 100_000,
            ]
        ),
        *edge_case_rows(),
    ]
    rule_results_df = quality.evaluate_rules(documents(spark, rows))
    metrics_df = rule_results_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_bit(spark):
    rule_results_df = quality.evaluate_rules(
        documents(
            spark,
            enumerate(
                [
                    CLEAN_TEXT,
                    generate_text(2, 20) + ".",
                    None,
                    *LOW_QUALITY_TEXTS.values(),
                ]
            ),
        )
    )
    failure_masks = [
        row.failures for row in rule_results_df.orderBy("doc_id").collect()
    ]
    assert failure_masks == [
        0,
        0,
        quality.RULE_BITS["too_few_words"],
        *(quality.RULE_BITS[rule] for rule in LOW_QUALITY_TEXTS),
    ]
    assert LOW_QUALITY_TEXTS.keys() == quality.RULES.keys()


def test_policies_and_ablations_require_only_rule_results(spark):
    too_short_bit, uppercase_bit, bullet_bit = (
        quality.RULE_BITS[rule] for rule in ("too_few_words", "shouting", "bullet_list")
    )
    failure_masks = [
        0,
        too_short_bit,
        too_short_bit | uppercase_bit,
        uppercase_bit,
        uppercase_bit,
        bullet_bit | too_short_bit,
        bullet_bit,
    ]
    rows = list(zip(failure_masks, [50, 5, 7, 30, 40, 3, 60]))
    rule_results_df = spark.createDataFrame(rows, "failures long, n_words long")
    policies = (quality.MINIMAL, quality.STANDARD, quality.STRICT)
    assert [
        quality.apply_policy(rule_results_df, policy).filter("kept").count()
        for policy in policies
    ] == [4, 2, 1]

    ablations = {
        (row.policy, row.rule): row[2:]
        for row in quality.rule_ablations(rule_results_df).collect()
    }
    assert ablations["standard-1", "shouting"] == (3, 2, 4, 2, 70, uppercase_bit)
    assert ablations["standard-1", "bullet_list"] == (2, 2, 2, 1, 60, bullet_bit)
    assert ablations["strict-1", "few_letters"] == (0, 1, 1, 1, 0, None)


def test_filter_keeps_passing_rows_unchanged(spark):
    docs_df = documents(
        spark, [(1, CLEAN_TEXT), (2, LOW_QUALITY_TEXTS["shouting"]), *edge_case_rows()]
    )
    expected = [
        row
        for row in docs_df.collect()
        if row.doc_id != 2 and len((row.text or "").split()) >= 20
    ]
    assert_same_rows(quality.filter_by_policy(docs_df).collect(), expected)


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    empty_df = documents(spark, [])
    assert quality.filter_by_policy(empty_df).collect() == []
    assert quality.rule_ablations(quality.evaluate_rules(empty_df)).collect() == []
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.QualityPolicy("own-1", ("no_such_rule",))
