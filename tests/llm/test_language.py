import math

import numpy as np
import pytest

from ledgermill.llm.language import NGrams, identify_languages, train_language_model
from tests.llm.corpus import documents, edge_case_rows, generate_text

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two share an alphabet but have different letter frequencies.
ALPHABETS = {"aa": "aaabbcdef", "bb": "abcddeeff", "cc": "абвгде", "dd": "漢字仮名"}


def make_labelled_rows(first_seed: int, count: int) -> list[tuple]:
    seeds = range(first_seed, first_seed + count)
    return [
        (seed, generate_text(seed, 60, alphabet), lang)
        for seed in seeds
        for lang, alphabet in ALPHABETS.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark,
            [*make_labelled_rows(0, 30), (1, None, "ee"), (2, "abc", None)],
            SCHEMA,
        )
    )


def test_classifies_held_out_texts_regardless_of_input_labels(spark, model):
    held_out = [
        (n, text.upper(), lang)
        for n, (_, text, lang) in enumerate(make_labelled_rows(100, 25))
    ]
    mislabelled_df = documents(
        spark, [(n, text, "aa") for n, text, _ in held_out], SCHEMA
    )
    predictions = identify_languages(mislabelled_df, model).orderBy("doc_id").collect()
    assert model.languages == tuple(ALPHABETS)
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang in held_out]


def test_score_matches_hand_calculated_posterior(spark):
    docs_df = documents(spark, [(1, "aab", "x"), (2, "b", "y"), (3, "B!", "y")], SCHEMA)
    unigram_model = train_language_model(docs_df, NGrams(longest=1), smoothing=1)
    joint_x = 1 / 3 * (3 / 5) ** 2
    joint_y = 2 / 3 * (1 / 4) ** 2
    predictions_df = identify_languages(documents(spark, [(7, "a a")]), unigram_model)
    assert predictions_df.collect() == [
        (7, "x", pytest.approx(joint_x / (joint_x + joint_y)))
    ]


def test_tie_resolves_to_first_language(spark):
    docs_df = documents(spark, [(1, "same", "y"), (2, "same", "x")], SCHEMA)
    assert {
        row[1:]
        for row in identify_languages(docs_df, train_language_model(docs_df)).collect()
    } == {("x", 0.5)}


def test_counts_each_ngram_once_in_long_text():
    ngram_count = sum(
        np.count_nonzero(buckets)
        for _, buckets in NGrams(longest=3).buckets(["ab" * 100_000, "c"])
    )
    assert ngram_count == (3 * 200_000 + 2) + (3 * 1 + 2)


def test_handles_edge_case_rows(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "12 + 3 = 15 😀"),
        (2, generate_text(1, 500, "абв") + " " + generate_text(2, 50_000, "漢字")),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and not math.isnan(row.score) for row in predictions
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        9000,
        9001,
        9002,
        None,
        1,
    }
    assert (2, "dd", 1.0) in predictions


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    empty_df = documents(spark, [], SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    empty_model = train_language_model(empty_df)
    assert identify_languages(
        documents(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0)]
    with pytest.raises(ValueError, match="at most 2 languages"):
        train_language_model(
            documents(spark, make_labelled_rows(0, 1), SCHEMA), NGrams(bits=25)
        )
