"""License scanning with a positional inverted index of rare words.

A single pass reduces each document to the positions of its words that are in the template vocabulary, and counts
each word's document frequency. Every template is indexed under its anchor word: the key-phrase word with the
highest inverse document frequency (IDF). Documents look up only these anchor words. Each posting gives a candidate
start position; the template's words are intersected with the document's by position relative to that start, and
its key phrases are verified. The lookup has no false negatives, because a match must contain every key-phrase word.

The sizes of the index and the frequency table are bounded by the templates, so they are embedded in the query plan
as literals and documents are never shuffled. Only built-in functions are used.

A token encodes a word and its position as one integer: ``position * len(vocabulary) + word_id``.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    col,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.llm.expressions import let, text_or_empty, split_words
from ledgermill.llm.license_templates import LICENSE_WORD, TEMPLATES, Template
from ledgermill.workspace import materialize

_POSTING_SCHEMA = """struct<
    template: int, label: string, confidence: double, offset: int, tokens: array<bigint>, shares: array<double>,
    own_phrase: array<bigint>, other_phrases: array<array<bigint>>
>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_shift: int = 2,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find license notices in each document.

    Returns one row per input row with ``doc_id``, ``n_words`` and ``matches``, an array of structs with ``start``,
    ``template``, ``label`` and ``score``.

    A template matches when all its key phrases appear verbatim, and words accounting for at least ``min_coverage``
    of its total IDF appear within ``max_shift`` words of their expected positions. The score is that coverage times
    the template's confidence. ``start`` is the zero-based word position where the template would begin, and
    ``template`` is its index. All matches are returned, including overlapping ones, sorted by those two fields.

    Text is searched without truncation; null or empty text has no words and no matches. Null ids and duplicate rows
    are returned and counted like any other row. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = [
        word
        for word, _ in Counter(
            word for t in templates for word in t.words
        ).most_common()
    ]
    tokenized = materialize(_tokenize_documents(docs, vocabulary))
    index = _build_inverted_index(
        templates, vocabulary, _inverse_document_frequencies(tokenized, len(vocabulary))
    )
    window_radius = max(len(template.words) for template in templates) + max_shift
    tokens = col("tokens")
    vocab_size = len(vocabulary)

    def find_matches_at(token: Column, idx: Column) -> Column:
        def verify_postings(postings: Column, context: Column) -> Column:
            pos = floor(token / vocab_size)
            return transform(
                postings,
                lambda posting: _match_posting(
                    posting, pos, context, vocab_size, max_shift, min_coverage
                ),
            )

        def match_if_anchor(postings: Column) -> Column:
            window = F.slice(
                tokens, greatest(idx - window_radius, lit(0)) + 1, 2 * window_radius + 1
            )
            return when(
                size(postings) > 0,
                let(window, lambda context: verify_postings(postings, context)),
            )

        return let(index[(token % vocab_size).cast("int")], match_if_anchor)

    matches = sort_array(
        array_compact(flatten(array_compact(transform(tokens, find_matches_at))))
    )
    return tokenized.select(
        "doc_id", "n_words", with_pushdown_barrier(matches).alias("matches")
    )


def _tokenize_documents(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    def encode_token(word: Column, pos: Column) -> Column:
        word_id = array_position(lit(vocabulary), word) - 1
        return when(word.isin(vocabulary), pos.cast("long") * len(vocabulary) + word_id)

    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    doc_words = docs.select(
        "doc_id", split_words(lowercased, LICENSE_WORD).alias("words")
    )
    tokens = array_compact(transform("words", encode_token))
    return doc_words.select(
        "doc_id", size("words").cast("long").alias("n_words"), tokens.alias("tokens")
    )


def _inverse_document_frequencies(tokenized: DataFrame, vocab_size: int) -> list[float]:
    """Compute the smoothed IDF of each vocabulary word. Collects one count per word to the driver."""
    word_ids = explode(
        array_distinct(transform("tokens", lambda token: token % vocab_size))
    )
    doc_frequencies = dict(
        tokenized.select(word_ids.alias("word")).groupBy("word").count().collect()
    )
    n_docs = tokenized.count()
    return [
        1 + math.log((1 + n_docs) / (1 + doc_frequencies.get(word_id, 0)))
        for word_id in range(vocab_size)
    ]


def _build_inverted_index(
    templates: Sequence[Template], vocabulary: list[str], idf: list[float]
) -> Column:
    """Build a posting list per vocabulary word, indexing each template under its rarest key-phrase word."""
    postings = [[] for _ in vocabulary]
    for template_idx, template in enumerate(templates):
        word_ids = [vocabulary.index(word) for word in template.words]
        tokens = [
            pos * len(vocabulary) + word_id for pos, word_id in enumerate(word_ids)
        ]
        weights = [idf[word_id] for word_id in word_ids]
        phrases = template.key_phrases
        anchor_pos = max(
            (pos for phrase in phrases for pos in phrase), key=weights.__getitem__
        )
        postings[word_ids[anchor_pos]].append(
            {
                "template": template_idx,
                "label": template.label,
                "confidence": template.confidence,
                "offset": anchor_pos,
                "tokens": tokens,
                "shares": [weight / sum(weights) for weight in weights],
                "own_phrase": [
                    tokens[pos]
                    for phrase in phrases
                    if anchor_pos in phrase
                    for pos in phrase
                ],
                "other_phrases": [
                    [tokens[pos] for pos in phrase]
                    for phrase in phrases
                    if anchor_pos not in phrase
                ],
            }
        )
    return from_json(lit(json.dumps(postings)), f"array<array<{_POSTING_SCHEMA}>>")


def _match_posting(
    posting: Column,
    anchor_pos: Column,
    context: Column,
    vocab_size: int,
    max_shift: int,
    min_coverage: float,
) -> Column:
    """Check a posting anchored at ``anchor_pos`` against the ``context`` tokens and return the match, or null."""
    start = anchor_pos - posting["offset"]
    shifts = sequence(lit(-max_shift), lit(max_shift))

    def matches_at_shift(tokens: Column, shift: Column | int) -> Column:
        return forall(
            tokens,
            lambda token: array_contains(context, token + (start + shift) * vocab_size),
        )

    def matches_any_shift(tokens: Column) -> Column:
        return exists(shifts, lambda shift: matches_at_shift(tokens, shift))

    def build_match(coverage: Column) -> Column:
        match = struct(
            greatest(start, lit(0)).alias("start"),
            posting["template"].alias("template"),
            posting["label"].alias("label"),
            F.round(coverage * posting["confidence"], 4).alias("score"),
        )
        return when(coverage >= min_coverage, match)

    def weight_if_present(token: Column, weight: Column) -> Column:
        return when(matches_any_shift(array(token)), weight).otherwise(0.0)

    matched_weights = zip_with(posting["tokens"], posting["shares"], weight_if_present)
    coverage = F.round(aggregate(matched_weights, lit(0.0), lambda acc, x: acc + x), 9)
    has_key_phrases = matches_at_shift(posting["own_phrase"], 0) & forall(
        posting["other_phrases"], matches_any_shift
    )
    return when(has_key_phrases, let(coverage, build_match))
