"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates n-gram counts within each partition, so it shuffles at most one count matrix per task.
Prediction broadcasts the log-probability matrix, whose size is capped, and needs no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgermill.llm.batches import Pages, paginate_texts
from ledgermill.llm.expressions import text_or_empty

UNDETERMINED = "und"
# Maximum model size in cells (buckets times languages). Each cell takes four bytes.
MAX_MODEL_CELLS = 1 << 26

# Digits, punctuation and symbols are ignored below this code point, the start of the Hiragana block.
_FOLDED_CODE_POINTS = 0x3040
_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class NGrams:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Letters are lowercased, and all other characters map to the same separator. Separator-only n-grams hash to
    bucket 0, which is never scored.
    """

    longest: int = 4
    bits: int = 18

    def buckets(self, texts: Iterable[str]) -> Iterator[tuple[Pages, np.ndarray]]:
        """Yield pages of ``texts`` with their n-gram bucket ids: one row per length, one column per position."""
        folding_table = _build_case_folding_table()
        for pages in paginate_texts(
            (f" {text}{' ' * (self.longest - 1)}" for text in texts), self.longest
        ):
            padded_text = "".join(pages.contents) + " " * (self.longest - 1)
            code_points = folding_table.take(
                np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
            )
            hashes = np.zeros(pages.offsets[-1], np.uint32)
            buckets = np.empty((self.longest, len(hashes)), np.intp)
            for offset in range(self.longest):
                hashes = (
                    hashes + code_points[offset : offset + len(hashes)]
                ) * np.uint32(_MULTIPLIER)
                buckets[offset] = (hashes * np.uint32(2 * offset + 1)) >> (
                    32 - self.bits
                )
            buckets[:, pages.overhang] = 0
            yield pages, buckets


def _build_case_folding_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = map(chr, range(_FOLDED_CODE_POINTS))
    table[:_FOLDED_CODE_POINTS] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    ]
    return table


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted ``languages``, their ``log_priors``, and ``log_likelihoods`` by bucket and language."""

    ngrams: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full text of every row where both ``text`` and ``lang`` are non-null.

    Rows are not deduplicated, and other columns are ignored. With no labelled rows, the model has no languages.
    """
    labelled = docs.select("text", "lang").dropna()
    n_buckets = 1 << ngrams.bits
    max_languages = MAX_MODEL_CELLS >> ngrams.bits
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{ngrams.bits} bits allow at most {max_languages} languages; use fewer bits"
        )
    languages = tuple(sorted(doc_counts))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * n_buckets, np.int64)
        for batch in batches:
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
                * n_buckets
            )
            for pages, buckets in ngrams.buckets(
                text.as_py() for text in batch["text"]
            ):
                np.add.at(
                    counts,
                    (
                        buckets
                        + np.repeat(lang_offsets[pages.rows], np.diff(pages.offsets))
                    ).ravel(),
                    1,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    totals = (
        labelled.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[:, 0] = 0
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros((n_buckets, len(languages)), np.float32)
    log_likelihoods[seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    ).T
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(ngrams, languages, log_priors, log_likelihoods)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns one row per input row with ``doc_id``, ``lang_pred`` (the most likely language) and ``score`` (its
    posterior probability).

    Predictions use only ``text``, without truncation. Ties go to the first language in sort order. Text that is
    null or has no letters is `UNDETERMINED` with score 0, as is all text if the model has no languages. Null ids
    and duplicate rows are treated like any other row, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    if not model.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    ngrams = model.ngrams
    languages = model.languages
    log_priors = model.log_priors

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        log_joint = np.tile(log_priors, (batch.num_rows, 1))
        for pages, buckets in ngrams.buckets(text.as_py() for text in batch["text"]):
            # Equivalent to multiplying a sparse n-gram count matrix (one row per page) by the log-likelihoods.
            position_scores = sum(
                log_likelihoods_bc.value.take(bucket_ids, axis=0)
                for bucket_ids in buckets
            )
            np.add.at(
                log_joint,
                pages.rows,
                np.add.reduceat(position_scores, pages.offsets[:-1], dtype=np.float64),
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = pa.array(languages).take(log_joint.argmax(axis=1))
        has_letter = pc.match_substring_regex(batch["text"], r"\pL")
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                "score": pc.if_else(has_letter, posterior, 0.0),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(predict, batches),
        "doc_id long, lang_pred string, score double",
    )
