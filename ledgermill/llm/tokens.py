"""Texts as token ids, cut into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgermill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    counts_to_offsets,
    split_batch_by_size,
    concat_ranges,
)
from ledgermill.llm.expressions import text_or_empty

# The text that is encoded at a time, and the most that a Python worker remembers of words and their ids.
MAX_BATCH_BYTES = 4 << 20
CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_PUNCTUATION = _byte_class(b".,;:!?")
_BLANK = _byte_class(b" \n")
# The second last byte of every white-space character beyond ASCII is one of these.
_IN_WIDE_SPACE = _byte_class(b"\x80\x81\x9a\xc2")


class WordCachingEncoder:
    """Gives exactly the ids of ``tokenizer.encode(text, add_special_tokens=False)``, but remembers common words.

    A byte-level tokenizer splits a text by a fixed pattern before it merges anything, so the text may be cut
    wherever that pattern is sure to split. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token is spelt with one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the offsets of the texts among them."""
        if not self._may_cut:
            return self._encode_each(texts)
        data, text_offsets = flatten_bytes(texts)
        is_border = np.zeros(len(data) + 1, bool)
        is_border[text_offsets] = is_border[_safe_split_positions(data)] = True
        borders = np.flatnonzero(is_border)
        ids, word_offsets = flatten_lists(
            self._ids_of(to_binary_array(data, borders).dictionary_encode())
        )
        return ids, word_offsets[np.searchsorted(borders, text_offsets)]

    def _ids_of(self, words: pa.DictionaryArray) -> pa.Array:
        """Most distinct words never come again, so only those that occur twice here are remembered."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        places = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        unknown = np.flatnonzero(places < 0)
        occurrences = words.indices.to_numpy()
        places[unknown] = len(self._words) + np.arange(len(unknown))
        new_words = words.dictionary.take(unknown)
        new_ids = self._encode_chained(new_words)
        found = pa.concat_arrays([self._ids, new_ids]).take(places[occurrences])

        is_common = np.bincount(occurrences)[unknown] > 1
        self._words = pa.concat_arrays([self._words, new_words.filter(is_common)])
        self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_common)])
        return found

    def _encode_chained(self, words: pa.Array) -> pa.Array:
        """A call costs more than a word does, so words are strung together where they are sure to be split again."""
        data, offsets = flatten_bytes(words)
        is_cut = ~np.isin(offsets, _safe_split_positions(data))
        is_cut[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(to_binary_array(data, offsets[is_cut]))
        return pa.ListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text])[0].ids, np.uint32)
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return flatten_lists(pa.array(ids, pa.list_(pa.uint32())))


def _safe_split_positions(data: np.ndarray) -> np.ndarray:
    """The places of punctuation after a letter, and of a space or line break after anything but white space."""
    places = np.flatnonzero((_BLANK | _PUNCTUATION)[data[2:]]) + 2
    here = data[places]
    last = data[places - 1]
    second_last = data[places - 2]
    after_non_space = (last > ord(" ")) & ((last < 0x80) | ~_IN_WIDE_SPACE[second_last])
    return places[np.where(_BLANK[here], after_non_space, _LETTER[last])]


def _splits_at_words(definition: dict) -> bool:
    def is_uncut(added: dict) -> bool:
        content = np.frombuffer(added["content"].encode(), np.uint8)
        looks_around = added["lstrip"] or added["rstrip"] or added["single_word"]
        return (
            added["content"].isascii()
            and not looks_around
            and not (_BLANK | _PUNCTUATION)[content].any()
        )

    usual = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    splitter = definition["pre_tokenizer"] or {}
    is_usual = all(splitter.get(setting) == value for setting, value in usual.items())
    model = definition["model"]
    alters_text = (
        definition["normalizer"]
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    )
    has_all_bytes = model["type"] == "BPE" and model["vocab"].keys() >= set(
        ByteLevel.alphabet()
    )
    return (
        is_usual
        and has_all_bytes
        and not alters_text
        and all(map(is_uncut, definition["added_tokens"]))
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    piece_tokens: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of ``piece_tokens``; only the first may be shorter.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before the piece), ``length``, and ``ids``
    as little-endian unsigned 32-bit numbers. ``tokenizer_file`` is a JSON file of the ``tokenizers`` library,
    which is read here and broadcast. Nothing is shuffled.

    Texts of any length are encoded whole; a null or empty one is just ``end_id``. Null ids and repeated rows give
    pieces like any other row, other columns are ignored, and an empty table gives no rows.
    """
    # A Python worker keeps a broadcast value from task to task, and with it the encoder that is put there.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def cut(rows: pa.RecordBatch, encoder: WordCachingEncoder) -> pa.RecordBatch:
        ids, offsets = encoder.encode(rows["text"])
        totals = np.diff(offsets) + 1
        piece_counts = -(-totals // piece_tokens)
        row = np.repeat(np.arange(rows.num_rows), piece_counts)
        piece = concat_ranges(0, piece_counts)
        end = totals[row] - (piece_counts[row] - 1 - piece) * piece_tokens
        start = np.maximum(end - piece_tokens, 0)
        closed = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(closed, counts_to_offsets(end - start)),
            }
        )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordCachingEncoder(shared.value["definition"])
        for batch in batches:
            for rows in split_batch_by_size(
                batch, pc.binary_length(batch["text"]).to_numpy(), MAX_BATCH_BYTES
            ):
                yield cut(rows, shared.value["encoder"])

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )
