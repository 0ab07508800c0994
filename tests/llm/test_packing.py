import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgermill.llm import tokens
from ledgermill.llm.packing import SequenceCapacity, pack_best_fit, pack_pieces
from ledgermill.operators.frames import literal_table
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    "word",
    "Éa",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    ".",
    ",",
    "!?",
    "'s",
    "'",
    "12",
    "😀",
    "à",
    "<|endoftext|>",
    *"\x1c\x7f\x85\u00a0\u1680\u2003\u2028\u205f\u3000",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            range(len(token_ids) % 2048 or 2048, len(token_ids) + 1, 2048)
        ):
            start = max(0, end - 2048)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return chunks


def get_sequence_lengths(packed_rows) -> list[list[int]]:
    """Return the chunk lengths for each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cache_bytes", [0, tokens.CACHE_BYTES])
def test_word_cache_preserves_token_ids(name, cache_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", cache_bytes)
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = tokens.WordCachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        [""],
        generate_fuzz_texts(5, EDGE_CASE_FRAGMENTS, 2000),
        ["", *generate_fuzz_texts(6, EDGE_CASE_FRAGMENTS, 2000, longest=4), ""],
    ):
        token_ids, offsets = encoder.encode(pa.array(texts))
        encoded = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_chunks_match_reference_tokenization(spark):
    rows = [
        *((length, " a" * length) for length in (2046, 2047, 2048, 4095)),
        *edge_case_rows(),
    ]
    chunks = tokens.tokenize_into_pieces(
        documents(spark, rows), tokenizer_file()
    ).collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in chunks], reference_chunks(rows)
    )


def test_pools_pack_all_chunks_with_little_unused_capacity(spark):
    rng = random.Random(1)
    rows = [
        (min(2048, int(rng.lognormvariate(6, 1.2)) + 1), n % 7, "own", "own")
        for n in range(6000)
    ]
    chunks_df = literal_table(
        spark, rows, "length long, row long, pool string, offset string"
    )
    packed_df = pack_pieces(chunks_df, pool_size=1500)
    assert packed_df.columns == ["length", "row", "pool", "offset", "sequence_id"]
    assert_same_rows(
        packed_df.select("length", "row", "pool").collect(), [row[:3] for row in rows]
    )
    sequences = get_sequence_lengths(packed_df.collect())
    assert max(map(sum, sequences)) <= 2048
    assert len(sequences) <= math.ceil(sum(row[0] for row in rows) / 2048) + 4


@pytest.mark.parametrize(
    ("capacity", "lengths", "openers"),
    [
        (SequenceCapacity(10, 10, 100), [7, 6, 3, 2, 2], [0, 1, 0, 1, 1]),
        (SequenceCapacity(10, 2, 100), [1, 1, 1, 1, 1], [0, 0, 2, 2, 4]),
        (SequenceCapacity(10, 10, 40), [6, 4, 2], [0, 1, 0]),
        (SequenceCapacity(20, 3, 400, weights=(1, 0, 0)), [18, 8, 7, 1], [0, 1, 1, 0]),
        (SequenceCapacity(20, 3, 400, weights=(0, 1, 0)), [18, 8, 7, 1], [0, 1, 1, 1]),
    ],
)
def test_best_fit_respects_capacity_limits_and_weights(capacity, lengths, openers):
    assert pack_best_fit(np.array(lengths), capacity)[0].tolist() == openers


def test_handles_empty_input_and_null_length_and_rejects_oversized_chunk(spark):
    assert (
        pack_pieces(
            tokens.tokenize_into_pieces(documents(spark, []), tokenizer_file())
        ).collect()
        == []
    )
    assert (
        pack_pieces(literal_table(spark, [(None,)], "length long")).first().offset == 0
    )
    with pytest.raises(ValueError, match="2049 tokens"):
        pack_best_fit(np.array([2049]), SequenceCapacity())
