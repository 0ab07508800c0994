import random
from collections import Counter

import numpy as np
import pytest

from ledgermill.llm.repeats import remove_repeats
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
    generate_text,
)


def reference_remove_repeats(rows, width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                repeat_mask[start : start + width] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple(map(tuple, spans)),
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


def assert_matches_reference(spark, rows, width: int, **kwargs) -> list[tuple]:
    actual_rows = remove_repeats(documents(spark, rows), width, **kwargs).collect()
    results = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual_rows
    ]
    assert_same_rows(results, reference_remove_repeats(rows, width))
    return results


def test_removes_repeats_at_exact_byte_offsets(spark):
    exact = generate_text(1, 99)[:400]
    short = generate_text(2, 99)[:399]
    split = generate_text(3, 99)[:420]
    long = generate_text(4, 12_000, "éa漢")
    texts = [
        f"A{exact}B",
        f"CC{exact}",
        f"A{short}B",
        f"C{short}D",
        split,
        split[:210],
        split[210:],
        "z" * 400,
        "y" * 401,
        "ab" * 5000,
        long,
        f"{long[:30_000]}!{long[30_001:]}",
        *["short copy"] * 2,
    ]
    results = assert_matches_reference(
        spark, [*enumerate(texts), *edge_case_rows()], 400
    )
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in results}
    assert [spans_by_doc[doc_id] for doc_id in range(9)] == [
        ((1, 401),),
        ((2, 402),),
        *[()] * 6,
        ((0, 401),),
    ]


@pytest.mark.parametrize(("width", "max_seed_runs"), [(9, 4096), (130, 3)])
def test_handles_overlapping_repeats_and_skewed_buckets(
    spark, as_if_large, width, max_seed_runs
):
    rng = random.Random(width)
    passage = generate_text(5, 60)
    fragments = [
        generate_text(seed, width)[: rng.randint(1, width)] for seed in range(6)
    ] + ["a", "aaaa"]
    overlapping_texts = [
        f"{generate_text(n, 5)}{passage[rng.randint(0, 150) :]}{generate_text(-n, 30)}"
        for n in range(100, 200)
    ]
    assert_matches_reference(
        spark,
        list(enumerate(generate_fuzz_texts(width, fragments, 150) + overlapping_texts)),
        width,
        max_seed_runs=max_seed_runs,
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 200)), (2, None)]])
def test_tables_without_repeats(spark, rows):
    assert_matches_reference(spark, rows, 400)
