import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ledgermill.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bound,
)
from tests.llm.corpus import assert_same_rows, documents, edge_case_rows, generate_text


def reference_similarity(left: Counter, right: Counter) -> Fraction:
    pair_counts = Counter((left[shingle], right[shingle]) for shingle in left | right)
    return sum(
        Fraction(
            count * x * y,
            sum(
                frequency * max(a * y, b * x)
                for (a, b), frequency in pair_counts.items()
            ),
        )
        for (x, y), count in pair_counts.items()
        if x and y
    )


def reference_clusters(texts: list[str]) -> list[int]:
    shingles = [
        Counter(zip(*(text.lower().split()[offset:] for offset in range(5))))
        for text in texts
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and reference_similarity(
            shingles[i], shingles[j]
        ) >= Fraction(4, 5):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_signatures_approximate_exact_similarity():
    rng = np.random.default_rng(1)
    for vocab_size in (2, 10, 300):
        texts = [(rng.zipf(1.5, size) % vocab_size).tolist() for size in (30, 400)]
        left, right = map(Counter, texts)
        exact = float(reference_similarity(left, right))
        shared_weights = [
            np.array([counts[word] / counts.total() for word in left & right])
            for counts in (left, right)
        ]
        assert probability_jaccard(*shared_weights) == pytest.approx(exact)
        assert (
            similarity_upper_bound(
                *(weights.sum(keepdims=True) for weights in shared_weights)
            )
            >= exact - 1e-12
        )

        signatures = compute_signatures(Shingles.of(pa.array(texts), 1), 4096)
        assert (signatures[0] == signatures[1]).mean() == pytest.approx(exact, abs=0.03)
        assert (
            compute_signatures(Shingles.of(pa.array(texts[1:]), 1), 4096)[0]
            == signatures[1]
        ).all()


@pytest.mark.parametrize("block_words", [1 << 16, 1500])
def test_clusters_match_all_pairs_reference(spark, as_if_large, block_words):
    rng = random.Random(2)
    prefix = generate_text(3, 70)
    chain = [generate_text(1, 100)]
    while len(chain) < 25:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    dense_cluster = [
        apply_random_edits(generate_text(2, 130), rng.randint(1, 3), rng)
        for _ in range(80)
    ]
    prefixed = [
        f"{prefix} {generate_text(n, rng.randint(5, 40))}" for n in range(10, 50)
    ]
    near_threshold = [
        generate_text(4, 44),
        generate_text(4, 54),
        generate_text(5, 44),
        generate_text(5, 55),
        generate_text(4, 44).upper(),
    ]
    repetitive = [
        f"{generate_text(6, 5)} " * 200 + generate_text(seed, 20) for seed in (7, 8)
    ]
    texts = [
        *near_threshold,
        *repetitive,
        *chain,
        *dense_cluster,
        *prefixed,
        *[generate_text(9, 30)] * 20,
    ]

    labels = reference_clusters(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(block_words=block_words)
    )
    assert labels[:7] == [0, 0, 2, 3, 0, 5, 5]
    assert_same_rows(
        clusters_df.collect(),
        [(n, label, labels.count(label), n == label) for n, label in enumerate(labels)],
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    duplicates = [
        (None, generate_text(1, 50)),
        (7, generate_text(1, 50)),
        (8, generate_text(1, 51)),
        (20, "two words"),
        (21, "Two  words"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicates + edge_case_rows())
    )
    expected = {duplicates[1], duplicates[3], *edge_case_rows()} - {
        (9001, ""),
        (None, None),
    }
    assert_same_rows(deduplicated_df.collect(), documents(spark, expected).collect())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
