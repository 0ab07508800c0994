import math

import numpy as np
import pytest

from ledgermill.llm.cap_filters import CapFilters, Decoder
from ledgermill.llm.embedding_duplicates import link_similar_vectors
from tests.llm.corpus import assert_same_rows, documents

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_links(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (next_labels := np.where(adjacency, labels, len(vectors)).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(vectors))
    ]


def test_list_decoding_matches_brute_force_scan():
    decoder = Decoder(CapFilters(codes=1, words=12, passed=20), 64)
    vectors = normalize_vectors(np.random.default_rng(1).standard_normal((2000, 64)))
    a, b, c = vectors @ decoder.codebooks[0]
    cosines = (a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]).reshape(
        2000, -1
    )
    row_indices, filter_ids = decoder.passed_filters(vectors)
    assert np.array_equal(
        [row_indices, filter_ids % 12**3], np.nonzero(cosines >= decoder.bound)
    )
    assert len(row_indices) / 2000 == pytest.approx(20, rel=0.2)


@pytest.mark.parametrize(("length", "least"), [(8, 0.98), (64, 0.99), (384, 0.98)])
def test_recall_at_similarity_threshold(length, least):
    rng = np.random.default_rng(2)
    decoder = Decoder(CapFilters(), length)
    vectors = normalize_vectors(rng.standard_normal((1000, length)))
    hits, rotated_hits = (
        set(zip(*decoder.passed_filters(batch)))
        for batch in (vectors, rotate_vectors(vectors, 0.95, rng))
    )
    assert len({row for row, _ in hits & rotated_hits}) / 1000 >= least


@pytest.mark.parametrize("block", [256, 16])
def test_links_match_all_pairs_reference(spark, as_if_large, block):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((40, 64)))

    def sample_neighbors(center: np.ndarray, count: int, cosine: float) -> np.ndarray:
        return rotate_vectors(np.tile(center, (count, 1)), cosine, rng)

    chain = [base_vectors[2]]
    while len(chain) < 10:
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    near_threshold = sample_neighbors(base_vectors[0], 10, 0.9501)
    dense_clusters = [
        sample_neighbors(base_vectors[0], 80, 0.9997),
        sample_neighbors(near_threshold[0], 60, 0.9997),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *dense_clusters,
            near_threshold,
            sample_neighbors(base_vectors[1], 40, 0.975),
            chain,
            [base_vectors[3] * 7] * 5,
        ]
    )
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    links_df = link_similar_vectors(vectors_df, 0.95, CapFilters(codes=60), block)
    assert_same_rows(links_df.collect(), reference_duplicate_links(vectors))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    parallel_rows = [(5, [1e300, 2e300]), (5, [1e300, 2e300]), (None, [1e-320, 2e-320])]
    valid_rows = [*parallel_rows, (6, [1.0, 2.0, 0.0]), (7, [-1.0, -2.0])]
    links_df = link_similar_vectors(
        documents(
            spark,
            [*valid_rows, *enumerate(invalid_vectors * 2, 10), (None, None)],
            SCHEMA,
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (6, 7, *range(10, 22), None)]
    assert_same_rows(
        links_df.collect(),
        [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), *singletons],
    )


def test_handles_empty_input(spark):
    assert link_similar_vectors(documents(spark, [], SCHEMA)).collect() == []
