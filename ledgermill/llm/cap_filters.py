"""Spherical-cap filters based on random product codes.

A filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold. Similar vectors tend to
pass the same filters. The directions of a product code are all concatenations of one short codeword per block of
coordinates, so the few filters that a vector passes can be enumerated without scanning millions of others. See
Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching", 2016.
"""

from dataclasses import dataclass

import numpy as np

# Lower-dimensional vectors are embedded in this many dimensions so that caps are always narrow.
MIN_DIMENSIONS = 63


@dataclass(frozen=True)
class CapFilters:
    """Settings for ``codes`` independent product codes with ``words ** blocks`` filters each.

    On average, a vector passes ``passed`` filters per code. More codes improve recall. Larger codes reduce false
    positives: by default, one in five million unrelated vectors passes a given filter, so the cost per vector stays
    nearly constant up to a few billion vectors.
    """

    codes: int = 24
    blocks: int = 3
    words: int = 256
    passed: float = 3.0
    seed: int = 0


class Decoder:
    """Product code decoder for vectors of dimension ``length``. Each task regenerates the same codes from the seed."""

    def __init__(self, filters: CapFilters, length: int):
        rng = np.random.default_rng([filters.seed, length])
        block_length = -(-max(length, MIN_DIMENSIONS) // filters.blocks)
        dimensions = block_length * filters.blocks
        self._first_code = length * filters.codes
        self.bound = cap_bound(
            dimensions, filters.passed / filters.words**filters.blocks
        )
        # One matrix per code and block, mapping a vector to its inner products with the block's codewords.
        self.codebooks = []
        for _ in range(filters.codes):
            rotation = np.linalg.qr(rng.standard_normal((dimensions, length)))[0]
            codewords = rng.standard_normal(
                (filters.blocks, block_length, filters.words)
            )
            codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * np.sqrt(
                filters.blocks
            )
            self.codebooks.append(
                rotation.reshape(filters.blocks, block_length, length).transpose(
                    0, 2, 1
                )
                @ codewords
            )

    def passed_filters(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (row index, filter ID) pairs, as two arrays, for every filter that each vector passes.

        Codewords are selected block by block. A candidate is pruned if even the best codewords of the remaining
        blocks can't bring it up to the threshold, so every remaining candidate leads to a matching filter.
        """
        all_rows, all_filter_ids = [], []
        for code_id, codebook in enumerate(self.codebooks, self._first_code):
            scores = unit_vectors @ codebook
            max_scores = scores.max(axis=2)
            rows = np.arange(len(unit_vectors))
            filter_ids = np.full(len(unit_vectors), code_id)
            slack = max_scores.sum(axis=0) - self.bound
            for losses in max_scores[:, :, None] - scores:
                candidate_idx, codeword_idx = np.nonzero(losses[rows] <= slack[:, None])
                rows = rows[candidate_idx]
                filter_ids = filter_ids[candidate_idx] * losses.shape[1] + codeword_idx
                slack = slack[candidate_idx] - losses[rows, codeword_idx]
            all_rows.append(rows)
            all_filter_ids.append(filter_ids)
        rows = np.concatenate(all_rows)
        filter_ids = np.concatenate(all_filter_ids)
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]

    def nearest_filters(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest filter in the first code for each row of ``unit_vectors``."""
        filter_ids = np.full(len(unit_vectors), self._first_code)
        for scores in unit_vectors @ self.codebooks[0]:
            filter_ids = filter_ids * scores.shape[1] + scores.argmax(axis=1)
        return filter_ids


def cap_bound(dimensions: int, fraction: float) -> float:
    """Return the cosine threshold of a spherical cap that covers the given ``fraction`` of the unit sphere."""
    cosines = np.linspace(1, -1, 40_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(
        cosines[
            np.searchsorted(cumulative_area, min(fraction, 1) * cumulative_area[-1])
        ]
    )
