"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash", 2020, and Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of
probability distributions", 2018. If no shingle repeats within a text, this reduces to standard Jaccard similarity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgermill.llm.batches import (
    GOLDEN_GAMMA,
    flatten_lists,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)


@dataclass(frozen=True)
class Shingles:
    """Flattened arrays of each text's distinct shingle ``hashes`` and their relative frequencies (``weights``)."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_hashes: pa.Array, width: int) -> "Shingles":
        """Build shingles from texts with at least one word. A text shorter than ``width`` words yields one shingle."""
        words, word_offsets = flatten_lists(word_hashes)
        padded = np.insert(
            words.view(np.uint64), np.repeat(word_offsets[1:], width - 1), 0
        )
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * np.uint64(GOLDEN_GAMMA)
                + padded[shift : shift + len(rolling_hashes)]
            )
        counts = np.maximum(np.diff(word_offsets) - width + 1, 1)
        text_ids = np.arange(len(counts))
        hashes = rolling_hashes[
            concat_ranges(word_offsets[:-1] + text_ids * (width - 1), counts)
        ]
        text_idx = np.repeat(text_ids, counts)
        for start, end in pairwise(counts_to_offsets(counts)):
            hashes[start:end].sort()
        bounds = run_offsets(text_idx, hashes)
        text_idx = text_idx[bounds[:-1]]
        return cls(
            hashes[bounds[:-1]],
            np.diff(bounds) / counts[text_idx],
            counts_to_offsets(np.bincount(text_idx)),
        )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one signature row per text. Two texts match in a register with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random register,
    which stores the shingle that arrives first. A shingle is dropped once it can no longer improve any register of its
    text, so most shingles in a long text need only one draw. The remaining shingles draw more arrivals on each pass.
    """
    counts = np.diff(shingles.offsets)
    min_times = np.full(len(counts) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    hashes = shingles.hashes
    rates = shingles.weights
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)
        random_bits = mix64(hashes + mix64(steps + 1)[:, None])
        wait_times = -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        times = last_times + np.cumsum(wait_times, axis=0) / rates
        slots = text_idx * num_registers + (
            ((random_bits & 0xFFFFFF) * np.uint64(num_registers)) >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[slots])
        signatures[slots.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        rates = rates[active]
        last_times = times[-1, active]
        num_draws += len(steps)
    return signatures.reshape(-1, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per text and band, hashed from the band index and its register values."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys) + registers
    return keys.view(np.int64)


def similarity_upper_bound(
    left_overlap: np.ndarray, right_overlap: np.ndarray
) -> np.ndarray:
    """Return an upper bound on two texts' similarity, given the total weight of their shared shingles in each."""
    product = left_overlap * right_overlap
    return np.divide(
        product,
        left_overlap + right_overlap - product,
        out=np.zeros_like(product),
        where=product > 0,
    )


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the probability Jaccard similarity of two texts from the weights of their shared shingles in each.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(left[j] / left[i], right[j] / right[i])``. After
    sorting by ``left / right``, the first term is the maximum for ``j >= i`` and the second for ``j < i``.
    """
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_sum = 1 - (np.cumsum(left) - left)
    right_prefix_sum = 1 - right.sum() + np.cumsum(right) - right
    return float(np.sum(1 / (left_suffix_sum / left + right_prefix_sum / right)))
