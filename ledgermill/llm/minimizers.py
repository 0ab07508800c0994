"""Minimizer keys for sliding text windows. Identical windows always share a key, and adjacent ones usually do.

A window's key is the minimum hash of its k-grams (fixed-length substrings). See Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgermill.llm.batches import GOLDEN_GAMMA, Pages, run_offsets

# The low bits of each hash are replaced by its position, so taking the minimum breaks ties to the left.
_POSITION_MASK = np.uint64((1 << 24) - 1)
MAX_WINDOW = 1 << 20


class MinimizerRuns(NamedTuple):
    """Runs of ``count`` consecutive windows, from ``start`` in ``page``, sharing a minimizer position and ``key``."""

    page: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray


def minimizer_runs(pages: Pages, kgram_size: int) -> MinimizerRuns:
    """Group all windows in ``pages`` into runs that share a minimizer, using k-grams of ``kgram_size`` bytes."""
    hashes = np.frombuffer(
        b"".join(pages.contents) + bytes(pages.window - 1), np.uint8
    ) * np.uint64(GOLDEN_GAMMA)
    for step in doubling_steps(1, kgram_size):
        hashes = (
            hashes[:-step] * np.uint64(pow(GOLDEN_GAMMA, step, 1 << 64)) + hashes[step:]
        )
    window_mins = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(1, pages.window - kgram_size + 1):
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])

    positions = (window_mins & _POSITION_MASK).view(np.int64)
    positions[pages.overhang] = -1
    boundaries = run_offsets(positions)
    is_valid = positions[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_valid]
    offsets = pages.offsets
    page = np.searchsorted(offsets, starts, side="right") - 1
    return MinimizerRuns(
        page,
        starts - offsets[page],
        np.diff(boundaries)[is_valid],
        hashes[positions[starts]].view(np.int64),
    )


def doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increments that grow ``length`` to ``target`` by doubling. The last step is capped to fit."""
    while length < target:
        step = min(length, target - length)
        yield step
        length += step
