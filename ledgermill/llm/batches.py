"""Executor-side helpers for processing Arrow batches with NumPy in bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Arrays of roughly this many elements fit in the CPU cache.
PAGE_SIZE = 1 << 16
# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive integers far apart.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must be numeric and contain no nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a non-null list column into its values and offsets (see `counts_to_offsets`)."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a non-null string or binary column into its bytes and offsets (see `counts_to_offsets`)."""
    large_binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        large_binary.buffers()[1],
        np.int64,
        len(large_binary) + 1,
        8 * large_binary.offset,
    )
    return (
        np.frombuffer(large_binary.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, which count elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose ``sizes`` sum to less than ``limit``, excluding each slice's last row."""
    for start, end in pairwise(run_offsets(counts_to_offsets(sizes)[:-1] // limit)):
        yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``keys`` to roughly ``target_rows`` rows without splitting a group."""
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            combined = pa.concat_batches([*pending, batch.slice(start, target_rows)])
            last_group_start = run_offsets(*columns(combined, *keys))[-2]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending


@dataclass(frozen=True)
class Pages:
    """A batch of text slices: ``contents[i]`` comes from text ``rows[i]`` at offset ``starts[i]``. See `paginate_texts`."""

    rows: np.ndarray
    starts: np.ndarray
    contents: Sequence[str] | Sequence[bytes]
    window: int

    @property
    def offsets(self) -> np.ndarray:
        """Page offsets in the concatenated contents (see `counts_to_offsets`)."""
        return counts_to_offsets([len(content) for content in self.contents])

    @property
    def overhang(self) -> np.ndarray:
        """Start positions in the concatenated contents where a window would cross a page boundary."""
        return (self.offsets[1:, None] - np.arange(1, self.window)).ravel()


def paginate_texts(
    texts: Iterable[str] | Iterable[bytes], window_size: int, page: int = PAGE_SIZE
) -> Iterator[Pages]:
    """Split long texts and group short ones into similarly sized batches for sliding-window processing.

    Each page holds up to ``page`` windows, and every window belongs to exactly one page.
    """
    rows, starts, contents, batch_size = [], [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text) - window_size + 1, page):
            rows.append(row)
            starts.append(start)
            contents.append(text[start : start + page + window_size - 1])
            batch_size += len(contents[-1])
            if batch_size >= PAGE_SIZE:
                yield Pages(np.array(rows), np.array(starts), contents, window_size)
                rows, starts, contents, batch_size = [], [], [], 0
    if contents:
        yield Pages(np.array(rows), np.array(starts), contents, window_size)
