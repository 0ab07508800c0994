"""Pack document chunks into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared chunk lengths,
assuming no cross-document attention). Chunks are packed in descending order of length. Among the sequences where a
chunk fits all three limits, it is assigned to the one left with the smallest weighted norm of remaining capacity
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).

Chunks are hash-partitioned into pools of a fixed expected size and packed in parallel. All pools have the same
length distribution, so the overhead is less than one sequence per pool. Only lengths are shuffled to the pools.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64, zeroifnull

from ledgermill.operators.sizing import shuffle_partitions
from ledgermill.workspace import materialize_with_row_id

PIECES_PER_POOL = 20_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, with a penalty weight for the unused fraction of each.

    Unused tokens are the real waste, so by default the other two dimensions only break near-ties.
    """

    tokens: int = 2048
    documents: int = 512
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def pack_pieces(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack ``chunks`` by ``length``, adding a ``sequence_id`` and an ``offset`` (from 0, no gaps) to each row.

    Existing columns with those two names are overwritten, and all others are preserved. Duplicate rows are packed
    separately, chunks of equal length are packed in input order, and a null length is treated as 0. Empty input
    returns no rows. A chunk that does not fit in an empty sequence raises an error.
    """
    indexed = materialize_with_row_id(chunks.select(struct("*").alias("piece")), "row")
    num_pools = max(1, math.ceil(indexed.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        ordered = pool.sort_by([("length", "descending"), ("row", "ascending")])
        sequence_ids, offsets = pack_best_fit(ordered["length"].to_numpy(), capacity)
        return pa.table(
            {
                "row": ordered["row"],
                "sequence_id": ordered["row"].take(sequence_ids),
                "offset": offsets,
            }
        )

    length = zeroifnull(col("piece.length")).cast("long")
    pooled = indexed.select(
        "row",
        length.alias("length"),
        pmod(xxhash64("row"), lit(num_pools)).alias("pool"),
    )
    # Packing is CPU-heavy relative to its input size, so set the partition count explicitly instead of relying on AQE.
    by_pool = pooled.repartition(
        shuffle_partitions(chunks.sparkSession), "pool"
    ).groupBy("pool")
    assignments = by_pool.applyInArrow(
        pack_pool, "row long, sequence_id long, offset long"
    )
    packed_chunk = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed.join(assignments, "row")
        .select(packed_chunk.alias("piece"))
        .select("piece.*")
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in order and return each one's sequence ID (the index of that sequence's first chunk) and offset."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention])
    scale = (np.array(capacity.weights) / limits) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    if (demands > limits).any():
        raise ValueError(f"a piece of {lengths.max()} tokens doesn't fit {capacity}")

    remaining = np.empty((3, len(lengths)), np.int64)
    open_ids = np.empty(len(lengths), np.int64)
    open_count = 0
    sequence_ids = np.empty_like(open_ids)
    offsets = np.empty_like(open_ids)
    for chunk_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :open_count] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        fits = residual.min(axis=0) >= 0
        if fits.any():
            best_bin = candidates[
                np.where(
                    fits, scale @ np.square(residual, dtype=float), np.inf
                ).argmin()
            ]
        else:
            best_bin, open_count = open_count, open_count + 1
            remaining[:, best_bin], open_ids[best_bin] = limits, chunk_idx
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            open_ids[best_bin],
            capacity.tokens - remaining[0, best_bin],
        )
        remaining[:, best_bin] -= demand
        if not remaining[:, best_bin].all():
            open_count -= 1
            remaining[:, best_bin], open_ids[best_bin] = (
                remaining[:, open_count],
                open_ids[open_count],
            )
    return sequence_ids, offsets
