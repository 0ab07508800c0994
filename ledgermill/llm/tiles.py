"""Pairwise comparison within groups of any size, with bounded task size and without materializing a row per pair.

Each group is split into blocks, and each pair of blocks to compare forms a tile. A task compares the two sides of a
tile in memory and emits only derived results, such as counts or a spanning forest.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgermill.llm.batches import columns, run_offsets, rebatch_by_group
from ledgermill.operators.sizing import shuffle_partitions
from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize_step

TILE_KEYS = ("group", "low", "high")


def assign_tiles(
    members: DataFrame, block_size: int, among_probes: bool = True
) -> DataFrame:
    """Assign members to tiles so that each probe is paired with every other member of its group in exactly one tile.

    ``members`` has one row per ``group`` and ``node``, with the node's ``weight`` and whether it is a ``probe``.
    The weights in a block sum to about ``block_size``. If ``among_probes`` is false, probes pair only with non-probes.

    Returns the member columns, the `TILE_KEYS`, and ``left`` and ``right`` flags for the tile side (both may be true).
    """
    is_probe = col("probe")
    weight = least("weight", lit(block_size))
    group_stats = members.groupBy("group").agg(
        count("*").alias("seats"),
        F.sum(when(is_probe, weight)).alias("probes"),
        F.sum(when(is_probe, 0).otherwise(weight)).alias("others"),
    )
    fits_one_tile = col("probes") + col("others") <= block_size
    block_counts = group_stats.filter("seats > 1 AND probes > 0").select(
        "group",
        ceil(col("probes") / block_size).alias("probe_blocks"),
        when(fits_one_tile, 0)
        .otherwise(ceil(col("others") / block_size))
        .alias("other_blocks"),
    )

    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block_id = when(is_probe | (other_blocks == 0), pmod(node_hash, probe_blocks))
    block_id = block_id.otherwise(probe_blocks + pmod(node_hash, other_blocks))
    last_block = when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1
    first_block = (
        lit(0)
        if among_probes
        else when(is_probe, least(probe_blocks, last_block)).otherwise(0)
    )
    replicated = skew_join(members, materialize_step(block_counts), "group").withColumn(
        "met", explode(sequence(first_block, last_block))
    )
    return replicated.select(
        *members.columns,
        least(block_id, "met").alias("low"),
        greatest(block_id, "met").alias("high"),
        (is_probe & (block_id <= col("met"))).alias("left"),
        (~is_probe | (lit(among_probes) & (block_id >= col("met")))).alias("right"),
    )


def map_tiles(
    assignments: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_size: int,
    *extra_cols: Column | str
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, each with about ``batch_size`` rows and including ``extra_cols``.

    Comparison costs far more than the input size suggests, so the partitions are prevented from being coalesced.
    """
    partitioned = assignments.repartition(
        shuffle_partitions(assignments.sparkSession), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, "node")
    projected = partitioned.select(*TILE_KEYS, "left", "right", *extra_cols)
    return projected.mapInArrow(
        lambda batches: map(compare, rebatch_by_group(batches, TILE_KEYS, batch_size)),
        schema,
    )


def iter_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice, the left and right indices within that slice, and a mask of the pairs to compare."""
    is_left, is_right = columns(batch, "left", "right")
    for start, end in pairwise(run_offsets(*columns(batch, *TILE_KEYS))):
        rows = slice(start, end)
        left = np.flatnonzero(is_left[rows])
        right = np.flatnonzero(is_right[rows])
        yield rows, left, right, (left[:, None] < right) | ~is_left[rows][right]
