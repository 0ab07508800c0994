"""Distributed prefix doubling, as used in suffix array construction, up to a given depth.

Each position is initially ranked by its first few bytes. Each round sorts the pairs (rank, rank at an offset) and
re-ranks the positions by them, doubling the prefix length that a rank represents. Positions with a unique rank are
discarded, since their longer prefixes cannot repeat. See Dementiev, Kärkkäinen, Mehnert and Sanders,
"Better external memory suffix array construction", 2008.

Storing one row per position would take about twenty times the size of the text. Only rank equality matters here,
so a prefix's rank is the lowest position at which it occurs. Within a repeated substring, consecutive positions then
have consecutive ranks and can be run-length encoded as a single (``position``, ``rank``, ``length``) row.

Identical runs are deduplicated before sorting and each sort bucket is bounded in size, so even a passage that makes
up a third of the corpus does not create a hot key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from ledgermill.llm.batches import (
    columns,
    flatten_bytes,
    counts_to_offsets,
    paginate_texts,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from ledgermill.llm.minimizers import doubling_steps, minimizer_runs
from ledgermill.operators.sizing import shuffle_partitions
from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize_step

# Length of the seed prefixes, which are ranked by their raw bytes, and the maximum number of seed runs per bucket.
SEED_BYTES = 50
MAX_SEED_RUNS = 4096
# Runs of rank pairs are split wherever the first rank crosses a multiple of this value, so each bucket has fewer
# than RANK_BLOCK ** 2 distinct runs.
RANK_BLOCK = 256
_BATCH_ROWS = 1024


def find_repeated_positions(
    segments: DataFrame, depth: int, stride: int, max_seed_runs: int = MAX_SEED_RUNS
) -> DataFrame:
    """Return runs (``position``, ``length``) of all positions whose next ``depth`` bytes also occur elsewhere.

    ``segments`` holds the binary ``content`` starting at each ``position``. Positions must be distinct multiples of
    ``stride`` and contents must be shorter than ``stride``, so that no prefix crosses a segment boundary.
    """
    seed = min(SEED_BYTES, depth)
    ranks = _assign_ranks(
        _seed_runs(segments, seed, max_seed_runs),
        ["content"],
        partial(_label_equal_prefixes, seed),
    )
    for offset in doubling_steps(seed, depth):
        pairs = materialize_step(_rank_pairs(ranks, offset, stride))
        if pairs.isEmpty():
            return pairs.select("position", "length")
        ranks = _assign_ranks(pairs, ["diagonal", "first"], _label_equal_pairs)
    return ranks.select("position", "length")


def _seed_runs(segments: DataFrame, seed: int, max_runs: int) -> DataFrame:
    """Group all positions into runs with their bytes, assigning equal prefixes to the same ``bucket``.

    The bucket key is the prefix's minimizer. Oversized buckets fall back to a hash of the full prefix.
    """

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = batch["position"].to_numpy()
            for pages in paginate_texts(
                (content.as_py() for content in batch["content"]), seed
            ):
                runs = minimizer_runs(pages, max(1, seed // 3))
                bounds = zip(
                    runs.page.tolist(),
                    runs.start.tolist(),
                    (runs.start + runs.count + seed - 1).tolist(),
                )
                yield pa.record_batch(
                    {
                        "bucket": runs.key,
                        "position": (positions[pages.rows] + pages.starts)[runs.page]
                        + runs.start,
                        "length": runs.count,
                        "content": [
                            pages.contents[page][start:end]
                            for page, start, end in bounds
                        ],
                    }
                )

    schema = "bucket long, position long, length long, content binary"
    runs = segments.select("position", "content").mapInArrow(split_into_runs, schema)
    hot_buckets = materialize_step(
        runs.groupBy("bucket").count().filter(col("count") > max_runs)
    )
    if hot_buckets.isEmpty():
        return runs
    flagged_runs = skew_join(runs, hot_buckets, "bucket", "left")
    is_hot = col("count").isNotNull()
    offset = col("skip")
    prefix = substr("content", offset + 1, lit(seed))
    max_offset = when(is_hot, col("length") - 1).otherwise(0)
    return flagged_runs.withColumn(
        "skip", explode(sequence(lit(0), max_offset.cast("int")))
    ).select(
        when(is_hot, xxhash64(lit(1), prefix)).otherwise(col("bucket")).alias("bucket"),
        (col("position") + offset).alias("position"),
        when(is_hot, 1).otherwise(col("length")).alias("length"),
        when(is_hot, prefix).otherwise(col("content")).alias("content"),
    )


def _label_equal_prefixes(seed: int, runs: pa.RecordBatch) -> np.ndarray:
    """Label each position in ``runs`` with a small integer that uniquely identifies its ``seed``-byte prefix."""
    data, offsets = flatten_bytes(runs["content"])
    prefixes = np.lib.stride_tricks.sliding_window_view(data, seed)[
        concat_ranges(offsets[:-1], runs["length"].to_numpy())
    ]
    values = pa.Array.from_buffers(
        pa.binary(seed), len(prefixes), [None, pa.py_buffer(prefixes)]
    )
    return values.dictionary_encode().indices.to_numpy().astype(np.intp)


def _rank_pairs(ranks: DataFrame, offset: int, stride: int) -> DataFrame:
    """Return runs of positions where the ranks at both ``position`` and ``position + offset`` are non-unique.

    ``first`` is the rank of a run's first position, and ``first + diagonal`` is the rank ``offset`` bytes later.
    """

    def build_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        position, rank, length = columns(batch, "position", "rank", "length")
        bounds = run_offsets(position - counts_to_offsets(length)[:-1], rank - position)
        start = position[bounds[:-1]]
        end = (position + length)[bounds[1:] - 1]
        shift = (rank - position)[bounds[:-1]]

        first_overlap = np.searchsorted(end, start + offset, side="right")
        overlap_counts = np.searchsorted(start, end + offset) - first_overlap
        left = np.repeat(np.arange(len(start)), overlap_counts)
        right = concat_ranges(first_overlap, overlap_counts)
        low = np.maximum(start[left], start[right] - offset) + shift[left]
        high = np.minimum(end[left], end[right] - offset) + shift[left]

        block_counts = (high - 1) // RANK_BLOCK - low // RANK_BLOCK + 1
        run_idx = np.repeat(np.arange(len(low)), block_counts)
        block_start = concat_ranges(low // RANK_BLOCK, block_counts) * RANK_BLOCK
        first_rank = np.maximum(low[run_idx], block_start)
        return pa.record_batch(
            {
                "position": first_rank - shift[left][run_idx],
                "length": np.minimum(high[run_idx], block_start + RANK_BLOCK)
                - first_rank,
                "first": first_rank,
                "diagonal": (shift[right] + offset - shift[left])[run_idx],
            }
        )

    by_segment = ranks.withColumn("stretch", expr(f"position div {stride}"))
    schema = "position long, length long, first long, diagonal long"
    pairs = _map_sorted(by_segment, ["stretch", "position"], build_pairs, schema)
    return pairs.withColumn(
        "bucket", xxhash64("diagonal", expr(f"first div {RANK_BLOCK}"))
    )


def _label_equal_pairs(runs: pa.RecordBatch) -> np.ndarray:
    """Label each position in the sorted ``runs`` with a small integer that uniquely identifies its rank pair."""
    diagonal, first_rank, length = columns(runs, "diagonal", "first", "length")
    block_sizes = np.diff(run_offsets(diagonal, first_rank // RANK_BLOCK))
    return concat_ranges(
        np.repeat(np.arange(len(block_sizes)), block_sizes) * RANK_BLOCK
        + first_rank % RANK_BLOCK,
        length,
    )


def _assign_ranks(
    runs: DataFrame,
    key_cols: Sequence[str],
    label_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Sort runs by ``bucket`` and ``key_cols``, and set each position's rank to the lowest position with its label.

    Returns runs of ``position``, ``rank`` and ``length``, excluding positions whose label is unique.
    """

    def rank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        position, length, copies = columns(batch, "position", "length", "copies")
        labels = label_fn(batch)
        run_idx = np.repeat(np.arange(batch.num_rows), length)
        min_positions = np.full(labels.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_positions, labels, concat_ranges(position, length))
        ranks = min_positions[labels]
        is_repeated = (np.bincount(labels, np.repeat(copies, length)) > 1)[labels]
        bounds = run_offsets(run_idx, is_repeated, ranks - np.arange(len(ranks)))
        starts, lengths = (
            values[is_repeated[bounds[:-1]]]
            for values in (bounds[:-1], np.diff(bounds))
        )
        return pa.record_batch(
            {
                "bucket": batch["bucket"].take(run_idx[starts]),
                "variant": batch["variant"].take(run_idx[starts]),
                "skip": starts - counts_to_offsets(length)[run_idx[starts]],
                "rank": ranks[starts],
                "length": lengths,
            }
        )

    run_hash = xxhash64(*key_cols, "length").alias("variant")
    distinct_runs = runs.groupBy("bucket", *key_cols, "length").agg(
        F.min("position").alias("position"), count("*").alias("copies")
    )
    schema = "bucket long, variant long, skip long, rank long, length long"
    ranks = _map_sorted(
        distinct_runs.select("*", run_hash), ["bucket", *key_cols], rank_batch, schema
    )
    # Both join inputs come directly from a shuffle, so AQE can split partitions skewed by a frequent passage.
    joined = runs.select("bucket", run_hash, "position").join(
        materialize_step(ranks), ["bucket", "variant"]
    )
    return joined.selectExpr("position + skip AS position", "rank", "length")


def _map_sorted(
    df: DataFrame,
    sort_cols: Sequence[str],
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to sorted batches, keeping rows with the same ``sort_cols[0]`` value in the same batch."""
    sorted_df = df.repartition(
        shuffle_partitions(df.sparkSession), sort_cols[0]
    ).sortWithinPartitions(*sort_cols)
    return sorted_df.mapInArrow(
        lambda batches: map(
            batch_fn, rebatch_by_group(batches, sort_cols[:1], _BATCH_ROWS)
        ),
        schema,
    )
