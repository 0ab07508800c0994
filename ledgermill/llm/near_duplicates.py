"""Near-duplicate text detection using ProbMinHash, LSH banding and exact verification.

Identical texts collapse into a single node. Two nodes share an edge if their signatures match in at least one band
and their exact probability Jaccard similarity meets the threshold. Clusters are the connected components, which
are computed without materializing all candidate pairs in a bucket:

1. Verify each bucket member against a single pivot. This takes linear time and resolves groups of near-identical texts.
2. If a bucket still spans multiple components, verify the members outside its largest component against all other
   members, in tiles. Bucket sizes are never capped, and no edge that would change a cluster is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lower,
    struct,
    transform,
    xxhash64,
)

from ledgermill.llm.batches import (
    PAGE_SIZE,
    columns,
    flatten_lists,
    counts_to_offsets,
    split_batch_by_size,
)
from ledgermill.llm.expressions import content_digest, text_or_empty, split_words
from ledgermill.llm.probminhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bound,
)
from ledgermill.llm.tiles import map_tiles, assign_tiles, iter_tiles
from ledgermill.operators.components import connected_components
from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize_step, materialize_with_row_id

# Allow for floating-point summation error when a similarity is exactly at the threshold.
_SIMILARITY_TOLERANCE = 1e-9
_TEXTS_PER_BLOCK = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Shingles are n-grams of ``shingle_words`` lowercased words, weighted by their frequency in the text. A pair with
    similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``: by default, 1 in 1,900 at
    0.8 and 1 in 200,000 at 0.85. Each side of a tile holds about ``block_words`` words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 7
    block_words: int = 1 << 16


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's lowest ID), ``class_size`` and ``kept`` for each input row.

    Exactly one row per cluster is kept, even among duplicate rows: one with the lowest ID, with nulls sorted last.
    Texts are never truncated, and a text shorter than a shingle is treated as a single shingle. A text with no words
    matches only its exact duplicates, and null text is treated as empty. Other columns are ignored. Empty input
    returns no rows.
    """
    return _assign_clusters(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `cluster_near_duplicates` marks as kept, preserving all columns."""
    kept_keys = (
        _assign_clusters(docs, config)
        .filter("kept")
        .select(struct("digest", "doc_id").alias("key"))
    )
    join_key = struct(
        content_digest(text_or_empty()).alias("digest"),
        col("doc_id").cast("long").alias("doc_id"),
    )
    distinct_docs = docs.select(
        join_key.alias("key"), struct("*").alias("doc")
    ).dropDuplicates(["key"])
    return distinct_docs.join(kept_keys, "key", "left_semi").select("doc.*")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.withColumn("digest", content_digest(col("text")))
    sketches = materialize_with_row_id(_compute_lsh_bands(texts, config), "row")
    nodes = materialize_step(
        sketches.groupBy("digest", "weight", "bands").agg(F.min("row").alias("node"))
    )

    labelled_nodes = _with_labels(
        nodes.select("digest", "node"), _find_components(texts, nodes, config)
    )
    rows = materialize_step(
        skew_join(sketches.select("row", "doc_id", "digest"), labelled_nodes, "digest")
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "digest", "row"))
    clusters = rows.groupBy("label").agg(
        representative.alias("keeper"), count("*").alias("class_size")
    )
    return skew_join(rows, clusters, "label").selectExpr(
        "doc_id",
        "keeper.doc_id AS class_id",
        "class_size",
        "row = keeper.row AS kept",
        "digest",
    )


def _word_hashes() -> Column:
    return transform(split_words(lower("text")), lambda word: xxhash64(word)).alias(
        "words"
    )


def _compute_lsh_bands(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's LSH ``bands`` (empty if it has no words) and its ``weight`` for tile sizing."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_counts = batch["words"].value_lengths().to_numpy()
        keys = np.empty(0, np.int64)
        if word_counts.any():
            shingles = Shingles.of(
                batch["words"].filter(word_counts > 0), config.shingle_words
            )
            keys = band_keys(
                compute_signatures(shingles, config.bands * config.band_rows),
                config.bands,
            )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "weight": np.maximum(
                    word_counts, config.block_words // _TEXTS_PER_BLOCK
                ),
                "bands": pa.ListArray.from_arrays(
                    counts_to_offsets((word_counts > 0) * config.bands), keys.ravel()
                ),
            }
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_costs = (
                batch["words"].value_lengths().to_numpy()
                + config.bands * config.band_rows
            )
            yield from map(
                sketch_batch, split_batch_by_size(batch, row_costs, PAGE_SIZE)
            )

    schema = "doc_id long, digest binary, weight int, bands array<long>"
    return texts.select("doc_id", "digest", _word_hashes()).mapInArrow(
        sketch_partition, schema
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    node_buckets = nodes.select("node", "weight", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    members = materialize_step(
        skew_join(node_buckets, buckets.filter("size > 1"), "bucket")
    )
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    candidates = materialize_step(
        texts.join(candidate_nodes, "digest").select("node", "bands", "text").distinct()
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        tile_assignments = assign_tiles(groups, config.block_words).join(
            candidates, "node"
        )
        return materialize_step(_verified_links(tile_assignments, config))

    pivot_groups = members.selectExpr(
        "pivot AS group", "node", "weight", "node AS label", "node = pivot AS probe"
    )
    components = connected_components(
        find_edges(materialize_step(pivot_groups.distinct()))
    )
    unresolved = materialize_step(
        _unresolved_candidate_groups(
            _with_labels(members.filter("size > 2"), components)
        )
    )
    if unresolved.isEmpty() or (new_edges := find_edges(unresolved)).isEmpty():
        return components
    return connected_components(components.union(new_edges))


def _with_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column holding each node's component ID, or its own ID if it has no edges."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _unresolved_candidate_groups(members: DataFrame) -> DataFrame:
    """Group members of multi-label buckets by the bucket's most common label to avoid repeating work across bands."""
    members = materialize_step(members.select("bucket", "node", "weight", "label"))
    counts = members.groupBy("bucket", "label").count().groupBy("bucket")
    top_labels = counts.agg(
        F.max(struct("count", "label"))["label"].alias("group"),
        count("*").alias("labels"),
    )
    unresolved = skew_join(members, top_labels.filter("labels > 1"), "bucket")
    return unresolved.selectExpr(
        "group", "node", "weight", "label", "label <> group AS probe"
    ).distinct()


def _verified_links(tile_assignments: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify the candidate pairs in each tile and return enough edges to preserve its connectivity."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, labels = columns(batch, "node", "label")
        bands = flatten_lists(batch["bands"])[0].reshape(batch.num_rows, -1)
        edges = []
        for rows, left, right, pair_mask in iter_tiles(batch):
            pair_mask &= (bands[rows][left, None] == bands[rows][right]).any(axis=2)
            pair_mask &= labels[rows][left, None] != labels[rows][right]
            if pair_mask.any():
                shingles = Shingles.of(batch["words"][rows], config.shingle_words)
                candidates = {
                    probe: right[mask] for probe, mask in zip(left, pair_mask)
                }
                tile_edges = _spanning_links(
                    shingles,
                    labels[rows].copy(),
                    candidates,
                    config.threshold - _SIMILARITY_TOLERANCE,
                )
                edges += [nodes[rows][edge] for edge in tile_edges]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.record_batch({"one": src, "other": dst})

    return map_tiles(
        tile_assignments,
        verify_batch,
        "one long, other long",
        64,
        "node",
        "label",
        "bands",
        _word_hashes(),
    )


def _spanning_links(
    shingles: Shingles,
    labels: np.ndarray,
    candidates_by_probe: dict[int, np.ndarray],
    threshold: float,
) -> Iterator[list[int]]:
    """Yield an edge from each probe to every candidate that meets ``threshold`` and is not yet connected to it."""
    unique_hashes, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    weights = shingles.weights
    offsets = shingles.offsets
    for probe, candidates in candidates_by_probe.items():
        if (labels[candidates] == labels[probe]).all():
            continue
        probe_slice = slice(*offsets[probe : probe + 2])
        weights_by_id = np.zeros(len(unique_hashes))
        weights_by_id[shingle_ids[probe_slice]] = weights[probe_slice]
        probe_weights = weights_by_id[shingle_ids]
        shared_weights = (
            np.add.reduceat(side, offsets[:-1])[candidates]
            for side in (probe_weights, weights * (probe_weights > 0))
        )
        for candidate in candidates[
            similarity_upper_bound(*shared_weights) >= threshold
        ]:
            if labels[candidate] != labels[probe]:
                shared_idx = offsets[candidate] + np.flatnonzero(
                    probe_weights[offsets[candidate] : offsets[candidate + 1]]
                )
                if (
                    probability_jaccard(probe_weights[shared_idx], weights[shared_idx])
                    >= threshold
                ):
                    labels[labels == labels[candidate]] = labels[probe]
                    yield [probe, candidate]
