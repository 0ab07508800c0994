"""Near-duplicate vector detection using a join on spherical-cap filters followed by exact verification.

Identical vectors are deduplicated into one node, and each node is indexed under every filter it passes. Nodes that
share a filter are compared in tiles. A pair is counted only in the first filter its two nodes share, so tasks emit
link counts and spanning forests, and a filter's candidate pairs are never shuffled.

A dense cluster would still need one cosine per pair. To avoid that, when many nodes have the same nearest filter,
those close to a chosen centre node are collapsed into a ball. All members of a ball are linked, and the triangle
inequality determines whether all or none of them are linked to another ball or node. Members are compared pairwise
only when the bounds are inconclusive.
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgermill.llm.batches import (
    columns,
    flatten_lists,
    counts_to_offsets,
    split_batch_by_size,
)
from ledgermill.llm.cap_filters import CapFilters, Decoder
from ledgermill.llm.expressions import let
from ledgermill.llm.tiles import map_tiles, assign_tiles, iter_tiles
from ledgermill.operators.components import connected_components, min_reachable_nodes
from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize, materialize_step, materialize_with_row_id

# Added to each ball's radius, in radians, to allow for rounding error at small angles.
_ANGLE_TOLERANCE = 1e-6
_BATCH_ROWS = 1024
_MATCH_SCHEMA = "node long, other long, links long, sure boolean"


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    filters: CapFilters = CapFilters(),
    block_size: int = 256,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is its own id). Pairs
    below the threshold are never linked. The default filters have over 99% recall at 0.95 and higher recall for
    closer pairs; a lower threshold needs more codes. Each side of a tile has about ``block_size`` nodes.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Vectors of
    different dimensions are not linked to each other; duplicate rows are. A null id is the minimum only if the
    component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    keyed = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        _embedding_key_or_null(col("embedding")).alias("key"),
    )
    grouped = keyed.filter("key IS NOT NULL").groupBy("key", "embedding")
    deduplicated = grouped.agg(
        count("*").alias("copies"), F.min("vec_id").alias("lowest_id")
    )
    nodes = _assign_balls(
        materialize_with_row_id(_with_filters(deduplicated, filters), "node"),
        math.acos(threshold) / 4,
        block_size,
    )

    link_summary = materialize_step(
        _summarize_links(nodes, *_find_matches(nodes, threshold, block_size))
    )
    joined = skew_join(keyed.select("vec_id", "key"), link_summary, "key", "left")
    linked = joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return linked.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _embedding_key_or_null(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda component: F.abs(component) < math.inf)
    is_valid = is_finite & exists(embedding, lambda component: component != 0)
    return when(is_valid, array(xxhash64(embedding), xxhash64(lit(1), embedding)))


def _normalize_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize valid vectors and return the flattened values and their offsets.

    Each vector is first scaled by its largest magnitude to avoid overflow and underflow when squaring.
    """
    components, offsets = flatten_lists(embeddings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    scaled = components.astype(float) / np.repeat(
        np.maximum.reduceat(np.abs(components), starts), lengths
    )
    return (
        scaled / np.repeat(np.sqrt(np.add.reduceat(scaled**2, starts)), lengths),
        offsets,
    )


def _with_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Add the columns ``filters`` (every filter the vector passes) and ``cell`` (its nearest filter)."""

    def decode_batch(batch: pa.RecordBatch, decoder: Decoder) -> pa.RecordBatch:
        unit_vectors = _normalize_embeddings(batch["embedding"])[0].reshape(
            batch.num_rows, -1
        )
        row_idx, filter_ids = decoder.passed_filters(unit_vectors)
        filter_lists = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(row_idx, minlength=batch.num_rows)),
            filter_ids,
        )
        return batch.append_column("filters", filter_lists).append_column(
            "cell", pa.array(decoder.nearest_filters(unit_vectors))
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_decoder = cache(partial(Decoder, filters))
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                dim_batch = batch.filter(dims == dim)
                for chunk in split_batch_by_size(
                    dim_batch, np.ones(dim_batch.num_rows, int), _BATCH_ROWS
                ):
                    yield decode_batch(chunk, get_decoder(dim))

    new_columns = {
        "filters": lit(None).cast("array<long>"),
        "cell": lit(None).cast("long"),
    }
    return nodes.mapInArrow(decode_partition, nodes.withColumns(new_columns).schema)


def _assign_balls(
    nodes: DataFrame, max_radius: float, dense_threshold: int
) -> DataFrame:
    """Add each node's ``ball`` (the id of its centre node) and the ``radius`` needed to contain the node.

    Only cells with more than ``dense_threshold`` nodes form a ball. Any node outside these balls is a singleton
    ball of radius 0.
    """
    cells = nodes.groupBy("cell").agg(
        count("*").alias("size"), F.min("node").alias("node")
    )
    centre_ids = materialize(cells.filter(col("size") > dense_threshold).select("node"))
    if centre_ids.isEmpty():
        return nodes.withColumns({"ball": col("node"), "radius": lit(0.0)})
    centres = nodes.join(centre_ids, "node").selectExpr(
        "cell", "node AS centre_node", "embedding AS centre"
    )
    radius = _angle(col("embedding"), col("centre")) + _ANGLE_TOLERANCE
    with_radius = skew_join(nodes, materialize(centres), "cell", "left").withColumn(
        "radius", radius
    )
    in_ball = col("radius") <= max_radius
    ball = when(in_ball, col("centre_node")).otherwise(col("node"))
    member_radius = when(in_ball, col("radius")).otherwise(0.0)
    return materialize_step(
        with_radius.select(
            *nodes.columns, ball.alias("ball"), member_radius.alias("radius")
        )
    )


def _angle(left: Column, right: Column) -> Column:
    """Return the angle in radians between two valid vectors, or null if ``right`` is null."""

    def rescale(vector: Column) -> Column:
        max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
        return let(
            max_abs,
            lambda divisor: transform(vector, lambda component: component / divisor),
        )

    def dot(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    cosine = let(
        rescale(left),
        lambda a: let(
            rescale(right), lambda b: dot(a, b) / sqrt(dot(a, a) * dot(b, b))
        ),
    )
    return when(right.isNotNull(), acos(least(cosine, lit(1.0))))


def _aggregate_balls(nodes: DataFrame) -> DataFrame:
    """Return one row per ball: its centre node, with its members' total copies and the union of their filters."""
    members = nodes.filter("radius > 0")
    ball_stats = members.groupBy("ball").agg(
        F.sum("copies").alias("copies"), F.max("radius").alias("radius")
    )
    member_filters = members.select("ball", explode("filters").alias("filter"))
    ball_filters = member_filters.groupBy("ball").agg(
        collect_set("filter").alias("filters")
    )
    centres = members.filter("node = ball").select("ball", "node", "embedding")
    balls = centres.join(ball_stats, "ball").join(ball_filters, "ball").drop("ball")
    singletons = nodes.filter("radius = 0").select(balls.columns)
    return singletons if members.isEmpty() else singletons.union(materialize(balls))


def _find_matches(
    nodes: DataFrame, threshold: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the confirmed matches between balls, and the member-level matches for inconclusive ball pairs."""

    def verify_groups(
        members: DataFrame, vectors: DataFrame, among_probes: bool
    ) -> DataFrame:
        tiled = assign_tiles(
            members.withColumn("weight", lit(1)), block_size, among_probes
        ).join(vectors, "node")
        input_cols = ("node", "embedding", "copies", "radius", "filters")
        return materialize_step(
            map_tiles(
                tiled,
                partial(_verify_candidates, threshold),
                _MATCH_SCHEMA,
                _BATCH_ROWS,
                *input_cols
            )
        )

    balls = _aggregate_balls(nodes)
    postings = balls.select(
        explode("filters").alias("group"), "node", lit(True).alias("probe")
    )
    ball_matches = verify_groups(postings, balls, among_probes=True)
    inconclusive = ball_matches.filter("NOT sure")
    if inconclusive.isEmpty():
        return ball_matches, inconclusive

    sides = materialize_with_row_id(inconclusive, "group").select(
        "group", posexplode(array("node", "other")).alias("side", "ball")
    )
    members = skew_join(nodes.select("ball", "node"), sides, "ball", hot_right=True)
    points = nodes.withColumns(
        {"radius": lit(0.0), "filters": array().cast("array<long>")}
    )
    member_matches = verify_groups(
        members.selectExpr("group", "node", "side = 0 AS probe"),
        points,
        among_probes=False,
    )
    return ball_matches.filter("sure"), member_matches


def _verify_candidates(threshold: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compare the left and right sides of each tile by cosine similarity.

    An output row with ``sure`` set is a confirmed match: ``node`` gains ``links`` links and is connected to
    ``other``. Any other row is an inconclusive pair of balls, where only some of the members may be linked.
    """
    groups, nodes, copies, radii = columns(batch, "group", "node", "copies", "radius")
    unit_vectors, offsets = _normalize_embeddings(batch["embedding"])
    max_angle = math.acos(threshold)
    matches = [np.empty((4, 0), np.int64)]
    for rows, left, right, pair_mask in iter_tiles(batch):
        node_ids, tile_radii = nodes[rows], radii[rows]
        tile = unit_vectors[offsets[rows.start] : offsets[rows.stop]].reshape(
            len(node_ids), -1
        )
        cosines = tile[left] @ tile[right].T
        possible = confirmed = cosines >= threshold
        if tile_radii.any():
            radius_sum = tile_radii[left, None] + tile_radii[right]
            possible = np.where(
                radius_sum > 0, cosines >= np.cos(max_angle + radius_sum), possible
            )
            confirmed = np.where(
                radius_sum > 0, cosines >= np.cos(max_angle - radius_sum), confirmed
            )
        if not (pair_mask & possible).any():
            continue
        earlier_filters = _earlier_filter_membership(
            batch["filters"][rows], groups[rows.start]
        )
        pair_mask &= possible & (earlier_filters[left] @ earlier_filters[right].T == 0)

        src, dst = (
            side[idx]
            for side, idx in zip((left, right), np.nonzero(pair_mask & confirmed))
        )
        link_counts = np.zeros(len(node_ids), np.int64)
        np.add.at(
            link_counts,
            np.concatenate([src, dst]),
            copies[rows][np.concatenate([dst, src])],
        )
        roots = node_ids[min_reachable_nodes(len(node_ids), src, dst)]
        matches.append(
            np.stack([node_ids, roots, link_counts, np.ones_like(node_ids)])[
                :, link_counts > 0
            ]
        )

        src, dst = (
            node_ids[side[idx]]
            for side, idx in zip((left, right), np.nonzero(pair_mask & ~confirmed))
        )
        matches.append(np.stack([src, dst, np.zeros_like(src), np.zeros_like(src)]))
    node_ids, dst, link_counts, confirmed = np.concatenate(matches, axis=1)
    return pa.record_batch(
        {"node": node_ids, "other": dst, "links": link_counts, "sure": confirmed > 0}
    )


def _earlier_filter_membership(
    filter_lists: pa.Array, current_filter: int
) -> np.ndarray:
    """Build a row-by-filter indicator matrix for filter ids below ``current_filter`` that multiple rows pass."""
    filters, offsets = flatten_lists(filter_lists)
    unique_filters, inverse, counts = np.unique(
        filters, return_inverse=True, return_counts=True
    )
    filter_mask = (unique_filters < current_filter) & (counts > 1)
    membership = np.zeros((len(filter_lists), filter_mask.sum()), np.float32)
    entry_mask = filter_mask[inverse]
    membership[
        np.repeat(np.arange(len(filter_lists)), np.diff(offsets))[entry_mask],
        np.cumsum(filter_mask)[inverse[entry_mask]] - 1,
    ] = 1
    return membership


def _summarize_links(
    nodes: DataFrame, ball_matches: DataFrame, member_matches: DataFrame
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``key``."""
    centre_edges = nodes.filter("node <> ball").select("node", "ball")
    match_edges = (
        ball_matches.union(member_matches)
        .filter("node <> other")
        .select("node", "other")
        .distinct()
    )
    joined = nodes.join(
        connected_components(match_edges.union(centre_edges)), "node", "left"
    )
    labelled = materialize(
        joined.selectExpr(
            "key", "node", "ball", "lowest_id", "coalesce(component, node) AS label"
        )
    )
    component_ids = labelled.groupBy("label").agg(
        F.min("lowest_id").alias("component_id")
    )

    partial_counts = nodes.select("ball", "copies").union(
        ball_matches.select("node", "links")
    )
    ball_counts = partial_counts.groupBy("ball").agg(
        F.sum("copies").alias("ball_links")
    )
    member_counts = member_matches.groupBy("node").agg(
        F.sum("links").alias("own_links")
    )
    with_counts = skew_join(labelled, ball_counts, "ball").join(
        member_counts, "node", "left"
    )
    n_links = col("ball_links") - 1 + zeroifnull("own_links")
    return with_counts.join(materialize(component_ids), "label").select(
        "key", n_links.alias("n_links"), "component_id"
    )
