"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its partition, each node is assigned its
lowest-ranked candidate leader across tasks, and the edges are rewritten between leaders. Ranks are rehashed
in every iteration, so even a long chain shrinks by a constant factor each time and the iteration count grows
with the logarithm of a component's size, not with its diameter. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize

# Maximum number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of an edge list with its ``component``, identified by a representative node.

    ``edges_df`` must have two non-null columns of the same type. A node's edges are never gathered
    in one task, so high-degree nodes cost no more than any other.
    """
    edges_df = edges_df.toDF("one", "other")
    assignment_history = []
    while True:
        candidates_df = materialize(
            _find_local_leaders(edges_df, len(assignment_history), edges_per_chunk)
        )
        assignments_df = candidates_df.groupBy("node").agg(
            F.min(struct("rank", "leader"))["leader"].alias("component")
        )
        assignment_history.append(assignments_df)
        edges_df = materialize(_contract_edges(candidates_df, assignments_df))
        if edges_df.isEmpty():
            break

    labels_df = assignment_history.pop()
    for assignments_df in reversed(assignment_history):
        final_df = labels_df.selectExpr("node AS component", "component AS final")
        labels_df = materialize(
            skew_join(assignments_df, final_df, "component", "left").selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        )
    return labels_df


def min_reachable_nodes(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node reachable from each zero-indexed node via the undirected ``src``-``dst`` edges.

    Uses union-find: links each root to a lower adjacent root and compresses paths until no edge spans two trees.
    """
    parent = np.arange(node_count)
    while (spans_trees := parent[src] != parent[dst]).any():
        src = parent[src[spans_trees]]
        dst = parent[dst[spans_trees]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _contract_edges(candidates_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Rewrite node-leader edges as edges between their assigned components, dropping self-loops and duplicates."""
    src_mapped_df = skew_join(
        candidates_df,
        assignments_df.withColumnRenamed("component", "one"),
        "node",
        hot_left=False,
    )
    leader_edges_df = src_mapped_df.select("one", "leader").distinct()
    mapped_df = skew_join(
        leader_edges_df,
        assignments_df.selectExpr("node AS leader", "component AS other"),
        "leader",
    )
    cross_edges_df = mapped_df.filter("one <> other")
    return cross_edges_df.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def _find_local_leaders(
    edges_df: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Return the lowest-``rank`` ``leader`` reachable from each ``node`` within each chunk of edges."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_per_chunk:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield pa.Table.from_batches(buffer)

    def find_chunk_leaders(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["one"].chunks + chunk["other"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate([chunk["one_rank"], chunk["other_rank"]])
        rank_order = np.argsort(ranks)
        ranked_endpoints = np.argsort(rank_order)[node_indices]
        leaders = rank_order[
            min_reachable_nodes(len(nodes), *np.split(ranked_endpoints, 2))
        ]
        return pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "leader": nodes.take(leaders),
                "rank": ranks[leaders],
            }
        )

    ranked_df = edges_df.withColumns(
        {f"{column}_rank": xxhash64(lit(seed), column) for column in ("one", "other")}
    )
    node_type = edges_df.schema["one"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, rank bigint"
    return ranked_df.mapInArrow(
        lambda batches: map(find_chunk_leaders, iter_chunks(batches)), schema
    )
