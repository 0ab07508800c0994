from itertools import combinations

import pyarrow as pa
import pytest

from ledgermill.llm.tiles import TILE_KEYS, assign_tiles, iter_tiles
from tests.llm.corpus import assert_same_rows


@pytest.mark.parametrize("among_probes", [True, False])
def test_each_pair_is_compared_once_and_tile_size_is_bounded(spark, among_probes):
    group_sizes = [
        (1, 0),
        (0, 5),
        (2, 0),
        (1, 1),
        (2, 3),
        (1, 150),
        (60, 0),
        (40, 1),
        (40, 70),
    ]
    members = [
        (group, node, 1, node < num_probes)
        for group, (num_probes, num_non_probes) in enumerate(group_sizes)
        for node in range(num_probes + num_non_probes)
    ]
    members_df = spark.createDataFrame(
        members, "group long, node long, weight int, probe boolean"
    )
    assignments = pa.concat_batches(
        assign_tiles(members_df, 8, among_probes)
        .orderBy(*TILE_KEYS, "node")
        .toArrow()
        .to_batches()
    )

    actual_pairs = []
    for rows, left, right, pair_mask in iter_tiles(assignments):
        tile = assignments[rows].to_pydict()
        assert len(tile["node"]) <= 32
        pairs = (
            sorted([tile["node"][left[i]], tile["node"][right[j]]])
            for i, j in zip(*pair_mask.nonzero())
        )
        actual_pairs += [(tile["group"][0], *pair) for pair in pairs]
    expected_pairs = [
        (a[0], a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[3] and (among_probes or not b[3])
    ]
    assert_same_rows(actual_pairs, expected_pairs)
