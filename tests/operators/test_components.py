import random
from collections import defaultdict

from ledgermill.operators.components import connected_components
from ledgermill.operators.frames import literal_table
from tests.support import rows_of


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def test_finds_chain_star_and_random_components_spanning_multiple_chunks(spark):
    rng = random.Random(5)
    edges = [
        *[(f"chain_{i}", f"chain_{i + 1}") for i in range(600)],
        *[("hub", f"spoke_{i}") for i in range(400)],
        *[(f"é{rng.randrange(300)}", f"é{rng.randrange(300)}") for _ in range(150)],
        ("alone", "alone"),
    ]
    rng.shuffle(edges)
    labels = rows_of(
        connected_components(
            literal_table(spark, edges, "a string, b string"), edges_per_chunk=50
        )
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert len(labels) == len(dict(labels))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
