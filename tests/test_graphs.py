"""Test graph operators on chains, cycles and stars against plain Python implementations."""

import random

import pytest

from reqsync.operators.graphs import find_roots, connected_components, subtree_totals
from tests.support import assert_same_rows
from tests.tables import table


def make_cyclic_graph() -> dict[int, int | None]:
    """Build a graph with a long chain, a cycle with a tail, a self-loop, a star and random edges."""
    rng = random.Random(1)
    parents = {n: n - 1 if n else None for n in range(70)}
    parents |= {n: n + 1 for n in range(70, 130)} | {130: 90, 131: 131, 132: None}
    parents |= dict.fromkeys(range(133, 200), 5)
    parents |= {n: rng.randrange(60, 300) for n in range(200, 300)}
    node_ids = dict(zip(parents, rng.sample(range(1000), len(parents)))) | {None: None}
    return {node_ids[node]: node_ids[parent] for node, parent in parents.items()}


parametrize_graphs = pytest.mark.parametrize(
    "parents",
    [make_cyclic_graph(), {1: None, 2: 1, 3: 2}, {}],
    ids=["tangled", "tree", "empty"],
)


def walk_ancestors(parents: dict, node: int) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents.get(node)
    return path


@parametrize_graphs
def test_find_roots(spark, parents):
    parents = parents | {5000: 5001}
    paths = [
        walk_ancestors(parents, node)
        for node, parent in parents.items()
        if parent is not None
    ]
    expected = [
        (
            (path[0], path[-1], len(path) - 1)
            if parents.get(path[-1]) is None
            else (path[0], None, None)
        )
        for path in paths
    ]
    assert_same_rows(
        find_roots(table(spark, "node long, parent long", parents.items())), expected
    )


@parametrize_graphs
def test_subtree_totals(spark, parents):
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in walk_ancestors(parents, node):
            totals[ancestor] += node
    nodes = table(
        spark, "node long, parent long, w long", [(n, p, n) for n, p in parents.items()]
    )
    assert_same_rows(
        subtree_totals(nodes, ["w"]).select("node", "total_w"), totals.items()
    )


@parametrize_graphs
def test_connected_components(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    components = {node: {node} for node in parents}
    for node, parent in edges:
        merged = components[node] | components[parent]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges * 2)), expected
    )
