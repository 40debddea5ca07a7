"""Tests for the single-task and join-based implementations of the graph algorithms."""

import random

from tests import brute_force
from tests.support import frame, collect_sorted_rows
from twinsift.operators.graph import (
    connected_components,
    compute_max_hops,
    find_ids_outside_independent_set,
    find_roots,
)

EDGES_SCHEMA = "id_a string, id_b string"


def generate_mixed_edges():
    """Generate edges for a long chain with ascending ids, a star and a random graph."""
    rng = random.Random(5)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(400)]
    star = [("hub", f"leaf{i}") for i in range(60)]
    return (
        chain
        + star
        + [
            tuple(sorted(f"r{node}" for node in rng.sample(range(80), 2)))
            for _ in range(70)
        ]
    )


def near(edges):
    return brute_force.build_adjacency((a, b, 1) for a, b in edges)


def test_connected_components(either_spark):
    adjacency = near(generate_mixed_edges())
    components = connected_components(
        frame(either_spark, EDGES_SCHEMA, [*generate_mixed_edges(), ("alone", "alone")])
    )
    assert dict(collect_sorted_rows(components.frame)) == brute_force.find_components(
        list(adjacency), adjacency
    )


def test_independent_set_matches_greedy_algorithm(either_spark):
    adjacency = near(generate_mixed_edges())
    independent_set = set()
    for node in sorted(adjacency, key=brute_force.crc):
        if independent_set.isdisjoint(adjacency[node]):
            independent_set.add(node)
    oriented_edges = [
        sorted(edge, key=brute_force.crc) for edge in generate_mixed_edges()
    ]
    assert collect_sorted_rows(
        find_ids_outside_independent_set(
            frame(either_spark, EDGES_SCHEMA, oriented_edges)
        )
    ) == [(key,) for key in sorted(set(adjacency) - independent_set)]


def test_find_roots_in_deep_and_wide_trees(either_spark):
    chain = [(str(depth), str(depth - 1)) for depth in range(1, 65)]
    leaves = [(f"twig{i}", "7") for i in range(20)]
    roots = find_roots(
        frame(either_spark, "id string, parent_id string", chain + leaves)
    )
    expected = [(key, "0", int(key)) for key, _ in chain] + [
        (key, "0", 8) for key, _ in leaves
    ]
    assert collect_sorted_rows(roots.frame) == sorted(expected)


def test_max_hops_in_small_and_large_components(either_spark):
    def build_component_edges(prefix, num_nodes, max_step):
        node_pairs = [
            (a, b)
            for a in range(num_nodes)
            for b in range(a + 1, min(a + max_step + 1, num_nodes))
        ]
        return [(f"{prefix}0", f"{prefix}{a}", f"{prefix}{b}") for a, b in node_pairs]

    edges = (
        build_component_edges("small", 4, 1)
        + build_component_edges("long", 20, 3)
        + build_component_edges("dense", 9, 8)
    )
    result_df = compute_max_hops(
        frame(either_spark, f"start_id string, {EDGES_SCHEMA}", edges)
    )
    assert collect_sorted_rows(result_df) == [
        ("dense0", 1),
        ("long0", 7),
        ("small0", 3),
    ]
