"""Property-based tests comparing the NumPy kernels with reference implementations."""

from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from twinsift.functions.scores import min_equal_positions
from twinsift.kernels.edges import hops_from_start, least_connected, outranked
from twinsift.kernels.lists import find_member_spans, min_hashes

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

ints = st.integers(-(2**31), 2**31 - 1)
longs = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3).map(
    lambda multiplier: multiplier * brute_force.PRIME
)
boundary_int_lists = st.lists(st.sampled_from([-(2**31), -1, 0, 1, 2**31 - 1]))
edge_lists = st.lists(
    st.sets(st.sampled_from("abcdefghijklmnopé"), min_size=2, max_size=2).map(sorted),
    min_size=1,
)


def create_sliced_list_array(rows):
    """Build an Arrow list array with a non-zero offset, since a batch may be a slice of a larger array."""
    return pa.array([[9], *rows], pa.list_(pa.int32()))[1:]


def create_edge_table(edges, **extra_columns):
    return pa.table(
        {"id_a": [a for a, _ in edges], "id_b": [b for _, b in edges], **extra_columns}
    )


def near(edges):
    return brute_force.build_adjacency((a, b, 1) for a, b in edges)


@deterministic_settings
@given(
    st.lists(st.none() | st.lists(ints)), st.lists(st.tuples(longs, longs), min_size=1)
)
def test_min_hashes_match_big_integer_arithmetic(shingle_sets, coefficients):
    expected = [
        (
            [min(brute_force.affine_hash(a, b, x) for x in xs) for a, b in coefficients]
            if xs
            else None
        )
        for xs in shingle_sets
    ]
    assert (
        min_hashes(
            create_sliced_list_array(shingle_sets),
            *zip(*coefficients),
            brute_force.PRIME,
        ).to_pylist()
        == expected
    )


def test_min_hashes_across_chunk_boundaries():
    shingle_sets = [
        list(range(start, start + size))
        for start, size in enumerate([1, 16_383, 1, 40_000, 5, 16_384, 2])
    ]
    actual = min_hashes(
        create_sliced_list_array(shingle_sets),
        *zip(*brute_force.coefficients(2)),
        brute_force.PRIME,
    )
    assert actual.to_pylist() == [
        list(brute_force.signature(frozenset(shingles), 2)) for shingles in shingle_sets
    ]


@deterministic_settings
@given(st.lists(st.tuples(boundary_int_lists, boundary_int_lists)))
def test_member_spans_are_maximal_and_do_not_cross_rows(rows):
    def get_expected_spans(sequence, members):
        groups = groupby(
            range(1, len(sequence) + 1),
            lambda position: sequence[position - 1] in members,
        )
        return [
            {"first": positions[0], "last": positions[-1]}
            for positions in (list(group) for is_member, group in groups if is_member)
        ]

    actual = find_member_spans(
        create_sliced_list_array([row[0] for row in rows]),
        create_sliced_list_array([row[1] for row in rows]),
    )
    assert actual.to_pylist() == [get_expected_spans(*row) for row in rows]


@deterministic_settings
@given(edge_lists)
def test_connected_components_match_brute_force(edges):
    actual = least_connected(create_edge_table(edges)).to_pydict()
    assert dict(zip(actual["id"], actual["group_id"])) == brute_force.find_components(
        list(near(edges)), near(edges)
    )


@deterministic_settings
@given(edge_lists)
def test_outranked_returns_complement_of_greedy_independent_set(edges):
    adjacency, independent_set = near(edges), set()
    for node in sorted(adjacency):
        if independent_set.isdisjoint(adjacency[node]):
            independent_set.add(node)
    assert (
        set(outranked(create_edge_table(edges))["id"].to_pylist())
        == set(adjacency) - independent_set
    )


@deterministic_settings
@given(edge_lists)
def test_hops_from_start_matches_brute_force(edges):
    adjacency = near(edges)
    component_ids = brute_force.find_components(list(adjacency), adjacency)
    actual = hops_from_start(
        create_edge_table(edges, start_id=[component_ids[a] for a, _ in edges])
    ).to_pydict()
    expected = {
        node: max(brute_force.shortest_distances(adjacency, node).values())
        for node in component_ids.values()
    }
    assert dict(zip(actual["start_id"], actual["max_hops"])) == expected


def test_min_equal_positions_has_no_floating_point_error():
    assert [min_equal_positions(100, percent / 100) for percent in range(102)] == list(
        range(102)
    )
