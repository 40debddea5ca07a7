"""Graph kernels for a single partition of edges (``id_a``, ``id_b``). The caller must bound the partition size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def per_partition(
    kernel: Callable[[pa.Table], pa.Table],
) -> Callable[[Batches], Batches]:
    """Wrap a whole-partition kernel for use with ``mapInArrow``."""

    def process_partition(batches: Batches) -> Batches:
        non_empty_batches = [batch for batch in batches if batch.num_rows]
        if non_empty_batches:
            yield from kernel(pa.Table.from_batches(non_empty_batches)).to_batches()

    return process_partition


def _encode_node_ids(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and both endpoints of each edge as indices into them."""
    ids = pa.chunked_array(edges["id_a"].chunks + edges["id_b"].chunks).unique().sort()
    return (
        ids,
        pc.index_in(edges["id_a"], ids).to_numpy(),
        pc.index_in(edges["id_b"], ids).to_numpy(),
    )


def least_connected(edges: pa.Table) -> pa.Table:
    """Label each id with the minimum id in its connected component."""
    ids, a, b = _encode_node_ids(edges)
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.table({"id": ids, "group_id": ids.take(root)})


def outranked(edges: pa.Table) -> pa.Table:
    """Return the ids excluded from the greedy independent set. Edges must point from higher to lower priority."""
    ids, src, dst = _encode_node_ids(edges)
    is_excluded = np.zeros(len(ids), bool)
    while len(src):
        has_incoming_edge = np.bincount(dst, minlength=len(ids)) > 0
        is_excluded[dst[~has_incoming_edge[src]]] = True
        is_active = ~(is_excluded[src] | is_excluded[dst])
        src, dst = src[is_active], dst[is_active]
    return pa.table({"id": ids.filter(is_excluded)})


def hops_from_start(edges: pa.Table) -> pa.Table:
    """Return the hop count from each ``start_id`` to its farthest node, using breadth-first search."""
    ids, a, b = _encode_node_ids(edges)
    src = np.concatenate((a, b))
    dst = np.concatenate((b, a))
    offsets = np.concatenate(([0], np.cumsum(np.bincount(src))))
    adjacency = pa.LargeListArray.from_arrays(offsets, dst[np.argsort(src)])
    hops = np.full(len(ids), -1, np.int32)
    frontier = pc.index_in(edges["start_id"].unique(), ids).to_numpy()
    distance = 0
    while len(frontier):
        hops[frontier] = distance
        neighbors = adjacency.take(frontier).flatten().unique().to_numpy()
        frontier = neighbors[hops[neighbors] < 0]
        distance = distance + 1
    edge_hops = pa.table(
        {"start_id": edges["start_id"], "hops": np.maximum(hops[a], hops[b])}
    )
    max_hops = edge_hops.group_by("start_id").aggregate([("hops", "max")])
    return pa.table(
        {"start_id": max_hops["start_id"], "max_hops": max_hops["hops_max"]}
    )
