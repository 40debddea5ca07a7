"""Maximum inner product search in one shard, by branch and bound over a ball tree (Ram and Gray, 2012)."""

import numpy as np
import pyarrow as pa

from twinsift.llm.kernels.texts import positions_within_segments

# Sentinel score and id for an empty top-k slot, which ranks below every candidate.
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Added to every radius, as a fraction of the node's norm bound (``reach``), so rounding can only loosen a bound.
_ROUNDING_MARGIN = 1e-9


class BallTreeNode:
    """A bounding ball over a set of vectors. Internal nodes split their vectors between two children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        self.centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - self.centre, axis=1)
        self.reach = np.linalg.norm(self.centre) + distances.max()
        self.radius = distances.max() + _ROUNDING_MARGIN * self.reach
        if len(ids) <= leaf_size:
            self.halves = []
            self.ids = ids
            self.vectors = vectors
            return
        left_pivot = vectors[distances.argmax()].astype(float)
        right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
        order = np.argsort(vectors @ (right_pivot - left_pivot), kind="stable")
        self.halves = [
            BallTreeNode(ids[indices], vectors[indices], leaf_size)
            for indices in np.array_split(order, 2)
        ]


class TopKCandidates:
    """The running top-k candidates for each query in a batch that traverses the tree together."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        self.scores = scores
        self.ids = ids
        self.comparisons = 0
        self._query_ids = query_ids
        self._queries = queries
        self._real = queries.astype(float)
        self._lengths = np.linalg.norm(self._real, axis=1)

    def search(self, node: BallTreeNode, rows: np.ndarray) -> None:
        """Search the subtree for the queries at indices ``rows``.

        Each query visits the child with the higher bound first, and prunes any child that cannot improve its top k.
        """
        if not node.halves:
            self._compare(node, rows)
            return
        bounds = [
            self._real[rows] @ child.centre + self._lengths[rows] * child.radius
            for child in node.halves
        ]
        left_first = bounds[0] >= bounds[1]
        for side, mask in ((0, left_first), (1, True), (0, ~left_first)):
            active_rows = rows[mask & (bounds[side] >= self.scores[rows, -1])]
            if len(active_rows):
                self.search(node.halves[side], active_rows)

    def _compare(self, leaf: BallTreeNode, rows: np.ndarray) -> None:
        # Doubles represent integers below 2**53 exactly, and their matrix multiplication is much faster.
        if self._lengths[rows].max() * leaf.reach < 2**52:
            scores = (self._real[rows] @ leaf.vectors.T).astype(np.int64)
        else:
            scores = self._queries[rows] @ leaf.vectors.T
        self.comparisons += scores.size
        is_candidate = _ranks_higher(
            scores, leaf.ids, self.scores[rows, -1:], self.ids[rows, -1:]
        )
        is_candidate &= leaf.ids != self._query_ids[rows, None]
        changed = is_candidate.any(axis=1)
        rows = rows[changed]
        is_candidate = is_candidate[changed]
        scores = np.hstack(
            (self.scores[rows], np.where(is_candidate, scores[changed], NO_SCORE))
        )
        ids = np.hstack((self.ids[rows], np.where(is_candidate, leaf.ids, NO_ID)))
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


def search_shard(
    shard: pa.Table, queries: pa.Table, k: int, leaf_size: int
) -> pa.Table:
    """Return up to ``k`` top shard rows per query that rank above its ``floor_score`` and ``floor_id``."""
    if not shard.num_rows or not queries.num_rows:
        return pa.table(
            dict.fromkeys(("query_id", "id", "score"), np.empty(0, np.int64))
        )
    vectors = _to_padded_matrix(
        pa.concat_arrays([*shard["vector"].chunks, *queries["vector"].chunks])
    )
    query_ids = queries["id"].to_numpy()
    floor_scores = queries["floor_score"].fill_null(NO_SCORE).to_numpy()[:, None]
    floor_ids = queries["floor_id"].fill_null(NO_ID).to_numpy()[:, None]
    top_k = TopKCandidates(
        query_ids,
        vectors[shard.num_rows :],
        floor_scores.repeat(k, 1),
        floor_ids.repeat(k, 1),
    )
    top_k.search(
        BallTreeNode(shard["id"].to_numpy(), vectors[: shard.num_rows], leaf_size),
        np.arange(len(query_ids)),
    )
    is_new = _ranks_higher(top_k.scores, top_k.ids, floor_scores, floor_ids)
    return pa.table(
        {
            "query_id": query_ids.repeat(is_new.sum(axis=1)),
            "id": top_k.ids[is_new],
            "score": top_k.scores[is_new],
        }
    )


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per vector, right-padding shorter vectors with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[
        np.arange(len(lengths)).repeat(lengths), positions_within_segments(lengths)
    ] = vectors.flatten().to_numpy()
    return matrix
