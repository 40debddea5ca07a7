"""Compute groups, cluster centres and match existence without enumerating every matching pair.

In a hot block of near duplicates almost every pair matches, but a group needs only enough edges to stay connected.
A few leaders are compared with the block first, and comparisons between the variants they resolve are skipped.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.blocking import Blocking
from twinsift.operators.graph import (
    connected_components,
    find_ids_outside_independent_set,
)
from twinsift.operators.search import Search
from twinsift.scaling.joins import lookup_join, union_all
from twinsift.scaling.staging import Staged, stage

# SQL sort key for leader selection; the smallest has the highest priority. The hash randomises order along a path.
_RANK_SQL_TEMPLATE = "named_struct('copies', -copies{0}, 'draw', xxhash64(first_id{0}), 'id', first_id{0})"


def find_spanning_edges(search: Search) -> DataFrame:
    """Return enough edges to preserve a search's components. ``id_a`` and ``id_b`` hold each variant's ``first_id``."""
    leaders = _select_block_leaders(search)
    if leaders is None:
        return _get_edges(search)
    leader_edges = stage(_get_edges(_restrict_to_leaders(search, leaders))).frame
    groups = connected_components(leader_edges).select("group_id", first_id="id")
    node_groups = stage(
        lookup_join(search.sides.variants("first_id"), groups, ["first_id"]).select(
            "node", "group_id"
        )
    )
    pruned_blockings = [
        _skip_pairs_in_largest_group(blocking, node_groups)
        for blocking in search.blockings
    ]
    return leader_edges.union(_get_edges(replace(search, blockings=pruned_blockings)))


def find_spanning_edges_by_threshold(
    search: Search, score_col: str, thresholds: Iterable[float]
) -> list[DataFrame]:
    """Return spanning edges for each score threshold. No threshold may be below that of the search."""
    if any(blocking.crowded for blocking in search.blockings):
        return [
            find_spanning_edges(search.where(F.col(score_col) >= threshold))
            for threshold in thresholds
        ]
    scored_edges = stage(_get_edges(search, score_col)).frame
    return [
        scored_edges.where(F.col(score_col) >= threshold).drop(score_col)
        for threshold in thresholds
    ]


def find_matched_left_variants(search: Search) -> DataFrame:
    """Return the ``content`` of each left variant with at least one match in the right table."""
    leaders, match_dfs = _select_block_leaders(search), []
    if leaders is not None:
        leader_matches = stage(
            _restrict_to_leaders(search, leaders)
            .variant_pairs()
            .select("node_a", "content_a")
            .distinct()
        )
        pruned_blockings = [
            replace(
                blocking,
                left=lookup_join(
                    blocking.left,
                    leader_matches.select("node_a"),
                    ["node_a"],
                    "left_anti",
                ),
            )
            for blocking in search.blockings
        ]
        search, match_dfs = replace(search, blockings=pruned_blockings), [
            leader_matches.frame
        ]
    return union_all(
        pairs.selectExpr("content_a AS content")
        for pairs in (*match_dfs, search.variant_pairs())
    ).distinct()


def with_group(
    df: DataFrame, groups: Staged, output_col: str = "group_id"
) -> DataFrame:
    """Join group ids from ``connected_components`` on ``first_id``. An isolated variant uses its own ``first_id``."""
    joined = lookup_join(
        df,
        groups.select(first_id="id", **{output_col: "group_id"}),
        ["first_id"],
        "left",
    )
    return joined.withColumn(output_col, F.coalesce(output_col, "first_id"))


def assign_nearest_centres(search: Search, score_col: str) -> DataFrame:
    """Assign each non-centre variant to its nearest centre, returning ``first_id``, ``centre_id`` and the score.

    No two centres are adjacent, and every other variant is adjacent to a centre. Variants with more duplicates
    are preferred as centres. The selection depends only on the records.
    """
    leaders = _select_block_leaders(search)
    if leaders is not None:
        # A leader with no higher-priority neighbour is always a centre. Its neighbours cannot be centres,
        # so the edges between them can be skipped.
        leader_edges = stage(
            _get_ranked_edges(_restrict_to_leaders(search, leaders), score_col)
        ).frame
        target_nodes = stage(leader_edges.selectExpr("node_b AS node").distinct())
        known_centres = stage(
            lookup_join(leaders.frame, target_nodes, ["node"], "left_anti")
        ).select(node_a="node")
        covered = lookup_join(
            leader_edges, known_centres, ["node_a"], "left_semi"
        ).selectExpr("node_b AS node", "TRUE AS mark")
        skip_flags = stage(covered.distinct())
        search = replace(
            search,
            blockings=[
                blocking.skipping(skip_flags, "mark") for blocking in search.blockings
            ],
        )

    edges = stage(_get_ranked_edges(search, score_col)).frame
    non_centres = stage(find_ids_outside_independent_set(edges)).select(centre_id="id")
    adjacency = edges.selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (first_id, centre_id)", score_col
    )
    centre_edges = lookup_join(adjacency, non_centres, ["centre_id"], "left_anti")
    nearest = centre_edges.groupBy("first_id").agg(
        F.expr(f"min(struct(-{score_col}, centre_id, {score_col})) AS best")
    )
    return nearest.select("first_id", "best.centre_id", f"best.{score_col}")


def _get_edges(search: Search, *score_cols: str) -> DataFrame:
    return search.variant_pairs().selectExpr(
        "first_id_a AS id_a", "first_id_b AS id_b", *score_cols
    )


def _get_ranked_edges(search: Search, score_col: str) -> DataFrame:
    """Return edges between distinct variants, directed from higher priority (``a``) to lower priority (``b``)."""
    a_ranks_first = (
        f"{_RANK_SQL_TEMPLATE.format('_a')} < {_RANK_SQL_TEMPLATE.format('_b')}"
    )
    forward, backward = (
        f"named_struct('id_a', first_id{src}, 'node_a', node{src}, 'id_b', first_id{dst}, 'node_b', node{dst})"
        for src, dst in (("_a", "_b"), ("_b", "_a"))
    )
    pairs = search.variant_pairs().where("node_a != node_b")
    return pairs.selectExpr(
        f"IF({a_ranks_first}, {forward}, {backward}) AS link", score_col
    ).select("link.*", score_col)


def _get_hot_block_entries(blocking: Blocking) -> DataFrame:
    left = blocking.left.selectExpr(*blocking.on, "node_a AS node")
    entries = left.union(blocking.right.select(*blocking.on, "node_b"))
    return lookup_join(
        entries, blocking.crowded.select(*blocking.on), blocking.on, "left_semi"
    ).distinct()


def _select_block_leaders(search: Search) -> Staged | None:
    """Return ``node`` and ``mark`` for each table's top-ranked variant per hot block, or None if no block is hot."""
    skewed_blockings = [
        blocking for blocking in search.blockings if blocking.crowded is not None
    ]
    if not skewed_blockings:
        return None
    ranks = stage(
        search.sides.variants("copies", "first_id").selectExpr(
            "node", f"{_RANK_SQL_TEMPLATE.format('')} AS rank"
        )
    )
    leader_dfs = (
        lookup_join(_get_hot_block_entries(blocking), ranks, ["node"])
        .groupBy(*blocking.on, F.col("node") < 0)
        .agg(F.min_by("node", "rank").alias("node"))
        .selectExpr("node", "TRUE AS mark")
        for blocking in skewed_blockings
    )
    return stage(union_all(leader_dfs).distinct())


def _restrict_to_leaders(search: Search, leaders: Staged) -> Search:
    """Restrict the search to pairs that include a leader."""
    return replace(
        search,
        blockings=[
            blocking.skipping(leaders, "mark IS NULL") for blocking in search.blockings
        ],
    )


def _skip_pairs_in_largest_group(blocking: Blocking, node_groups: Staged) -> Blocking:
    """Skip comparisons between members of the largest group in each hot block."""
    if blocking.crowded is None:
        return blocking
    entries = stage(
        lookup_join(_get_hot_block_entries(blocking), node_groups, ["node"])
    ).frame
    group_sizes = entries.groupBy(*blocking.on, "group_id").count()
    largest_groups = stage(
        group_sizes.groupBy(*blocking.on).agg(
            F.expr("max(struct(count, group_id)).group_id AS group_id")
        )
    )
    connected_entries = lookup_join(
        entries, largest_groups, [*blocking.on, "group_id"], "left_semi"
    )
    return blocking.skipping(
        stage(connected_entries.selectExpr(*blocking.on, "node", "TRUE AS mark")),
        "mark",
    )
