"""Algorithms on the similarity graph. Edges are rows of ``id_a`` and ``id_b``; paths may have any length.

The algorithms use distributed joins until the remaining edge count fits in a single task, then finish in that task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.kernels.edges import (
    hops_from_start,
    least_connected,
    outranked,
    per_partition,
)
from twinsift.scaling.joins import lookup_join, lookup_join_pairs, union_all
from twinsift.scaling.limits import EDGES_PER_TASK
from twinsift.scaling.staging import Staged, stage, stage_step


def connected_components(edges: DataFrame) -> Staged:
    """Return ``id`` and ``group_id`` (the component's minimum id) for every node with an edge to another node.

    Each iteration contracts every node into the neighbour (or itself) with the smallest hash. This shrinks any
    graph, including a long path, by a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018). Component labels
    from the remaining small graph are then propagated back through the contractions.
    """
    remaining = stage(edges.select("id_a", "id_b").where("id_a != id_b"))
    contractions: list[Staged] = []
    while remaining.rows > EDGES_PER_TASK.of(edges):
        iteration = len(contractions)
        rank_exprs = (
            f"named_struct('rank', xxhash64({id_col}, {iteration}), 'id', {id_col})"
            for id_col in ("id_a", "id_b")
        )
        candidates = remaining.frame.selectExpr(
            "explode(array(id_a, id_b)) AS id",
            f"least({', '.join(rank_exprs)}) AS offer",
        )
        contractions.append(
            stage(candidates.groupBy("id").agg(F.expr("min(offer).id AS host")))
        )
        relabelled = lookup_join_pairs(
            remaining.frame, contractions[-1], contractions[-1], "id"
        ).where("host_a != host_b")
        contracted = relabelled.selectExpr(
            "least(host_a, host_b) AS id_a", "greatest(host_a, host_b) AS id_b"
        ).distinct()
        remaining = stage_step(contracted, iteration)

    schema = remaining.frame.toDF("id", "group_id").schema
    components = stage(
        remaining.frame.coalesce(1).mapInArrow(per_partition(least_connected), schema)
    )
    if not contractions:
        return components
    for contraction in reversed(contractions):
        labelled = lookup_join(
            contraction.frame,
            components.select("group_id", host="id"),
            ["host"],
            "left",
        )
        components = stage(
            labelled.selectExpr("id", "coalesce(group_id, host) AS group_id")
        )
    min_ids = stage(
        components.frame.groupBy("group_id").agg(F.min("id").alias("least_id"))
    )
    return stage(
        lookup_join(components.frame, min_ids, ["group_id"]).selectExpr(
            "id", "least_id AS group_id"
        )
    )


def find_ids_outside_independent_set(edges: DataFrame) -> DataFrame:
    """Return each ``id`` excluded from the greedy maximal independent set. Edges go from higher to lower priority.

    A node with no remaining higher-priority neighbour joins the set and excludes all its neighbours. With random
    priorities, this converges in a logarithmic number of iterations (Blelloch, Fineman and Shun, 2012).
    """
    remaining = stage(edges.select("id_a", "id_b"))
    excluded_dfs: list[DataFrame] = []
    while remaining.rows > EDGES_PER_TASK.of(edges):
        target_ids = stage(remaining.frame.selectExpr("id_b AS id_a").distinct())
        excluded = stage(
            lookup_join(remaining.frame, target_ids, ["id_a"], "left_anti")
            .selectExpr("id_b AS id")
            .distinct()
        )
        active_edges = lookup_join(
            remaining.frame, excluded.suffixed("_a"), ["id_a"], "left_anti"
        )
        active_edges = lookup_join(
            active_edges,
            excluded.suffixed("_b"),
            ["id_b"],
            "left_anti",
            count_in=remaining.frame,
        )
        remaining = stage_step(active_edges, len(excluded_dfs))
        excluded_dfs.append(excluded.frame)
    locally_excluded = remaining.frame.coalesce(1).mapInArrow(
        per_partition(outranked), "id string"
    )
    return union_all([*excluded_dfs, locally_excluded])


def find_roots(parents: DataFrame) -> Staged:
    """Return the ``root_id`` and ``depth`` of each ``id`` that has a ``parent_id`` in a forest.

    Pointer jumping doubles the distance covered in each iteration, so a path of a million nodes takes twenty.
    """
    ancestors = stage(parents.selectExpr("id", "parent_id AS root_id", "1 AS depth"))
    for iteration in count():
        ancestor_lookup = ancestors.select(
            root_id="id", next_id="root_id", next_depth="depth"
        )
        next_ancestors = lookup_join(
            ancestors.frame, ancestor_lookup, ["root_id"], "left"
        ).selectExpr(
            "id",
            "coalesce(next_id, root_id) AS root_id",
            "depth + coalesce(next_depth, 0) AS depth",
        )
        ancestors = stage_step(
            next_ancestors, iteration, deepest="coalesce(max(depth), 0)"
        )
        # Any node that has not reached its root has doubled its depth in every iteration.
        if ancestors.measures["deepest"] < 2 ** (iteration + 1):
            return ancestors


def compute_max_hops(edges: DataFrame) -> DataFrame:
    """Return each ``start_id`` with ``max_hops``, its maximum shortest-path distance (eccentricity).

    Every edge must carry the ``start_id`` of its connected component. Components that fit in a task are searched
    locally, many per task; larger ones use distributed breadth-first search.
    """
    max_edges = EDGES_PER_TASK.of(edges)
    staged = stage(edges.select("start_id", "id_a", "id_b"))
    local_edges = staged.frame
    distributed_results = []
    if staged.rows > max_edges:
        large_components = stage(
            staged.frame.groupBy("start_id")
            .count()
            .where(f"count > {max_edges}")
            .drop("count")
        )
        if large_components.rows:
            local_edges = lookup_join(
                staged.frame, large_components, ["start_id"], "left_anti"
            )
            distributed_results = [
                _compute_max_hops_by_joins(
                    lookup_join(
                        staged.frame, large_components, ["start_id"], "left_semi"
                    ),
                    large_components,
                )
            ]
    partitioned = local_edges.repartition(staged.rows // max_edges + 1, "start_id")
    local_results = partitioned.mapInArrow(
        per_partition(hops_from_start), "start_id string, max_hops int"
    )
    return union_all([*distributed_results, local_results])


def _compute_max_hops_by_joins(edges: DataFrame, start_ids: Staged) -> DataFrame:
    """Compute ``max_hops`` using distributed breadth-first search.

    Each level is checked only against the previous two, since a visited neighbour is at most one level back.
    """
    adjacency = stage(
        edges.selectExpr(
            "start_id", "stack(2, id_a, id_b, id_b, id_a) AS (id, next_id)"
        )
    ).frame
    levels = [start_ids.select("start_id", id="start_id")]
    while levels[-1].rows:
        frontier_edges = lookup_join(
            adjacency, levels[-1].select("id"), ["id"], "left_semi"
        )
        neighbours = frontier_edges.selectExpr(
            "start_id", "next_id AS id", "TRUE AS is_new"
        )
        visited = (
            level.frame.selectExpr("start_id", "id", "FALSE") for level in levels[-2:]
        )
        flagged = (
            union_all([neighbours, *visited])
            .groupBy("start_id", "id")
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        levels.append(stage_step(flagged.where("is_new").drop("is_new"), len(levels)))
    depths = union_all(
        level.frame.selectExpr("start_id", f"{hops} AS hops")
        for hops, level in enumerate(levels)
    )
    return depths.groupBy("start_id").agg(F.max("hops").alias("max_hops"))
