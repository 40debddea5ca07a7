"""Inverted lists over sets of hashes, used to link dense clusters without an all-pairs comparison.

Each set is identified by its ``node``. Edges are rows with the node ids ``id_a`` and ``id_b``.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.kernels.shingles import spanning_links
from twinsift.operators.graph import connected_components
from twinsift.scaling.joins import lookup_join, lookup_join_pairs
from twinsift.scaling.limits import ROWS_PER_KEY, TILE_SIDE, get_task_count
from twinsift.scaling.staging import Staged, stage

# One side of a tile holds ``TILE_SIDE`` sets of this size, or fewer if the sets are larger.
_TYPICAL_SET_SIZE = 256

# Checks whether an entry could match any member of a group, given the group's size bounds.
_SIZE_FILTER = "room >= smallest AND size <= roomiest"


def build_inverted_lists(
    sets: DataFrame, column: str, min_overlap: Fraction
) -> DataFrame:
    """Build an index in which two sets share a list if each has at least ``min_overlap`` of its values in the other.

    Uses prefix filtering, with values ordered rarest first. The first value two sets share precedes the rest of their
    overlap, so a set is indexed only under values with a long enough suffix. This keeps almost all boilerplate out of
    the index. Each entry has the ``value``, its ``frequency``, the set's ``node`` and ``size``, and ``reach``: the
    length of the set's suffix starting at this value.
    """
    entries = sets.selectExpr(
        "node", "size", f"size({column}) AS length", f"explode({column}) AS value"
    )
    value_counts = (
        entries.groupBy("value")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    frequencies = stage(value_counts, greatest="zeroifnull(max(frequency))")
    skewed = frequencies.measures["greatest"] > ROWS_PER_KEY.of(sets)
    shared_entries = lookup_join(
        entries,
        frequencies,
        ["value"],
        count_in=frequencies.frame,
        weight="frequency",
        skewed=skewed,
    )
    ranked = shared_entries.withColumn(
        "reach",
        F.expr("row_number() OVER (PARTITION BY node ORDER BY frequency DESC, value)"),
    )
    return ranked.where(
        f"reach * {min_overlap.denominator}L >= length * {min_overlap.numerator}L"
    ).drop("length")


def verify_pairs(
    pairs: DataFrame, sets: Staged, threshold: Fraction, *, skewed: bool
) -> DataFrame:
    """Return edges for the (``node_a``, ``node_b``) pairs whose full ``shingles`` sets meet the Jaccard threshold."""
    joined = lookup_join_pairs(pairs, sets, sets, "node", skewed=skewed)
    scaled_overlap_sql = f"size(array_intersect(shingles_a, shingles_b)) * {threshold.numerator + threshold.denominator}L"
    matches = joined.where(
        f"{scaled_overlap_sql} >= (size_a + size_b) * {threshold.numerator}"
    )
    return matches.selectExpr("node_a AS id_a", "node_b AS id_b")


def link_dense_clusters(
    sets: Staged, dense_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a sparse edge list for ``dense_sets`` with the same connected components as all pairs meeting the threshold.

    Sketches cannot separate true matches from the many near misses in a dense cluster, so this indexes the full sets,
    whose rare values give an exact bound on overlap. Each entry is first compared with its list's representative
    (``leader``), which connects large groups of near-duplicates in linear time. Any missing edge has an endpoint that
    is not connected to its list's leader. Only these unmatched entries are compared with the rest, in bounded tiles.
    """
    # The maximum size of a set that could still match this one, if this is the first value they share.
    max_match_size_sql = f"reach * {threshold.numerator + threshold.denominator}L DIV {threshold.numerator} - size AS room"
    entries = stage(
        build_inverted_lists(dense_sets, "shingles", threshold).selectExpr(
            "value", "node", "size", max_match_size_sql
        )
    ).frame
    list_stats = entries.groupBy("value").agg(
        F.expr("min_by(node, struct(-room / size, node)) AS leader"),
        F.expr("count(*) AS length"),
        *_size_bound_aggregates(),
    )
    postings = stage(
        lookup_join(entries, stage(list_stats.where("length > 1")), ["value"]).where(
            _SIZE_FILTER
        )
    ).frame

    candidate_pairs = (
        postings.where("node != leader")
        .selectExpr("node AS node_a", "leader AS node_b")
        .distinct()
    )
    components = connected_components(
        verify_pairs(candidate_pairs, sets, threshold, skewed=True)
    )
    edges = components.frame.toDF("id_a", "id_b")

    leader_pairs = postings.selectExpr(
        "value", "size", "room", "node AS id_a", "leader AS id_b"
    )
    disconnected = lookup_join_pairs(
        leader_pairs, components, components, "id", "left"
    ).where("nvl(group_id_a, id_a) != nvl(group_id_b, id_b)")
    unmatched = stage(disconnected.selectExpr("value", "id_a AS node", "size", "room"))
    return (
        edges.union(_link_unmatched_sets(unmatched.frame, postings, sets, threshold))
        if unmatched.rows
        else edges
    )


def _link_unmatched_sets(
    unmatched: DataFrame, postings: DataFrame, sets: Staged, threshold: Fraction
) -> DataFrame:
    """Partition the indexed sets into blocks by leader, then probe each block that could hold an unmatched set's match."""
    blocking_keys = postings.groupBy("node", "size").agg(
        F.expr("max_by(leader, struct(length, value)) AS home")
    )
    blocks = _partition_groups(blocking_keys, "home", "block").select("node", "block")
    block_bounds = stage(
        lookup_join(postings, blocks, ["node"], skewed=False)
        .groupBy("value", "block")
        .agg(*_size_bound_aggregates())
    )
    candidate_blocks = (
        lookup_join(unmatched, block_bounds, ["value"])
        .where(_SIZE_FILTER)
        .select("node", "size", "block")
        .distinct()
    )
    probes = _partition_groups(candidate_blocks, "block", "tile").frame
    members = lookup_join(
        probes.select("block", "tile").distinct(), blocks, ["block"], skewed=False
    )
    assignments = probes.selectExpr("tile", "node", "TRUE AS is_probe").union(
        members.selectExpr("tile", "node", "FALSE")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return spanning_links(tile, threshold)

    tiles = (
        lookup_join(assignments, sets, ["node"], skewed=False)
        .repartition(get_task_count(assignments), "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(find_tile_edges, "id bigint, group_id bigint")


def _partition_groups(df: DataFrame, group_col: str, partition_col: str) -> Staged:
    """Hash-partition each group's sets into enough partitions for each to fit on one side of a tile."""
    df = stage(df).frame
    partition_count_sql = f"ceil(sum(greatest(size, {_TYPICAL_SET_SIZE})) / {_TYPICAL_SET_SIZE * TILE_SIDE.of(df)}) AS pieces"
    with_counts = lookup_join(
        df, stage(df.groupBy(group_col).agg(F.expr(partition_count_sql))), [group_col]
    )
    return stage(
        with_counts.selectExpr(
            "node",
            group_col,
            f"xxhash64({group_col}, pmod(xxhash64(node), pieces)) AS {partition_col}",
        )
    )


def _size_bound_aggregates() -> list[Column]:
    return [F.min("size").alias("smallest"), F.max("room").alias("roomiest")]
