"""Story clustering: group texts that match directly or transitively."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.analysis.texts import (
    symmetrize_pairs,
    collapse_duplicate_texts,
    build_signatures,
)
from twinsift.operators.copies import SearchSides
from twinsift.operators.graph import connected_components, compute_max_hops
from twinsift.operators.grouping import (
    assign_nearest_centres,
    find_spanning_edges,
    find_spanning_edges_by_threshold,
    with_group,
)
from twinsift.operators.search import (
    banded_search,
    group_and_band_signatures,
    jaccard_search,
)
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage
from twinsift.settings import Settings


def banded_groups(texts: DataFrame, settings: Settings) -> DataFrame:
    """Assign every text to a connected component, using LSH matches as edges.

    The output columns are ``id``, ``group_id`` (the smallest id in the component) and ``group_size``.
    """
    collapsed = group_and_band_signatures(build_signatures(texts, settings), settings)
    components = connected_components(
        find_spanning_edges(banded_search(SearchSides(collapsed), settings))
    )
    assignments = stage(
        with_group(collapsed.members_with("first_id"), components).select(
            "id", "group_id"
        )
    ).frame
    group_sizes = stage(
        assignments.groupBy("group_id")
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    non_singletons = stage(lookup_join(assignments, group_sizes, ["group_id"]))
    return lookup_join(
        texts.select("id"), non_singletons, ["id"], "left", skewed=False
    ).selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def nested_groups(
    texts: DataFrame, settings: Settings, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute connected components at each threshold, using exact Jaccard matches as edges.

    The output has ``id`` and one named column per threshold, holding the smallest id in the text's component.
    """
    collapsed = collapse_duplicate_texts(texts, settings)
    search = jaccard_search(SearchSides(collapsed), min(thresholds.values()))
    variants = collapsed.variants.frame.select("content", "first_id")
    for group_col, edges in zip(
        thresholds,
        find_spanning_edges_by_threshold(search, "jaccard", thresholds.values()),
    ):
        variants = with_group(variants, connected_components(edges), group_col)
    return lookup_join(collapsed.members.frame, stage(variants), ["content"]).select(
        "id", *thresholds
    )


def centred_groups(texts: DataFrame, settings: Settings) -> DataFrame:
    """Cluster texts so that every text matches its centre and no two centres match.

    The output columns are ``id``, ``centre_id`` and their ``jaccard``. Unlike connected components, this avoids
    chaining the dissimilar ends of a gradually changing story into one group.
    """
    collapsed = collapse_duplicate_texts(texts, settings)
    centres = stage(
        assign_nearest_centres(
            jaccard_search(SearchSides(collapsed), settings.threshold), "jaccard"
        )
    )
    variants = lookup_join(
        collapsed.variants.frame.select("content", "first_id"),
        centres,
        ["first_id"],
        "left",
    )
    return lookup_join(
        collapsed.members.frame, stage(variants), ["content"]
    ).selectExpr(
        "id",
        "coalesce(centre_id, first_id) AS centre_id",
        "coalesce(jaccard, 1D) AS jaccard",
    )


def group_summary(texts: DataFrame, settings: Settings) -> DataFrame:
    """Summarize each connected component of two or more texts, using exact Jaccard matches as edges.

    The output columns are ``group_id``, ``n_articles``, ``n_links``, ``n_feeds``, ``centre_id`` (the highest-degree
    member) and ``max_hops`` (the number of edges from the centre to the farthest member).
    """
    collapsed = collapse_duplicate_texts(texts, settings, "feed")
    pairs = jaccard_search(SearchSides(collapsed), settings.threshold).variant_pairs()
    symmetric_pairs = stage(
        symmetrize_pairs(pairs, ["content", "first_id", "copies"])
    ).frame
    edges = symmetric_pairs.where("first_id_a < first_id_b").selectExpr(
        "first_id_a AS id_a", "first_id_b AS id_b"
    )

    degree_agg = F.expr("sum(copies_b - INT(first_id_a = first_id_b))")
    degrees = symmetric_pairs.groupBy("content_a", "first_id_a", "copies_a").agg(
        degree_agg
    )
    variants = stage(
        with_group(
            degrees.toDF("content", "first_id", "copies", "degree"),
            connected_components(edges),
        )
    )
    group_stats = stage(
        variants.frame.groupBy("group_id").agg(
            F.expr("sum(copies) AS n_articles"),
            F.expr("sum(copies * degree) DIV 2 AS n_links"),
            F.expr("min(struct(-degree, first_id)).first_id AS centre_id"),
        )
    )

    members = lookup_join(
        collapsed.members.frame, variants.select("content", "group_id"), ["content"]
    )
    feed_counts = stage(
        members.groupBy("group_id").agg(F.count_distinct("feed").alias("n_feeds"))
    )
    centres = stage(
        lookup_join(
            variants.frame, group_stats.select("group_id", "centre_id"), ["group_id"]
        )
    )
    max_hops = stage(
        compute_max_hops(
            lookup_join(
                edges, centres.select(id_a="first_id", start_id="centre_id"), ["id_a"]
            )
        )
    )
    summary = lookup_join(group_stats.frame, feed_counts, ["group_id"])
    summary = lookup_join(
        summary,
        max_hops.select("max_hops", centre_id="start_id"),
        ["centre_id"],
        "left",
    )
    # A group with no edges between variants contains only duplicates of one text, all one hop apart.
    return summary.selectExpr(
        "group_id",
        "n_articles",
        "n_links",
        "n_feeds",
        "centre_id",
        "coalesce(max_hops, 1) AS max_hops",
    )
