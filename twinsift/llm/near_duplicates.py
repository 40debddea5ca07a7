"""Near-duplicate document detection using bottom-k sketches (Broder, 1997; Cohen and Kaplan, 2007).

A document's sketch is the k smallest hashes of its shingles under a single hash function. Candidate pairs are
generated from inverted lists of these hashes, filtered by the similarity estimated from the sketch of their union,
and verified against the full shingle sets. Full sets are built only for documents that reach verification, and
documents with identical sets are collapsed into one node.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.llm.inverted_lists import (
    verify_pairs,
    link_dense_clusters,
    build_inverted_lists,
)
from twinsift.llm.kernels.shingles import sketches, whole_sets
from twinsift.llm.rows import (
    apply_in_chunks,
    keyed,
    row_key,
    to_valid_utf8,
    with_struct_fields,
)
from twinsift.operators.graph import connected_components
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.joins import lookup_join, lookup_join_pairs
from twinsift.scaling.limits import get_task_count
from twinsift.scaling.ordering import top_n_per_group
from twinsift.scaling.staging import Staged, stage, stage_table
from twinsift.validation import require_positive

# Maximum probability that the sketch estimate filters out a pair whose similarity is exactly at the threshold.
_MISS_PROBABILITY = 1e-9

# Members of longer inverted lists are flagged ``crowded`` and linked by ``link_dense_clusters`` instead of pairwise.
_MAX_SHORT_LIST_SIZE = 16


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    threshold: float = 0.8,
    shingle_size: int = 5,
    sketch_size: int = 64,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each row of ``docs``.

    Text is split on whitespace, with ASCII letters lowercased. Its shingle set contains the distinct sequences of
    ``shingle_size`` words, or a single shingle of all its words if it has fewer. Two rows are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``component_id`` is the minimum id in the row's connected
    component, and ``kept`` is true if it equals the row's own id.

    Null or blank text has an empty set and is never linked. Rows with duplicate ids are counted separately, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns an empty result. A larger ``sketch_size`` verifies fewer pairs but shuffles more values.
    """
    sketched_docs, components = _assign_components(
        docs, id_col, text_col, threshold, shingle_size, sketch_size
    )
    assigned_df = lookup_join(
        sketched_docs.select("id", "size", "content").frame,
        components,
        ["content"],
        "left",
    )
    component_id = F.coalesce("keeper.id", "id")
    return assigned_df.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    threshold: float = 0.8,
    shingle_size: int = 5,
    sketch_size: int = 64,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unmodified row per ``near_duplicate_groups`` component.

    The row with the minimum id is kept. Ties are broken by a hash of the row contents.
    """
    sketched_docs, components = _assign_components(
        docs, id_col, text_col, threshold, shingle_size, sketch_size
    )
    assigned_df = lookup_join(
        sketched_docs.select("id", "key", "content").frame, components, ["content"]
    )
    keep_flags = stage(
        assigned_df.selectExpr("key", "key = keeper.key AS stays").distinct()
    )

    keyed_df = keyed(docs, row_key(id_col, text_col))
    maybe_duplicate = build_bloom_predicate(keep_flags, "key", F.col("key"))
    flagged_df = lookup_join(
        keyed_df.where(maybe_duplicate), keep_flags, ["key"], "left", skewed=False
    )
    canonical_df = top_n_per_group(
        flagged_df.where("stays"), ["key"], [F.xxhash64(F.col("row").cast("string"))]
    )
    unique_df = (
        keyed_df.where(~maybe_duplicate)
        .select("row")
        .union(flagged_df.where("stays IS NULL").select("row"))
    )
    return unique_df.union(canonical_df.select("row")).select("row.*")


def _assign_components(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float,
    shingle_size: int,
    sketch_size: int,
) -> tuple[Staged, Staged]:
    """Return all rows with their shingle set hash (``content``), and a component lookup table keyed by that hash.

    The lookup holds the canonical row (``keeper``) and row count (``members``) of components with more than one row.
    """
    require_positive(shingle_size=shingle_size, sketch_size=sketch_size)
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts_df = docs.select(
        id_col, row_key(id_col, text_col), to_valid_utf8(text_col)
    ).toDF("id", "key", "text")
    kernel = partial(sketches, shingle_size=shingle_size, sketch_size=sketch_size)
    sketch_struct = apply_in_chunks(
        kernel, "content binary, size bigint, sketch array<bigint>", F.col("text")
    )
    sketched_docs = stage_table(
        with_struct_fields(texts_df, sketch_struct).drop("text")
    )
    distinct_sets = sketched_docs.frame.where("size > 0").groupBy("content", "size")
    distinct_sets = distinct_sets.agg(
        F.expr("min(struct(id IS NULL AS nameless, id, key)) AS first"),
        F.expr("count(*) AS copies"),
        F.expr("first(sketch) AS sketch"),
    )
    nodes = stage_table(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    links_df = _find_links(
        texts_df,
        nodes,
        Fraction(threshold).limit_denominator(10_000),
        shingle_size,
        sketch_size,
    )
    components_df = connected_components(links_df).select("group_id", node="id")
    assigned_df = lookup_join(
        nodes.frame.drop("sketch"), components_df, ["node"], "left", skewed=False
    )
    assigned_df = assigned_df.where("group_id IS NOT NULL OR copies > 1").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )
    assigned_df = stage(assigned_df).frame
    summary_df = assigned_df.groupBy("group_id").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("members")
    )
    return sketched_docs, stage(
        lookup_join(assigned_df, stage(summary_df), ["group_id"]).select(
            "content", "keeper", "members"
        )
    )


def _find_links(
    texts_df: DataFrame,
    nodes: Staged,
    threshold: Fraction,
    shingle_size: int,
    sketch_size: int,
) -> DataFrame:
    """Return enough verified links between nodes to connect each component."""
    min_estimate = _estimate_lower_bound(threshold, sketch_size)
    is_dense_sql = (
        f"max(frequency) OVER (PARTITION BY node) > {_MAX_SHORT_LIST_SIZE} AS crowded"
    )
    postings = build_inverted_lists(nodes.frame, "sketch", min_estimate).selectExpr(
        "*", is_dense_sql
    )
    postings = stage(postings, any_crowded="count_if(crowded) > 0")

    node_sketches = nodes.select("node", "sketch")
    pairs_df = lookup_join_pairs(
        _find_short_list_candidates(postings.frame, threshold),
        node_sketches,
        node_sketches,
        "node",
        skewed=False,
    )
    union_sql = f"slice(sort_array(array_union(sketch_a, sketch_b)), 1, {sketch_size})"
    estimate_sql = f"size(array_intersect(array_intersect(sketch_a, sketch_b), {union_sql})) / size({union_sql})"
    candidates_df = stage(
        pairs_df.where(F.expr(estimate_sql) >= float(min_estimate)).select(
            "node_a", "node_b"
        )
    ).frame

    endpoints_df = candidates_df.selectExpr(
        "explode(array(node_a, node_b)) AS node", "FALSE AS crowded"
    )
    to_verify_df = endpoints_df.union(
        postings.frame.where("crowded").select("node", "crowded")
    )
    to_verify_df = to_verify_df.groupBy("node").agg(
        F.bool_or("crowded").alias("crowded")
    )
    to_verify_df = lookup_join(
        to_verify_df, nodes.select("node", "size", "first"), ["node"], skewed=False
    )
    shingle_sets = _load_full_shingle_sets(
        texts_df,
        stage(to_verify_df.selectExpr("first.key AS key", "node", "size", "crowded")),
        shingle_size,
    )

    links_df = verify_pairs(candidates_df, shingle_sets, threshold, skewed=False)
    if postings.measures["any_crowded"]:
        links_df = links_df.union(
            link_dense_clusters(
                shingle_sets, shingle_sets.frame.where("crowded"), threshold
            )
        )
    return links_df


def _estimate_lower_bound(threshold: Fraction, sketch_size: int) -> Fraction:
    """Return a high-probability lower bound on the similarity estimate of a pair that meets the threshold.

    Each value in the union's sketch is a uniform sample, so the number of shared values is modelled as binomial.
    """
    p = float(threshold)
    pmf = (
        math.comb(sketch_size, n) * p**n * (1 - p) ** (sketch_size - n)
        for n in range(sketch_size + 1)
    )
    min_matches = next(
        n for n, cdf in enumerate(accumulate(pmf)) if cdf > _MISS_PROBABILITY
    )
    if not min_matches:
        raise ValueError(
            f"sketches of {sketch_size} values would miss pairs at a threshold of {p}; take more"
        )
    return Fraction(min_matches, sketch_size)


def _find_short_list_candidates(
    postings_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs that share a short inverted list and pass the set size filter.

    Pairs in which both nodes are flagged ``crowded`` are left to ``link_dense_clusters``.
    """
    short_lists = postings_df.where(f"frequency <= {_MAX_SHORT_LIST_SIZE}").groupBy(
        "value"
    )
    lists_df = short_lists.agg(
        F.expr("sort_array(collect_list(struct(crowded, node, size))) AS sets")
    )
    left_df = lists_df.selectExpr("sets", "posexplode(sets) AS (i, a)").where(
        "NOT a.crowded"
    )
    pairs_df = left_df.selectExpr(
        "a", f"explode(slice(sets, i + 2, {_MAX_SHORT_LIST_SIZE})) AS b"
    )
    size_filter = f"least(a.size, b.size) * {threshold.denominator} >= greatest(a.size, b.size) * {threshold.numerator}"
    return (
        pairs_df.where(size_filter)
        .selectExpr("a.node AS node_a", "b.node AS node_b")
        .distinct()
    )


def _load_full_shingle_sets(
    texts_df: DataFrame, nodes: Staged, shingle_size: int
) -> Staged:
    """Rescan the corpus to compute the full ``shingles`` set for each ``key`` in ``nodes``."""
    filtered_df = texts_df.where(
        build_bloom_predicate(nodes, "key", F.col("key"))
    ).select("key", "text")
    deduped_df = filtered_df.repartition(
        get_task_count(texts_df), "key"
    ).dropDuplicates(["key"])
    kernel = partial(whole_sets, shingle_size=shingle_size)
    shingles = apply_in_chunks(kernel, "array<bigint>", F.col("text")).alias("shingles")
    return stage_table(
        lookup_join(deduped_df, nodes, ["key"], skewed=False).select(
            "node", "size", "crowded", shingles
        )
    )
