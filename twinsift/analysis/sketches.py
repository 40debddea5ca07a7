"""Approximate analyses for corpora too large for 32-bit hashes or exhaustive search.

Shingles are hashed to 64 bits here, so hash collisions are negligible in practice.
All sketches are seeded, so results are deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.analysis.texts import (
    build_shingle_sets,
    aggregate_to_rows,
    tokenize_texts,
)
from twinsift.functions.text import shingle_set, wide_hash
from twinsift.operators.copies import GroupedRecords, SearchSides, collapse
from twinsift.operators.records import explode_ngrams
from twinsift.operators.scoring import with_jaccard
from twinsift.operators.search import bucket_jaccard_search, jaccard_search
from twinsift.scaling.joins import lookup_join, lookup_join_pairs, union_all
from twinsift.scaling.ordering import with_running_totals
from twinsift.scaling.staging import stage
from twinsift.settings import Settings

# Buckets with more sources than this get a representative source, which is compared first.
_LARGE_BUCKET_SIZE = 64

# Probability that an estimated share is off by more than the allowed error.
_FAILURE_PROBABILITY = 1e-5


def find_similar_pairs(texts: DataFrame, settings: Settings) -> DataFrame:
    """Return 64-bit LSH candidate pairs (``id_a``, ``id_b``) whose ``jaccard`` meets the threshold.

    There are no false positives. A pair with similarity ``s`` is missed with probability
    ``(1 - s ** band_size) ** band_count``.
    """
    return bucket_jaccard_search(
        SearchSides(_collapse_with_wide_hashes(texts, settings)), settings.threshold
    ).record_pairs("jaccard")


def find_best_sources(
    texts: DataFrame, sources: DataFrame, settings: Settings, slack: float = 0.05
) -> DataFrame:
    """For each text ``id``, find a ``source_id`` whose ``jaccard`` is within ``slack`` of the best LSH candidate's."""
    sides = SearchSides(
        _collapse_with_wide_hashes(texts, settings),
        _collapse_with_wide_hashes(sources, settings),
    )
    candidates = find_source_candidates(sides, settings.threshold, slack)
    best_matches = candidates.groupBy("content_a").agg(
        F.expr("min(struct(-jaccard, first_id_b, jaccard)) AS best")
    )
    best_sources = stage(
        best_matches.selectExpr(
            "content_a AS content", "best.first_id_b AS source_id", "best.jaccard"
        )
    )
    return lookup_join(sides.left.members.frame, best_sources, ["content"]).select(
        "id", "source_id", "jaccard"
    )


def find_source_candidates(
    sides: SearchSides, threshold: float, slack: float
) -> DataFrame:
    """Return the matching pairs that ``find_best_sources`` selects from.

    Each text is first compared with the representative source of each of its large buckets. If no other source
    could beat that score by more than ``slack``, the text is resolved early and skips the full bucket search.
    """
    output_cols = ("node_a", "content_a", "first_id_b", "jaccard")
    entries = sides.variants("first_id", "bands").selectExpr(
        "node", "first_id", "explode(bands) AS bucket"
    )
    representative_agg = F.min_by("node", "first_id").alias("node_b")
    buckets = (
        entries.where("node < 0")
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), representative_agg)
    )
    representatives = stage(buckets.where(f"size > {_LARGE_BUCKET_SIZE}").drop("size"))
    if not representatives.rows:
        return (
            bucket_jaccard_search(sides, threshold).variant_pairs().select(*output_cols)
        )

    candidates = (
        lookup_join(entries.where("node >= 0"), representatives, ["bucket"])
        .selectExpr("node AS node_a", "node_b")
        .distinct()
    )
    scored = with_jaccard(sides.pair_up(candidates, "shingles"))
    resolved = stage(
        scored.where(F.col("jaccard") >= max(1 - slack, threshold)).select(*output_cols)
    )
    variants = sides.left.variants
    unresolved = lookup_join(
        variants.frame,
        resolved.select(node="node_a"),
        ["node"],
        "left_anti",
        skewed=False,
    )
    unresolved_sides = replace(
        sides, left=replace(sides.left, variants=replace(variants, frame=unresolved))
    )
    return resolved.frame.union(
        bucket_jaccard_search(unresolved_sides, threshold)
        .variant_pairs()
        .select(*output_cols)
    )


def estimate_distinct_shingles(
    records: DataFrame, sizes: Sequence[int], precision: int = 14
) -> DataFrame:
    """Estimate ``n_distinct`` shingles per ``corpus`` and ``shingle_size`` using theta sketches merged map-side.

    Counts are exact up to ``2 ** precision``; above that, the relative standard error is ``2 ** (-precision / 2)``.
    """
    ngrams, word_cols = explode_ngrams(records, max(sizes), whole=False)
    shingle_cols = {
        f"shingle_{size}": F.when(
            F.isnotnull(word_cols[size - 1]), wide_hash(*word_cols[:size])
        )
        for size in sizes
    }
    estimates = [
        F.struct(
            F.lit(size).alias("shingle_size"),
            F.theta_sketch_estimate(F.theta_sketch_agg(name, precision)).alias(
                "n_distinct"
            ),
        )
        for size, name in zip(sizes, shingle_cols)
    ]
    counts = (
        ngrams.withColumns(shingle_cols)
        .groupBy("corpus")
        .agg(F.array(*estimates).alias("counts"))
    )
    return counts.select("corpus", F.inline("counts")).where("n_distinct > 0")


def find_mirror_feeds(
    texts: DataFrame, settings: Settings, n_bins: int = 1024
) -> DataFrame:
    """Find feed pairs (``feed_a``, ``feed_b``) whose estimated ``similarity`` over all texts meets the threshold.

    Uses one-permutation hashing (Li, Owen and Zhang, 2012): hashes are partitioned into bins, and each feed keeps
    the minimum per bin. The estimate is the fraction of matching bins among those non-empty in either feed. Its
    standard error is at most ``0.5 / sqrt(n_bins)``, and a feed of any size shuffles at most ``n_bins`` values
    per task.
    """
    ngrams, word_cols = explode_ngrams(
        tokenize_texts(texts.where("feed IS NOT NULL"), settings), settings.shingle_size
    )
    shingles = ngrams.select("feed", wide_hash(*word_cols).alias("shingle"))
    min_hashes = shingles.groupBy("feed", F.pmod("shingle", F.lit(n_bins))).agg(
        F.min("shingle").alias("least")
    )
    sketches = min_hashes.groupBy(F.col("feed").alias("id")).agg(
        F.expr("sort_array(collect_list(least)) AS shingles")
    )
    filled_bins = F.expr(f"transform(shingles, least -> INT(pmod(least, {n_bins})))")
    sides = SearchSides(collapse(sketches, "shingles", bins=filled_bins))
    # Two feeds fill at least half as many bins as they have values, giving a lower bound on their sketches' Jaccard.
    candidates = jaccard_search(
        sides, settings.threshold / (2 - settings.threshold)
    ).variant_pairs("bins")
    scored = candidates.selectExpr(
        "*", "n_shared / size(array_union(bins_a, bins_b)) AS similarity"
    )
    mirrors = sides.expand(
        scored.where(F.col("similarity") >= settings.threshold), "similarity"
    )
    return mirrors.toDF("feed_a", "feed_b", "similarity")


def estimate_background_similarity(
    texts: DataFrame,
    settings: Settings,
    sizes: Sequence[int],
    percentages: Sequence[int],
    error: float,
) -> DataFrame:
    """Estimate the fraction of all pairs (``pair_share``) meeting each ``threshold_pct`` at each ``shingle_size``.

    Pairs are sampled by ordering the texts on a hash ring and scoring each against enough successors to keep every
    estimate within the absolute ``error``. All texts have equal weight. A corpus with no more pairs than the
    required sample size is scored exhaustively.
    """
    # The standard error of a sample proportion is at most 0.5 / sqrt(sample_size).
    sample_size = math.ceil(
        (NormalDist().inv_cdf(1 - _FAILURE_PROBABILITY / 2) * 0.5 / error) ** 2
    )
    shingles_by_size = [
        F.struct(
            F.lit(size).alias("size"),
            shingle_set("words", size, wide_hash).alias("shingles"),
        )
        for size in sizes
    ]
    shingled = (
        tokenize_texts(texts, settings)
        .select("id", F.inline(F.array(*shingles_by_size)))
        .where("shingles IS NOT NULL")
    )
    count_exprs = {f"texts_{size}": f"count_if(size = {size})" for size in sizes}
    shingle_sets = stage(
        shingled.withColumn("node", F.monotonically_increasing_id()), **count_exprs
    )
    hashed = shingle_sets.frame.selectExpr("size", "id", "node", "xxhash64(id) AS draw")
    ring = stage(with_running_totals(hashed, ["size"], ["draw", "id"], seat="1"))
    successor_positions = union_all(
        _get_successor_positions(
            ring.frame.where(f"size = {size}"),
            shingle_sets.measures[f"texts_{size}"],
            sample_size,
        )
        for size in sizes
    )
    sampled_pairs = lookup_join(
        successor_positions,
        ring.select("size", "seat", node_b="node"),
        ["size", "seat"],
        skewed=False,
    )
    shingles_by_node = shingle_sets.select("node", "shingles")
    scored = with_jaccard(
        lookup_join_pairs(
            sampled_pairs, shingles_by_node, shingles_by_node, "node", skewed=False
        )
    )
    histogram = scored.groupBy(
        "size", F.expr("100L * n_shared DIV n_union AS percent")
    ).count()
    agg_structs = [
        F.expr(f"""named_struct(
            'shingle_size', {size},
            'threshold_pct', {percent},
            'pair_share', sum(IF(size = {size} AND percent >= {percent}, count, 0))
                          / sum(count) FILTER (WHERE size = {size}))""")
        for size in sizes
        for percent in percentages
    ]
    return aggregate_to_rows(histogram, agg_structs)


def _get_successor_positions(
    ring: DataFrame, ring_size: int, sample_size: int
) -> DataFrame:
    """Pair each ``node_a`` with enough successor positions (``seat``) to yield ``sample_size`` distinct pairs."""
    max_offset = min(math.ceil(sample_size / max(ring_size, 1)), ring_size // 2)
    with_offsets = ring.selectExpr(
        "*", f"explode(sequence(0, {max_offset})) AS step"
    ).where("step > 0")
    # Opposite positions on an even-sized ring would produce the same pair twice, so keep only the first.
    deduplicated = with_offsets.where(f"2 * step < {ring_size} OR seat <= step")
    return deduplicated.selectExpr(
        "size", "node AS node_a", f"(seat - 1 + step) % {ring_size} + 1 AS seat"
    )


def _collapse_with_wide_hashes(texts: DataFrame, settings: Settings) -> GroupedRecords:
    wide_settings = replace(settings, wide_hashes=True)
    return collapse(
        build_shingle_sets(texts, wide_settings),
        "shingles",
        bands=wide_settings.bands(wide_settings.signature()),
    )
