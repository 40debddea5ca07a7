"""Pairwise text matching: similarity scores, nearest neighbours, excerpts and shared passages."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.analysis.texts import (
    symmetrize_pairs,
    collapse_duplicate_texts,
    build_shingle_sets,
    tokenize_texts,
)
from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.hashing import fingerprint
from twinsift.functions.scores import find_matching_spans
from twinsift.functions.text import map_word_ngrams
from twinsift.operators.copies import SearchSides, collapse
from twinsift.operators.records import drop_short
from twinsift.operators.scoring import (
    filter_referenced_records,
    with_estimate,
    with_jaccard,
    join_pair_records,
    with_shared_bands,
)
from twinsift.operators.search import (
    group_and_band_sets,
    bucket_jaccard_search,
    containment_search,
    jaccard_search,
)
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.ordering import top_n_per_group
from twinsift.scaling.staging import stage
from twinsift.settings import Settings


def score_text_pairs(
    pairs: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``jaccard``, ``estimate`` and ``n_bands`` to each pair; null if either text is missing or too short."""
    features = (
        build_shingle_sets(filter_referenced_records(texts, pairs), settings)
        .withColumn("signature", settings.signature())
        .withColumn("bands", settings.bands())
    )
    scored = with_shared_bands(
        with_estimate(with_jaccard(join_pair_records(pairs, features)))
    )
    return scored.select(*pairs.columns, "jaccard", "estimate", "n_bands")


def similarity_matrix(
    texts: DataFrame, group_col: str, settings: Settings
) -> DataFrame:
    """Compute ``jaccard`` and ``estimate`` for every pair with the same ``group_col`` value, with no threshold.

    The output is quadratic in group size, so this is intended for groups such as a single upload.
    A large group is still distributed across many tasks.
    """
    shingled = build_shingle_sets(
        texts.where(F.col(group_col).isNotNull()), settings, group_col
    )
    sides = SearchSides(
        collapse(
            shingled, "shingles", scope=[group_col], signature=settings.signature()
        )
    )
    scored = with_estimate(jaccard_search(sides, 0).variant_pairs("signature"))
    return sides.expand(scored, "jaccard", "estimate")


def confirmed_pairs(texts: DataFrame, settings: Settings) -> DataFrame:
    """Return LSH candidate pairs verified by exact ``jaccard`` (no false positives), with their ``estimate``."""
    sides = SearchSides(
        group_and_band_sets(build_shingle_sets(texts, settings), settings)
    )
    verified_pairs = bucket_jaccard_search(sides, settings.threshold).variant_pairs(
        "signature"
    )
    return sides.expand(with_estimate(verified_pairs), "jaccard", "estimate")


def find_nearest_neighbours(
    texts: DataFrame, settings: Settings, count: int
) -> DataFrame:
    """Return each text's top ``count`` matches as ``id``, ``place``, ``neighbour_id`` and ``jaccard``.

    Ties are broken by smallest id. Duplicates of a text share one ranking, from which each excludes itself. Each
    variant therefore keeps ``count + 1`` entries, so only that many neighbouring variants, and that many ids per
    variant, need to be considered.
    """
    collapsed = collapse_duplicate_texts(texts, settings)
    smallest_ids = top_n_per_group(
        collapsed.members.frame, ["content"], ["id"], count + 1
    )
    candidate_ids = stage(
        smallest_ids.selectExpr("content AS content_b", "id AS neighbour_id")
    )
    pairs = jaccard_search(SearchSides(collapsed), settings.threshold).variant_pairs()
    symmetric_pairs = symmetrize_pairs(pairs, ["content", "first_id"], "jaccard")
    nearest = top_n_per_group(
        symmetric_pairs, ["content_a"], [F.desc("jaccard"), "first_id_b"], count + 1
    )
    candidates = lookup_join(
        stage(nearest.select("content_a", "content_b", "jaccard")).frame,
        candidate_ids,
        ["content_b"],
    )
    ranking_agg = F.expr(
        "sort_array(collect_list(struct(place, neighbour_id, jaccard))) AS ranking"
    )
    rankings = top_n_per_group(
        candidates, ["content_a"], [F.desc("jaccard"), "neighbour_id"], count + 1
    )
    rankings = stage(rankings.groupBy("content_a").agg(ranking_agg)).select(
        "ranking", content="content_a"
    )
    neighbours_sql = (
        f"slice(filter(ranking, entry -> entry.neighbour_id != id), 1, {count})"
    )
    ranked = lookup_join(collapsed.members.frame, rankings, ["content"]).selectExpr(
        "id", f"posexplode({neighbours_sql}) AS (i, entry)"
    )
    return ranked.selectExpr(
        "id", "i + 1 AS place", "entry.neighbour_id", "entry.jaccard"
    )


def find_identical_sets(shingled: DataFrame) -> DataFrame:
    """Find records with duplicate shingle sets: ``id``, ``group_id`` (smallest id), ``group_size``, ``n_shingles``."""
    fingerprints = shingled.select(
        "id",
        fingerprint("shingles").alias("shingle_set"),
        F.size("shingles").alias("n_shingles"),
    )
    duplicates = (
        collapse(fingerprints, "shingle_set")
        .members_with("first_id", "copies")
        .where("copies > 1")
    )
    return duplicates.selectExpr(
        "id", "first_id AS group_id", "copies AS group_size", "n_shingles"
    )


def find_excerpts(
    texts: DataFrame, settings: Settings, containment: float
) -> DataFrame:
    """Find pairs below the Jaccard threshold where the larger text contains at least ``containment`` of the smaller.

    The output columns are ``inner_id``, ``outer_id``, ``containment`` and ``jaccard``.
    """
    sides = SearchSides(collapse_duplicate_texts(texts, settings))
    excerpt_pairs = (
        containment_search(sides, containment)
        .variant_pairs()
        .where(F.col("jaccard") < settings.threshold)
    )
    return sides.expand(
        excerpt_pairs, "containment", "jaccard", ordered=True
    ).withColumnsRenamed({"id_a": "inner_id", "id_b": "outer_id"})


def find_shared_passages(
    texts: DataFrame, sources: DataFrame, settings: Settings
) -> DataFrame:
    """Find the passages that each text ``id_a`` shares with a matching source ``id_b``.

    A passage is a maximal span of consecutive shingles that all occur in the source. ``first_word`` and
    ``last_word`` are 1-based and inclusive, and ``passage`` holds the words in that range.
    """
    shingle_size = settings.shingle_size
    # Texts with the same shingle set may differ in word order, so deduplicate on the word sequence here.
    tokenized = drop_short(tokenize_texts(texts, settings), shingle_size).select(
        "id", "words"
    )
    sides = SearchSides(
        collapse(tokenized, "words", shingles=settings.shingles()),
        collapse_duplicate_texts(sources, settings),
    )
    matches = jaccard_search(sides, settings.threshold).variant_pairs()
    # Stage only the shingles missing from the source, since a near-duplicate has few of them.
    missing_shingles = F.array_except("shingles_a", "shingles_b").alias("lacking")
    match_diffs = stage(
        matches.select("content_a", "slots_a", "content_b", "slots_b", missing_shingles)
    )
    words = sides.left.variants.select("words", content_a="content")
    if not words.fits_broadcast:
        words = replace(
            words,
            frame=words.frame.where(
                build_bloom_predicate(match_diffs, "content_a", F.col("content_a"))
            ),
        )
    with_words = lookup_join(match_diffs.frame, words, ["content_a"])
    with_words = with_materialized_column(
        with_words,
        "sequence",
        map_word_ngrams("words", shingle_size, settings.run_hash),
    )
    spans = find_matching_spans("sequence", F.array_except("sequence", "lacking"))
    passages = with_words.withColumn("run", F.explode(spans)).selectExpr(
        "*",
        "run.first AS first_word",
        f"run.last + {shingle_size - 1} AS last_word",
        f"concat_ws(' ', slice(words, run.first, run.last - run.first + {shingle_size})) AS passage",
    )
    return sides.expand(passages, "first_word", "last_word", "passage")
