"""Metrics for tuning the threshold, shingle size, hash count and band size.

Pair counts are derived from each variant's duplicate count, so a text with a million duplicates costs one comparison.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.analysis.texts import (
    symmetrize_pairs,
    collapse_duplicate_texts,
    build_shingle_sets,
    build_signatures,
    aggregate_to_rows,
    tokenize_texts,
)
from twinsift.functions.hashing import fingerprint
from twinsift.functions.scores import equal_positions
from twinsift.operators import blocking
from twinsift.operators.comparison import multi_method_search
from twinsift.operators.copies import RECORD_PAIR_COUNT_SQL, SearchSides, collapse
from twinsift.operators.records import drop_short
from twinsift.operators.scoring import with_shared_bands
from twinsift.operators.search import (
    Search,
    group_and_band_sets,
    estimate_search,
    jaccard_search,
)
from twinsift.scaling.staging import stage
from twinsift.settings import Settings


def method_accuracy(texts: DataFrame, settings: Settings) -> DataFrame:
    """Return true positives, false positives, false negatives, precision and recall for ``minhash`` and ``lsh``."""
    pairs = _search_all_methods(texts, settings).variant_pairs()
    jaccard_match = F.col("jaccard") >= settings.threshold
    minhash_match = F.col("estimate") >= settings.threshold
    metrics = [
        F.struct(
            F.lit(method).alias("method"),
            _count_pairs_where(predicted & jaccard_match).alias("n_right"),
            _count_pairs_where(predicted & ~jaccard_match).alias("n_wrong"),
            _count_pairs_where(jaccard_match & ~predicted).alias("n_missed"),
        )
        for method, predicted in (
            ("minhash", minhash_match),
            ("lsh", minhash_match & (F.col("n_bands") > 0)),
        )
    ]
    return aggregate_to_rows(pairs, metrics).selectExpr(
        "*",
        "try_divide(n_right, n_right + n_wrong) AS precision",
        "try_divide(n_right, n_right + n_missed) AS recall",
    )


def find_method_disagreements(texts: DataFrame, settings: Settings) -> DataFrame:
    """Return the pairs matched by some but not all methods, with their actual scores and the ``reason``."""
    search = _search_all_methods(texts, settings)
    reason = (
        F.when(F.col("estimate") < settings.threshold, "underestimated")
        .when(F.col("jaccard") < settings.threshold, "overestimated")
        .when(F.col("n_bands") == 0, "missed_by_bands")
    )
    disagreements = (
        search.variant_pairs().withColumn("reason", reason).where("reason IS NOT NULL")
    )
    return search.sides.expand(
        disagreements, "jaccard", "estimate", "n_bands", "reason"
    )


def estimate_error(
    texts: DataFrame, settings: Settings, hash_counts: Sequence[int]
) -> DataFrame:
    """Measure MinHash error against exact Jaccard for matching pairs, by hash count and similarity bin (``tenth``)."""
    signature_cols = {
        f"signature_{n}": replace(settings, hash_count=n).signature()
        for n in hash_counts
    }
    sides = SearchSides(
        collapse(build_shingle_sets(texts, settings), "shingles", **signature_cols)
    )
    estimates = [
        F.struct(
            F.lit(n).alias("hash_count"),
            (equal_positions(f"{name}_a", f"{name}_b") / n).alias("estimate"),
        )
        for n, name in zip(hash_counts, signature_cols)
    ]
    pairs = jaccard_search(sides, settings.threshold).variant_pairs(*signature_cols)
    pair_estimates = pairs.select(
        "*", F.inline(F.array(*estimates)), F.expr(f"{RECORD_PAIR_COUNT_SQL} AS weight")
    )
    return pair_estimates.groupBy(
        "hash_count", F.expr("INT(10 * n_shared DIV n_union) AS tenth")
    ).agg(
        F.expr("sum(weight) AS n_pairs"),
        F.expr("sum(weight * jaccard) / sum(weight) AS mean_jaccard"),
        F.expr("sum(weight * estimate) / sum(weight) AS mean_estimate"),
        F.expr("sum(weight * abs(estimate - jaccard)) / sum(weight) AS mean_abs_error"),
        F.expr("max(abs(estimate - jaccard)) AS max_abs_error"),
    )


def banding_curve(texts: DataFrame, settings: Settings) -> DataFrame:
    """Count matching pairs and the actual and expected LSH candidates among them, by similarity bin (``twentieth``)."""
    sides = SearchSides(
        group_and_band_sets(build_shingle_sets(texts, settings), settings)
    )
    pairs = with_shared_bands(
        jaccard_search(sides, settings.threshold).variant_pairs("bands")
    )
    full_band_count, partial_band_size = divmod(settings.hash_count, settings.band_size)
    miss_probability_sql = (
        f"pow(1 - pow(jaccard, {settings.band_size}), {full_band_count})"
    )
    if partial_band_size:
        miss_probability_sql += f" * (1 - pow(jaccard, {partial_band_size}))"
    return pairs.groupBy(F.expr("INT(20 * n_shared DIV n_union) AS twentieth")).agg(
        F.expr(f"sum({RECORD_PAIR_COUNT_SQL}) AS n_pairs"),
        _count_pairs_where(F.col("n_bands") > 0).alias("n_candidates"),
        F.expr(
            f"sum({RECORD_PAIR_COUNT_SQL} * (1 - {miss_probability_sql})) AS expected_candidates"
        ),
    )


def band_size_sweep(
    texts: DataFrame, settings: Settings, band_sizes: Sequence[int]
) -> DataFrame:
    """Count candidate pairs, matches found and matches missed for each band size, using the same signatures."""
    band_cols = {
        f"bands_{size}": replace(settings, band_size=size).bands()
        for size in band_sizes
    }
    # Concatenate the bands of all sizes so they share a single bucket join.
    sides = SearchSides(
        collapse(
            build_signatures(texts, settings),
            "signature",
            **band_cols,
            bands=F.concat(*band_cols),
        )
    )
    end_offsets = accumulate(
        replace(settings, band_size=size).band_count for size in band_sizes
    )
    band_size_col = F.coalesce(
        *(
            F.when(F.col("band_idx") < end, size)
            for size, end in zip(band_sizes, end_offsets)
        )
    )
    # Count candidates from the bucket entries, so signatures are only fetched for likely matches.
    candidates = (
        blocking.get_bucket_collisions(sides)
        .withColumn("band_size", band_size_col)
        .drop("band_idx")
        .distinct()
    )
    matches = estimate_search(
        sides, settings.hash_count, settings.threshold
    ).variant_pairs(*band_cols)
    shared_band_flags = {
        name: equal_positions(f"{name}_a", f"{name}_b") > 0 for name in band_cols
    }
    matches = matches.withColumns(shared_band_flags).select(
        *candidates.drop("band_size").columns, *band_cols
    )
    self_pairs = sides.variants("copies").select(
        "node", "node", "copies", "copies", F.explode(F.lit(list(band_sizes)))
    )
    metrics = [
        F.struct(
            F.lit(size).alias("band_size"),
            _count_pairs_where(F.col("band_size") == size).alias("n_candidates"),
            _count_pairs_where(F.col(name)).alias("n_matches"),
            _count_pairs_where(~F.col(name)).alias("n_missed"),
        )
        for size, name in zip(band_sizes, band_cols)
    ]
    return aggregate_to_rows(
        candidates.union(self_pairs).unionByName(matches, allowMissingColumns=True),
        metrics,
    )


def threshold_sweep(
    texts: DataFrame, settings: Settings, percentages: Sequence[int]
) -> DataFrame:
    """Count exact Jaccard matches and the texts involved for each ``threshold_pct``, using a single search."""
    pairs = jaccard_search(
        SearchSides(collapse_duplicate_texts(texts, settings)), min(percentages) / 100
    ).variant_pairs()
    edges = symmetrize_pairs(
        pairs, ["node", "copies"], "100L * n_shared DIV n_union AS percent"
    )
    matches = edges.withColumn(
        "threshold_pct", F.explode(F.lit(list(percentages)))
    ).where("percent >= threshold_pct")
    variant_counts = matches.groupBy("threshold_pct", "node_a", "copies_a").agg(
        _count_pairs_where(F.expr("node_a <= node_b")).alias("pairs")
    )
    metrics = [
        F.expr(
            f"""named_struct(
            'threshold_pct', {percent},
            'n_pairs', zeroifnull(sum(pairs) FILTER (WHERE threshold_pct = {percent})),
            'n_articles', zeroifnull(sum(copies_a) FILTER (WHERE threshold_pct = {percent})))"""
        )
        for percent in percentages
    ]
    return aggregate_to_rows(variant_counts, metrics)


def shingle_size_sweep(
    texts: DataFrame, settings: Settings, sizes: Sequence[int]
) -> DataFrame:
    """For each shingle size, count comparable texts, shingles, matching pairs and pairs matching only at that size."""
    shingle_cols = {
        f"shingles_{size}": replace(settings, shingle_size=size).shingles()
        for size in sizes
    }
    shingled = drop_short(tokenize_texts(texts, settings), min(sizes)).withColumns(
        shingle_cols
    )
    fingerprinted = shingled.select(
        "id", *shingle_cols, fingerprint(*shingle_cols).alias("text")
    )

    # Run one search over the sets of all shingle sizes, scoped by shingle size so they are compared separately.
    size_structs = ", ".join(
        f"struct({size} AS k, {name} AS shingles)"
        for size, name in zip(sizes, shingle_cols)
    )
    records = fingerprinted.selectExpr(
        "id", "text", f"inline(array({size_structs}))"
    ).where("shingles IS NOT NULL")
    collapsed = collapse(records, "shingles", scope=["k"])
    variant_pairs = jaccard_search(
        SearchSides(collapsed), settings.threshold, single_words="k = 1"
    ).variant_pairs()

    # Deduplicate texts that are identical at every size to one member per variant, so they are counted, not paired.
    deduplicated = collapsed.members.frame.groupBy("content", "text").agg(
        F.min("id").alias("id"),
        F.min("slot").alias("slot"),
        F.count("*").alias("copies"),
    )
    sides = SearchSides(replace(collapsed, members=stage(deduplicated.drop("text"))))
    matches = sides.members(variant_pairs, of_left=["copies"], of_right=["copies"])
    pair_structs = (
        "struct(id_a AS id, copies_a AS copies), struct(id_b AS id, copies_b AS copies)"
    )
    pairs = (
        matches.where("content_a != content_b OR id_a <= id_b")
        .groupBy(
            F.expr(f"least({pair_structs}) AS a"),
            F.expr(f"greatest({pair_structs}) AS b"),
        )
        .agg(F.collect_set("k").alias("ks"))
        .selectExpr(
            "a.id AS node_a",
            "b.id AS node_b",
            "a.copies AS copies_a",
            "b.copies AS copies_b",
            "ks",
        )
    )
    variants = collapsed.variants.frame.select("k", "copies", "shingles")
    metrics = [
        F.struct(
            F.lit(size).alias("shingle_size"),
            F.expr(f"zeroifnull(sum(copies) FILTER (WHERE k = {size})) AS n_articles"),
            F.expr(
                f"zeroifnull(sum(copies * size(shingles)) FILTER (WHERE k = {size})) AS n_shingles"
            ),
            _count_pairs_where(F.array_contains("ks", size)).alias("n_pairs"),
            _count_pairs_where(F.expr(f"ks = array({size})")).alias("n_pairs_only"),
        )
        for size in sizes
    ]
    return aggregate_to_rows(
        variants.unionByName(pairs, allowMissingColumns=True), metrics
    )


def _search_all_methods(texts: DataFrame, settings: Settings) -> Search:
    return multi_method_search(
        build_shingle_sets(texts, settings),
        replace(settings, do_jaccard=True, do_all_minhash=True),
    )


def _count_pairs_where(condition: Column) -> Column:
    """Count the text pairs represented by the variant pairs that satisfy ``condition``."""
    return F.zeroifnull(F.sum(F.when(condition, F.expr(RECORD_PAIR_COUNT_SQL))))
