"""Compare three similarity methods: exact Jaccard, MinHash estimation, and LSH banding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators import blocking
from twinsift.operators.copies import RECORD_PAIR_COUNT_SQL, SearchSides
from twinsift.operators.records import shingle_sets
from twinsift.operators.scoring import (
    with_estimate,
    with_estimate_from_sets,
    with_jaccard,
    with_shared_bands,
)
from twinsift.operators.search import (
    Search,
    group_and_band_sets,
    group_and_band_signatures,
)
from twinsift.operators.signatures import signatures
from twinsift.scaling.joins import union_all
from twinsift.settings import Settings

METHODS = ("jaccard", "minhash", "lsh")

# If shingle sets are at most this many times their signatures' size, shuffle only the sets and recompute signatures.
_SHORT_SET_FACTOR = 2


def find_similar(
    records: DataFrame, settings: Settings = Settings(), scope: Sequence[str] = ()
) -> DataFrame:
    """Search records with ``id`` and ``words`` and return one row per similar pair found by any method.

    The output columns are ``id_a``, ``id_b``, ``jaccard``, ``minhash`` and ``lsh``. A score is null if its method
    is disabled, the score is below the threshold, or (for LSH) the pair shares no bucket.
    """
    shingled = shingle_sets(
        records, settings.shingle_size, *scope, run_hash=settings.run_hash
    )
    return find_similar_sets(shingled, settings, scope)


def find_similar_sets(
    shingled: DataFrame, settings: Settings = Settings(), scope: Sequence[str] = ()
) -> DataFrame:
    """Run ``find_similar`` on precomputed shingle sets, such as those from ``shingle_sets`` or ``usable_sets``."""
    search = multi_method_search(shingled, settings, scope)
    return search.sides.expand(
        _with_method_scores(search.variant_pairs(), settings), *METHODS
    )


def find_similar_variants(
    records: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Run ``find_similar`` with one output row per variant pair, for corpora with too many record pairs to list.

    Records that are identical to the methods are represented by their minimum id. ``copies_a`` and ``copies_b``
    count them, and ``n_pairs`` counts the corresponding ``find_similar`` rows. A row with equal ids represents
    the pairs of duplicates within one variant.
    """
    search = multi_method_search(
        shingle_sets(records, settings.shingle_size, run_hash=settings.run_hash),
        settings,
    )
    return _with_method_scores(search.variant_pairs(), settings).selectExpr(
        "least(first_id_a, first_id_b) AS id_a",
        "greatest(first_id_a, first_id_b) AS id_b",
        "IF(first_id_a < first_id_b, copies_a, copies_b) AS copies_a",
        "IF(first_id_a < first_id_b, copies_b, copies_a) AS copies_b",
        f"{RECORD_PAIR_COUNT_SQL} AS n_pairs",
        *METHODS,
    )


def multi_method_search(
    shingled: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> Search:
    """Build a search across all methods, with unmasked ``estimate``, ``n_bands`` and (if enabled) ``jaccard``.

    Candidates from all methods are scored together, so each shingle set and signature is fetched once per pair.
    Disabled methods add no cost: without exact Jaccard, shingle sets are never stored or shuffled.
    With it, signatures of short texts are recomputed from the sets during scoring instead of being shuffled.
    """
    threshold = settings.threshold
    if settings.do_jaccard:
        sides = SearchSides(group_and_band_sets(shingled, settings, scope))
        single_words = "TRUE" if settings.shingle_size == 1 else None
        blockings = [
            blocking.block_by_jaccard(sides, threshold, single_words=single_words)
        ]
        columns = ["shingles"]
    else:
        sides = SearchSides(
            group_and_band_signatures(
                signatures(shingled, settings.family), settings, scope
            )
        )
        blockings, columns = [], []
    if settings.do_all_minhash and not settings.banding_is_lossless:
        blockings.append(blocking.by_estimate(sides, settings.hash_count, threshold))
    else:
        blockings += blocking.block_by_bucket_and_estimate(
            sides, settings.hash_count, threshold
        )
    recompute_signatures = settings.do_jaccard and _should_recompute_signatures(sides)
    columns += ["bands"] if recompute_signatures else ["signature", "bands"]

    def verify(pairs: DataFrame) -> DataFrame:
        estimated = (
            with_estimate_from_sets(pairs, settings.family)
            if recompute_signatures
            else with_estimate(pairs)
        )
        scored = with_shared_bands(estimated)
        is_match = F.col("estimate") >= threshold
        if not settings.do_all_minhash:
            is_match &= F.col("n_bands") > 0
        if settings.do_jaccard:
            scored = with_jaccard(scored)
            is_match = is_match | (F.col("jaccard") >= threshold)
        return scored.where(is_match)

    return Search(sides, blockings, columns, verify)


def compare_methods(
    jaccard: DataFrame | None = None,
    minhash: DataFrame | None = None,
    lsh: DataFrame | None = None,
) -> DataFrame:
    """Merge results of ``jaccard_join``, ``minhash_join`` and ``lsh_matches`` into the ``find_similar`` schema.

    Use this for results computed separately. It needs one shuffle, whereas two outer joins would need two.
    """
    null_score = F.lit(None).cast("double")
    aligned_dfs = [
        df.select(
            "id_a",
            "id_b",
            *(
                (F.col(score_col) if name == method else null_score).alias(name)
                for name in METHODS
            ),
        )
        for method, score_col, df in zip(
            METHODS, ("jaccard", "estimate", "estimate"), (jaccard, minhash, lsh)
        )
        if df is not None
    ]
    if not aligned_dfs:
        raise ValueError("at least one method's result is needed")
    return (
        union_all(aligned_dfs)
        .groupBy("id_a", "id_b")
        .agg(*(F.max(method).alias(method) for method in METHODS))
    )


def _should_recompute_signatures(sides: SearchSides) -> bool:
    has_short_sets = sides.column_bytes(
        "shingles"
    ) <= _SHORT_SET_FACTOR * sides.column_bytes("signature")
    return has_short_sets and not sides.left.variants.fits_broadcast


def _with_method_scores(pairs: DataFrame, settings: Settings) -> DataFrame:
    def mask_below_threshold(score_sql: str, enabled: bool = True) -> Column:
        score = F.expr(score_sql if enabled else "DOUBLE(NULL)")
        return F.when(score >= settings.threshold, score)

    return pairs.withColumns(
        {
            "jaccard": mask_below_threshold("jaccard", settings.do_jaccard),
            "minhash": mask_below_threshold("estimate", settings.do_all_minhash),
            "lsh": mask_below_threshold("IF(n_bands > 0, estimate, NULL)"),
        }
    )
