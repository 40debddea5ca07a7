"""Compute similarity scores for given pairs. Only ``verify_candidates`` applies a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.minhash import HashFamily, signature_invalid_reason
from twinsift.functions.scores import equal_positions, intersection_size
from twinsift.functions.text import as_shingle_set
from twinsift.scaling.joins import lookup_join, lookup_join_pairs
from twinsift.scaling.staging import stage


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add ``n_shared``, ``n_union`` and ``jaccard`` from ``shingles_a`` and ``shingles_b``."""
    union_size_sql = "size(shingles_a) + size(shingles_b) - n_shared"
    with_counts = with_materialized_column(
        pairs, "n_shared", intersection_size("shingles_a", "shingles_b")
    )
    return with_counts.selectExpr(
        "*", f"{union_size_sql} AS n_union", f"n_shared / ({union_size_sql}) AS jaccard"
    )


def with_estimate(pairs: DataFrame) -> DataFrame:
    """Compare ``signature_a`` with ``signature_b``, adding ``n_equal`` and the MinHash ``estimate``.

    The estimate is the number of equal positions divided by the length of ``signature_a``.
    """
    with_counts = with_materialized_column(
        pairs, "n_equal", equal_positions("signature_a", "signature_b")
    )
    return with_counts.selectExpr("*", "n_equal / size(signature_a) AS estimate")


def with_estimate_from_sets(pairs: DataFrame, family: HashFamily) -> DataFrame:
    """Add the ``with_estimate`` columns to variant pairs with ``shingles_a`` and ``shingles_b`` but no signatures."""
    n_equal = family.equal_positions("node_a", "shingles_a", "node_b", "shingles_b")
    return with_materialized_column(pairs, "n_equal", n_equal).selectExpr(
        "*", f"n_equal / {len(family.a)} AS estimate"
    )


def with_shared_bands(pairs: DataFrame) -> DataFrame:
    """Add ``n_bands``, the number of buckets that a pair shares, from ``bands_a`` and ``bands_b``."""
    return with_materialized_column(
        pairs, "n_bands", equal_positions("bands_a", "bands_b")
    )


def filter_referenced_records(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep only records referenced by a pair, to avoid processing the rest."""
    referenced_ids = stage(
        pairs.selectExpr("explode(array(id_a, id_b)) AS id").distinct()
    )
    return lookup_join(records, referenced_ids, ["id"], "left_semi", skewed=False)


def join_pair_records(
    pairs: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Join both records' columns onto each pair (``id_a``, ``id_b``). The ids may be arbitrarily skewed."""
    staged = stage(records)
    return lookup_join_pairs(pairs, staged, staged, "id", how)


def score_jaccard(
    pairs: DataFrame, shingled: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add ``status``, ``n_shared``, ``n_union`` and ``jaccard`` to each pair, preserving the order of its ids.

    The status is ``ok``, ``unknown_id`` or ``no_shingles``. The last two give null scores, or an error if ``strict``.
    """
    shingle_sets = filter_referenced_records(shingled, pairs).select(
        "id", as_shingle_set("shingles").alias("shingles")
    )
    scored = with_jaccard(
        _with_status(pairs, shingle_sets, "shingles", "no_shingles", strict)
    )
    return scored.select(*pairs.columns, "status", "n_shared", "n_union", "jaccard")


def score_minhash(
    pairs: DataFrame, signed: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add ``status``, ``n_equal`` and ``estimate`` to each pair, preserving the order of its ids.

    The status is ``ok``, ``unknown_id`` or ``bad_signature``. The last two give null scores, or an error if ``strict``.
    """
    valid_signature = F.when(
        signature_invalid_reason("signature").isNull(), F.col("signature")
    )
    signatures = filter_referenced_records(signed, pairs).select(
        "id", valid_signature.alias("signature")
    )
    scored = with_estimate(
        _with_status(pairs, signatures, "signature", "bad_signature", strict)
    )
    return scored.select(*pairs.columns, "status", "n_equal", "estimate")


def verify_candidates(
    pairs: DataFrame, signed: DataFrame, threshold: float
) -> DataFrame:
    """Add ``estimate`` to the given pairs (``id_a``, ``id_b``) and keep those that meet the threshold.

    Rows are evaluated independently and keep their other columns. Rows that ``score_minhash`` cannot score are dropped.
    """
    return (
        score_minhash(pairs, signed)
        .where(F.col("estimate") >= threshold)
        .select(*pairs.columns, "estimate")
    )


def _with_status(
    pairs: DataFrame, records: DataFrame, column: str, null_status: str, strict: bool
) -> DataFrame:
    status_sql = f"""
        CASE WHEN known_a IS NULL OR known_b IS NULL THEN 'unknown_id'
             WHEN {column}_a IS NULL OR {column}_b IS NULL THEN '{null_status}'
             ELSE 'ok' END AS status"""
    joined = join_pair_records(
        pairs, records.withColumn("known", F.lit(True))
    ).selectExpr("*", status_sql)
    error_sql = (
        "raise_error(format_string('cannot score %s and %s: %s', id_a, id_b, status))"
    )
    return joined.where(f"IF(status = 'ok', TRUE, {error_sql})") if strict else joined
