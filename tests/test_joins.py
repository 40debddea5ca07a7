"""Tests that compare similarity joins with brute-force results at thresholds the queries do not use."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from tests import brute_force
from tests.support import assert_same_rows, frame, new_session, collect_sorted_rows
from twinsift import (
    Settings,
    compare_methods,
    find_similar,
    jaccard_join,
    lsh_matches,
    minhash_join,
    tokenize,
)
from twinsift.operators import blocking
from twinsift.operators.copies import SearchSides, collapse
from twinsift.operators.search import jaccard_search

SHINGLES_SCHEMA = "id string, shingles array<int>"
SIGNATURES_SCHEMA = "id string, signature array<int>"


def random_sets(seed):
    """Generate sets from a small vocabulary so similarities span the full range and often equal a threshold."""
    rng = random.Random(seed)
    return {
        str(i): frozenset(rng.sample(range(-10, 12), rng.randint(1, 20)))
        for i in range(70)
    }


def create_shingles_df(spark, shingle_sets):
    return frame(
        spark,
        SHINGLES_SCHEMA,
        [(key, sorted(shingles)) for key, shingles in shingle_sets.items()],
    )


@pytest.mark.parametrize("threshold", [0, 0.15, 1 / 3, 0.55, 1, 1.5])
def test_jaccard_join_matches_brute_force(spark, threshold):
    shingle_sets = random_sets(1) | {"twin": random_sets(1)["7"]}
    expected = [
        (p.a, p.b, p.shared, p.union, p.jaccard)
        for p in brute_force.all_pairs(shingle_sets)
        if p.jaccard >= threshold
    ]
    assert_same_rows(
        collect_sorted_rows(
            jaccard_join(create_shingles_df(spark, shingle_sets), threshold)
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.15, 0.55, 1])
def test_blocking_on_frequent_word_pairs_matches_brute_force(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(blocking, "_COMMON_WORD", 34)
    monkeypatch.setattr(blocking, "_LONGEST_COUPLED_PREFIX", 6)
    shingle_sets = random_sets(1) | {
        "twin": random_sets(1)["7"],
        "one": frozenset([3]),
        "two": frozenset([3, 4]),
    }
    search = jaccard_search(
        SearchSides(collapse(create_shingles_df(spark, shingle_sets), "shingles")),
        threshold,
        single_words="TRUE",
    )
    expected = [
        (p.a, p.b, p.jaccard)
        for p in brute_force.all_pairs(shingle_sets)
        if p.jaccard >= threshold
    ]
    assert_same_rows(collect_sorted_rows(search.record_pairs("jaccard")), expected)


def test_lsh_matches_with_custom_band_hashes(spark):
    signatures_df = frame(
        spark,
        SIGNATURES_SCHEMA,
        [
            ("a", [1, 2, 3, 4]),
            ("b", [1, 0, 3, 0]),
            ("c", [0, 2, 0, 4]),
            ("d", [1, 7, 7, 7]),
        ],
    )
    settings = Settings(threshold=0.5, hash_count=4, band_size=2)
    first_value_hashes = [lambda band: band[0]] * 2
    assert collect_sorted_rows(lsh_matches(signatures_df, settings)) == []
    assert collect_sorted_rows(
        lsh_matches(signatures_df, settings, band_hash=first_value_hashes)
    ) == [("a", "b", 0.5)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "2k", "1m"])
def test_jaccard_join_between_small_and_large_tables(spark, broadcast_limit):
    session = new_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    batch = {"1": frozenset(range(6)), "new": frozenset([3, 4, 5, 99])}
    archive = random_sets(2)
    result_df = jaccard_join(
        create_shingles_df(session, batch), 0.3, create_shingles_df(session, archive)
    ).select("id_a", "id_b", "jaccard")
    expected = [
        (p.a, p.b, p.jaccard)
        for p in brute_force.all_pairs(batch, archive)
        if p.jaccard >= 0.3
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("threshold", [0, 0.05, 0.55, 0.85, 0.95, 1])
def test_minhash_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    signatures = {
        str(i): [int(rng.random() < i / 70) for _ in range(20)] for i in range(-3, 75)
    }
    scored_pairs = [
        (a, b, brute_force.equal_positions(signatures[a], signatures[b]) / 20)
        for a in signatures
        for b in signatures
        if a < b
    ]
    result_df = minhash_join(
        frame(spark, SIGNATURES_SCHEMA, signatures.items()), 20, threshold
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [row for row in scored_pairs if row[2] >= threshold],
    )


def test_signature_length_mismatch_raises(spark):
    signatures_df = frame(spark, SIGNATURES_SCHEMA, [("a", [1, 2, 3]), ("cut", [1, 2])])
    with pytest.raises(
        SparkRuntimeException, match="signature of cut does not have 3 values"
    ):
        minhash_join(signatures_df, 3, 0.5)
    with pytest.raises(
        SparkRuntimeException, match="signature of cut does not have 3 values"
    ):
        lsh_matches(signatures_df, Settings(hash_count=3))


def test_banding_includes_partial_last_band_and_misses_pairs_without_shared_band(spark):
    def build_signature(offset, *matching_positions):
        return [
            position if position in matching_positions else offset + position
            for position in range(20)
        ]

    rows = [
        ("base", build_signature(0)),
        ("tail", build_signature(100, 18, 19)),
        ("scattered", build_signature(200, 0, 3, 6)),
    ]
    signatures_df = frame(spark, SIGNATURES_SCHEMA, rows)
    settings = Settings(threshold=0.1, hash_count=20, band_size=3)
    comparison_df = compare_methods(
        minhash=minhash_join(signatures_df, 20, 0.1),
        lsh=lsh_matches(signatures_df, settings),
    )
    assert collect_sorted_rows(comparison_df) == [
        ("base", "scattered", None, 0.15, None),
        ("base", "tail", None, 0.1, 0.1),
    ]


@pytest.mark.parametrize(
    "switched_off", ["spark.sql.ansi.enabled", "spark.sql.adaptive.enabled"]
)
def test_pair_ids_are_ordered_as_strings_and_short_duplicates_do_not_match(
    spark, switched_off
):
    rows = [(9, "a b c"), (10, "a b c"), (1, "a b"), (2, "a b")]
    texts_df = frame(
        new_session(spark, {switched_off: "false"}), "id bigint, body string", rows
    )
    assert collect_sorted_rows(
        find_similar(tokenize(texts_df), Settings(do_jaccard=True))
    ) == [("10", "9", 1.0, None, 1.0)]


def test_wide_hashes_avoid_32_bit_hash_collisions(either_spark):
    bodies = {"a": "x y plumless", "b": "x y buckeroo", "c": "x y plumless"}
    records_df = tokenize(frame(either_spark, "id string, body string", bodies.items()))
    assert find_similar(records_df, Settings(do_jaccard=True)).count() == 3
    wide_hash_settings = Settings(
        do_jaccard=True, do_all_minhash=True, band_size=10, wide_hashes=True
    )
    assert collect_sorted_rows(find_similar(records_df, wide_hash_settings)) == [
        ("a", "c", 1.0, 1.0, 1.0)
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"shingle_size": 0},
        {"hash_count": -1},
        {"band_size": 0},
        {"separator": ""},
        {"threshold": float("nan")},
    ],
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        Settings(**fault)
