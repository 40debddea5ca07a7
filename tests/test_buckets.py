"""Tests that LSH banding of a large table avoids emitting a row for every band, without losing matches."""

import random
from itertools import combinations

import pytest

from tests.support import LOW_LIMITS_CONF, frame, new_session, collect_sorted_rows
from twinsift import Settings
from twinsift.operators.copies import SearchSides
from twinsift.operators.search import (
    banded_search,
    group_and_band_sets,
    group_and_band_signatures,
    bucket_jaccard_search,
)

SMALL_SLAB_CONF = {"spark.twinsift.slabBytes": "2000"}


def test_singleton_and_boilerplate_buckets_are_pruned(spark):
    session = new_session(spark, SMALL_SLAB_CONF)
    signature_expr = "transform(sequence(1, 100), i -> CASE WHEN i <= 16 THEN 0 WHEN id < 2 AND i < 99 THEN 1 ELSE id + 2 END)"
    signatures_df = session.range(100).selectExpr(
        "id", f"{signature_expr} AS signature"
    )
    search = banded_search(
        SearchSides(group_and_band_signatures(signatures_df, Settings())), Settings()
    )
    assert collect_sorted_rows(search.record_pairs("estimate", "n_bands")) == [
        (0, 1, 0.98, 24)
    ]
    assert [blocks.left.count() for blocks in search.blockings] == [2 * 20]


@pytest.mark.parametrize("two_tables", [False, True])
def test_finds_all_matches_with_hot_buckets_or_minimum_shared_buckets(
    spark, two_tables
):
    rng, rows = random.Random(3), []
    for cluster_id, (size, num_changes) in enumerate(
        [(2, 20), (2, 20), (2, 21), (4, 20), (12, 20), (12, 11), (8, 2)]
    ):
        for member in range(size):
            changed_positions = {
                4 * band for band in rng.sample(range(25), num_changes if member else 0)
            }
            rows.append(
                (
                    len(rows),
                    [
                        -len(rows) if i in changed_positions else cluster_id
                        for i in range(100)
                    ],
                )
            )
    scores = [
        (a, b, sum(x == y for x, y in zip(sig_a, sig_b)) / 100)
        for (a, sig_a), (b, sig_b) in combinations(rows, 2)
    ]
    expected = [
        (a, b, score)
        for a, b, score in scores
        if score >= 0.8 and (not two_tables or (a + b) % 2)
    ]

    signatures_df = frame(
        new_session(spark, LOW_LIMITS_CONF | SMALL_SLAB_CONF),
        "id bigint, signature array<int>",
        rows,
    )
    input_dfs = (
        [signatures_df.where("id % 2 = 0"), signatures_df.where("id % 2 = 1")]
        if two_tables
        else [signatures_df]
    )
    search = banded_search(
        SearchSides(*(group_and_band_signatures(df, Settings()) for df in input_dfs)),
        Settings(),
    )
    result_df = search.record_pairs("estimate").selectExpr(
        "least(id_a, id_b)", "greatest(id_a, id_b)", "estimate"
    )
    assert len(search.blockings) == 2 and (0, 1, 0.8) in expected
    assert collect_sorted_rows(result_df) == expected


def test_single_shared_bucket_triggers_exact_jaccard_check(spark):
    settings = Settings(hash_count=12, band_size=4)

    def collect_matches(session):
        shingles_expr = "transform(sequence(1, 20), i -> hash(i, IF(i > 3, id DIV 3, -1 - id))) AS shingles"
        sides = SearchSides(
            group_and_band_sets(
                session.range(90).selectExpr("id", shingles_expr), settings
            )
        )
        return collect_sorted_rows(
            bucket_jaccard_search(sides, 0.7).record_pairs("n_bands")
        )

    expected = collect_matches(spark)
    assert any(n_bands == 1 for *_, n_bands in expected)
    assert collect_matches(new_session(spark, SMALL_SLAB_CONF)) == expected
