"""Tests that token counts are exact regardless of how the sets are partitioned."""

import random
from collections import Counter

import pytest

from tests.support import frame, new_session, collect_sorted_rows
from twinsift.operators.copies import SearchSides, collapse
from twinsift.operators.search import jaccard_search
from twinsift.scaling.frequencies import rarest_tokens


@pytest.mark.parametrize(
    ("bits", "least", "across", "keep_rare"),
    [(32, 2, False, False), (64, 2, True, False), (32, 5, False, True)],
)
def test_rarest_tokens_across_many_slabs_match_brute_force_counts(
    spark, bits, least, across, keep_rare
):
    rng, int_bound = random.Random(1), 2 ** (bits - 1)
    vocabulary = [
        -int_bound,
        int_bound - 1,
        *range(-50, 50),
        *(rng.randrange(-int_bound, int_bound) for _ in range(200)),
    ]
    rows = [
        (node, rng.randrange(6), rng.sample(vocabulary, rng.randrange(25)))
        for node in range(-30, 60)
    ]
    counts = Counter(token for *_, tokens in rows for token in tokens)
    right_counts = Counter(
        token for node, _, tokens in rows if node < 0 for token in tokens
    )
    eligible_counts = Counter(
        {
            t: n
            for t, n in counts.items()
            if n >= least and (not across or 0 < right_counts[t] < n)
        }
    )
    expected = []
    for node, num_skipped, tokens in rows:
        if selected_tokens := sorted(
            (t for t in tokens if eligible_counts[t] or keep_rare),
            key=lambda t: (-eligible_counts[t], t),
        )[num_skipped:]:
            expected.append(
                (
                    node,
                    num_skipped,
                    selected_tokens,
                    [eligible_counts[t] for t in selected_tokens],
                )
            )

    session = new_session(spark, {"spark.twinsift.slabBytes": "1000"})
    schema = (
        f"node bigint, skipped int, tokens array<{'int' if bits == 32 else 'bigint'}>"
    )
    sets_df = frame(session, schema, [*rows, (60, 0, None)])
    assert (
        collect_sorted_rows(
            rarest_tokens(
                sets_df, 5000, least=least, across=across, keep_rare=keep_rare
            )
        )
        == expected
    )


def test_small_batch_matches_large_archive_of_unhashed_sets(spark):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"})
    sets_df = session.range(300).selectExpr(
        "id", "transform(sequence(1, 20), i -> STRING(id * 10 + i)) AS shingles"
    )
    sides = SearchSides(
        collapse(sets_df.where("id = 7"), "shingles"), collapse(sets_df, "shingles")
    )
    assert collect_sorted_rows(jaccard_search(sides, 0.3).record_pairs("n_shared")) == [
        (7, 6, 10),
        (7, 7, 20),
        (7, 8, 10),
    ]
