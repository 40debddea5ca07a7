"""Invariants and error bounds for queries that have no single correct result.

Each public function is named after its query, and takes the query's rows and the ``Tables`` that it ran on.
"""

import math
from statistics import fmean

from tests.brute_force import (
    all_pairs,
    group_by_key,
    word_ngrams,
    shingles,
    shingle_texts,
    words,
)


def _build_ngram_sets(bodies, size=3):
    return {
        key: ngrams
        for key, body in bodies.items()
        if (ngrams := frozenset(word_ngrams(words(body), size)))
    }


def approx_similar_pairs(rows, tables):
    expected = {
        (p.a, p.b): p.jaccard
        for p in all_pairs(_build_ngram_sets(tables.bodies))
        if p.jaccard >= 0.8
    }
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, jaccard in expected.items() if jaccard >= 0.9)


def approx_best_source(rows, tables):
    submission_sets = _build_ngram_sets(
        {key: row.body for key, row in tables.submissions.items()}
    )
    expected = {
        (p.a, p.b): p.jaccard
        for p in all_pairs(submission_sets, _build_ngram_sets(tables.bodies))
        if p.jaccard >= 0.3
    }
    assert all(
        expected[submission, article] == jaccard
        for submission, article, jaccard in rows
    )
    actual = {submission: jaccard for submission, _, jaccard in rows}
    assert len(actual) == len(rows)
    best = {
        key: max(scores)
        for key, scores in group_by_key(
            (a, j) for (a, _), j in expected.items() if j >= 0.5
        ).items()
    }
    assert sum(
        actual.get(key) != jaccard for key, jaccard in best.items()
    ) <= math.ceil(0.01 * len(best))


def approx_distinct_shingles(rows, tables):
    expected = group_by_key(
        ((row.corpus, size), ngram)
        for row in tables.rows("corpus_lines")
        for size in (1, 2, 3)
        for ngram in word_ngrams(words(row.line)[1:], size)
    )
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(
        math.isclose(count, len(set(expected[corpus, size])), rel_tol=0.04)
        for corpus, size, count in rows
    )


def approx_mirror_feeds(rows, tables):
    by_feed = group_by_key(
        (tables.articles[key].feed, ngrams)
        for key, ngrams in _build_ngram_sets(tables.bodies).items()
    )
    feed_sets = {
        feed: frozenset().union(*sets)
        for feed, sets in by_feed.items()
        if feed is not None
    }
    expected = {(p.a, p.b): p.jaccard for p in all_pairs(feed_sets)}
    assert all(
        0.3 <= similarity <= 1 and abs(similarity - expected[a, b]) <= 0.07
        for a, b, similarity in rows
    )
    assert {pair for pair, jaccard in expected.items() if jaccard >= 0.37} <= {
        row[:2] for row in rows
    }


def approx_background_similarity(rows, tables):
    assert sorted(row[:2] for row in rows) == [
        (size, pct) for size in (1, 2, 3) for pct in (1, 2, 5, 10, 15)
    ]
    scores = {
        size: [p.jaccard for p in all_pairs(_build_ngram_sets(tables.bodies, size))]
        for size in (1, 2, 3)
    }
    for size, pct, fraction in rows:
        if scores[size]:
            assert (
                abs(fraction - fmean(score >= pct / 100 for score in scores[size]))
                <= 0.005
            )
        else:
            assert fraction is None


def centred_groups(rows, tables):
    assert sorted(row[0] for row in rows) == sorted(tables.sets)
    adjacency = tables.near(0.8)
    centres = {key for key, centre, _ in rows if key == centre}
    for key, centre, jaccard in rows:
        candidates = [
            (-score, neighbour)
            for neighbour, score in adjacency[key].items()
            if neighbour in centres
        ]
        if key in centres:
            assert (jaccard, candidates) == (1, [])
        else:
            assert (-jaccard, centre) == min(candidates)


def learn_copy_classifier(rows, tables):
    held_out = {
        row.review_id: (row.is_copy, pair)
        for row, pair in tables.reviews
        if row.review_id % 5 == 0
    }
    assert sorted(row[0] for row in rows) == sorted(held_out)
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for _, probability, predicted in rows
    )
    if len(rows) >= 50:
        baseline_error = fmean(
            (pair.jaccard >= 0.5) != label for label, pair in held_out.values()
        )
        assert (
            fmean(predicted != held_out[key][0] for key, _, predicted in rows)
            <= baseline_error
        )
        assert (
            fmean((probability - held_out[key][0]) ** 2 for key, probability, _ in rows)
            < baseline_error
        )


def choose_pairs_for_review(rows, tables):
    assert sorted(row[0] for row in rows) == list(range(1, len(rows) + 1))
    assert len(rows) <= 200 and bool(rows) == bool(tables.sets)
    reviewed_pairs = {
        frozenset((row.id_a, row.id_b)) for row in tables.rows("pair_reviews")
    }
    assert all(a < b and {a, b} not in reviewed_pairs for _, a, b, *_ in rows)
    selected_ids = [key for _, a, b, *_ in rows for key in (a, b)]
    assert len(set(selected_ids)) == len(selected_ids) and set(selected_ids) <= set(
        tables.sets
    )
    assert all(
        math.isclose(uncertainty, 1 - abs(2 * probability - 1))
        for *_, probability, uncertainty in rows
    )

    # Unless the budget is exhausted, every pair of distinct texts that shares a bucket must already be reviewed
    # or include a selected text.
    lowercase_sets = shingle_texts(
        {key: (body or "").lower() for key, body in tables.bodies.items()}
    )
    content = {
        key: (
            lowercase_sets[key],
            tables.sets[key],
            shingles(words(tables.bodies[key].lower()), 1),
        )
        for key in lowercase_sets
    }
    reviewed_content = {
        frozenset(content[key] for key in pair)
        for pair in reviewed_pairs
        if pair <= content.keys()
    }
    unselected = {
        key: hashes
        for key, hashes in lowercase_sets.items()
        if content[key] not in {content[other] for other in selected_ids}
    }
    remaining_pairs = [
        {content[p.a], content[p.b]} for p in all_pairs(unselected) if p.buckets(100, 2)
    ]
    assert len(rows) == 200 or all(
        len(pair) == 1 or pair in reviewed_content for pair in remaining_pairs
    )
