"""Tests for the estimators, using inputs large enough that results are approximate rather than exact."""

import numpy as np
import pytest

from tests.support import frame, collect_sorted_rows
from twinsift import Settings, tokenize
from twinsift.analysis.sketches import (
    estimate_background_similarity,
    estimate_distinct_shingles,
)


def test_distinct_shingle_estimate_is_within_tolerance_at_high_cardinality(spark):
    body_expr = "array_join(transform(sequence(1, 100), i -> concat(id % 2000, '_', i)), ' ') AS body"
    estimates = collect_sorted_rows(
        estimate_distinct_shingles(
            tokenize(spark.range(3000).selectExpr("id", "'all' AS corpus", body_expr)),
            [1, 3],
        )
    )
    assert [count for *_, count in estimates] == pytest.approx(
        [200_000, 196_000], rel=0.03
    )
    assert estimates[0][2] != 200_000


def test_background_similarity_from_sampled_pairs_is_within_tolerance(spark):
    rng = np.random.default_rng(0)
    doc_term_matrix = rng.random((1500, 120)) < rng.uniform(0.05, 0.3, (1500, 1))
    doc_term_matrix[:, 0] = True
    records = [
        (str(i), " ".join(map(str, np.flatnonzero(row))))
        for i, row in enumerate(doc_term_matrix)
    ]
    intersection_sizes = doc_term_matrix.astype(int) @ doc_term_matrix.T
    set_sizes = doc_term_matrix.sum(axis=1)
    pair_indices = np.triu_indices(1500, 1)
    exact_fractions = [
        np.mean(
            (
                100 * intersection_sizes
                >= percent * (set_sizes[:, None] + set_sizes - intersection_sizes)
            )[pair_indices]
        )
        for percent in (5, 10, 15)
    ]

    texts_df = frame(spark, "id string, body string", records)
    estimated_fractions = [
        fraction
        for *_, fraction in collect_sorted_rows(
            estimate_background_similarity(
                texts_df, Settings(), [1], [5, 10, 15], error=0.005
            )
        )
    ]
    assert estimated_fractions == pytest.approx(
        exact_fractions, abs=0.005
    ) and estimated_fractions != pytest.approx(exact_fractions)
