"""Tests for Jaccard and MinHash scoring of given record pairs."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import frame
from twinsift import score_jaccard, score_minhash

PAIRS_SCHEMA = "id_a string, id_b string"


def scores(scored_df, column):
    return {
        (row.id_a, row.id_b): row[column] if row.status == "ok" else row.status
        for row in scored_df.collect()
    }


def create_digit_records(spark, column, *ids):
    """Create records whose array holds the digits of their id, plus a "none" record with a null array."""
    return frame(
        spark,
        f"id string, {column} array<int>",
        [("none", None), *((record_id, [*map(int, record_id)]) for record_id in ids)],
    )


def test_score_jaccard_returns_similarity_or_error_status(either_spark):
    expected = {
        ("123", "123"): 1.0,
        ("123", "456"): 0.0,
        ("123", "234"): 0.5,
        ("234", "123"): 0.5,
        ("1234", "345"): 0.4,
        ("1", "12345"): 0.2,
        ("12345", "333"): 0.2,
        ("none", "123"): "no_shingles",
        ("none", "9"): "unknown_id",
        (None, "123"): "unknown_id",
    }
    shingles_df = create_digit_records(
        either_spark,
        "shingles",
        "123",
        "456",
        "234",
        "1234",
        "345",
        "1",
        "12345",
        "333",
    )
    assert (
        scores(
            score_jaccard(frame(either_spark, PAIRS_SCHEMA, expected), shingles_df),
            "jaccard",
        )
        == expected
    )


def test_score_minhash_returns_estimate_or_error_status(either_spark):
    expected = {
        ("12345", "12345"): 1.0,
        ("12345", "51234"): 0.0,
        ("12345", "12890"): 0.4,
        ("12345", "12"): 0.4,
        ("12", "12345"): 1.0,
        ("12345", "none"): "bad_signature",
        ("", "12"): "bad_signature",
    }
    signatures_df = create_digit_records(
        either_spark, "signature", "12345", "51234", "12890", "12", ""
    )
    assert (
        scores(
            score_minhash(frame(either_spark, PAIRS_SCHEMA, expected), signatures_df),
            "estimate",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("score", "column"), [(score_jaccard, "shingles"), (score_minhash, "signature")]
)
def test_strict_scoring_raises_on_unscorable_pair(spark, score, column):
    with pytest.raises(SparkRuntimeException, match="cannot score none and 123"):
        score(
            frame(spark, PAIRS_SCHEMA, [("none", "123")]),
            create_digit_records(spark, column, "123"),
            strict=True,
        ).collect()
