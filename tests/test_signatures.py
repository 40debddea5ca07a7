"""Tests for hash families, MinHash signatures and LSH bands."""

import hashlib

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import frame, new_session, collect_sorted_rows
from twinsift import (
    HashFamily,
    custom_signatures,
    lsh_bands,
    signatures,
    usable_sets,
    usable_signatures,
)

SHINGLES_SCHEMA = "id string, shingles array<int>"
SIGNATURES_SCHEMA = "id string, signature array<int>"
THE_CAT_SAT_ON_MAT = [1980480342, -1294248548, 472549052, 583605520]


def test_default_coefficients_are_stable():
    family = HashFamily.seeded(100)
    assert (family.a[0], family.b[0]) == (-3138129117299830504, 7693145936635194795)
    digest = hashlib.sha256(
        brute_force.join_with_commas(family.a + family.b).encode()
    ).hexdigest()
    assert digest == "0d7439d88a1d972a0dd586516a97e72c35bb4a20c60b6c4e1e148b47665444ae"


@pytest.mark.parametrize(
    ("hash_count", "first_four"),
    [
        (100, [-2056155202, -603267254, -1318352871, 263819751]),
        (4, [-891061892, -1617640188, -2030934840, 200555736]),
    ],
)
def test_signatures_match_known_values(spark, hash_count, first_four):
    record = signatures(
        frame(spark, SHINGLES_SCHEMA, [("d", THE_CAT_SAT_ON_MAT)]),
        HashFamily.seeded(hash_count),
    ).first()
    assert (len(record.signature), record.signature[:4]) == (hash_count, first_four)


def test_record_without_shingles_has_null_signature_or_raises_if_strict(spark):
    shingles_df = frame(spark, SHINGLES_SCHEMA, [("none", None), ("empty", [])])
    assert collect_sorted_rows(signatures(shingles_df, HashFamily.seeded(2))) == [
        ("empty", None),
        ("none", None),
    ]
    with pytest.raises(SparkRuntimeException, match="has no shingles"):
        signatures(shingles_df, HashFamily.seeded(2), strict=True).collect()


def test_invalid_sets_are_quarantined_or_raise_if_strict(spark):
    shingles_df = frame(
        spark,
        SHINGLES_SCHEMA,
        [("ok", [3, None, 1, 3]), ("none", None), ("empty", []), ("nulls", [None])],
    )
    valid_df, quarantined_df = usable_sets(shingles_df)
    assert (collect_sorted_rows(valid_df), collect_sorted_rows(quarantined_df)) == (
        [("ok", [1, 3])],
        [("empty",), ("none",), ("nulls",)],
    )
    with pytest.raises(SparkRuntimeException, match="has no shingles"):
        usable_sets(shingles_df, strict=True)[0].count()


def test_invalid_signatures_are_quarantined_with_reason(spark):
    invalid_signatures = {
        "missing": None,
        "empty": [],
        "null_value": [1, None],
        "wrong_length": [1],
    }
    valid_df, quarantined_df = usable_signatures(
        frame(spark, SIGNATURES_SCHEMA, [("ok", [1, 2]), *invalid_signatures.items()]),
        length=2,
    )
    assert collect_sorted_rows(valid_df) == [("ok", [1, 2])]
    assert collect_sorted_rows(quarantined_df.select("id", "reason")) == [
        (reason, reason) for reason in sorted(invalid_signatures)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_custom_hashes_wrap_around_on_overflow(spark, ansi):
    shingles_df = frame(
        new_session(spark, {"spark.sql.ansi.enabled": ansi}),
        SHINGLES_SCHEMA,
        [("a", [10, 20, 30]), ("b", [-(2**31)])],
    )
    signatures_df = custom_signatures(
        shingles_df, [lambda x: x, lambda x: -x, lambda x: 2 * x]
    )
    assert collect_sorted_rows(signatures_df) == [
        ("a", [10, -30, 20]),
        ("b", [-(2**31), -(2**31), 0]),
    ]


def test_custom_hash_can_be_a_pandas_udf(spark):
    @F.pandas_udf("bigint")
    def remainder(values: pd.Series) -> pd.Series:
        return values % 7

    assert collect_sorted_rows(
        custom_signatures(
            frame(spark, SHINGLES_SCHEMA, [("a", [10, 20, 30])]), [remainder]
        )
    ) == [("a", [2])]


def test_band_hashes_match_known_values_including_partial_last_band(spark):
    signature = [-2056155202, -603267254, -1318352871, 263819751, 5]
    bands = collect_sorted_rows(
        lsh_bands(frame(spark, SIGNATURES_SCHEMA, [("d", signature)]), 4)
    )
    assert bands == [("d", 0, -256457183), ("d", 1, brute_force.crc("List(1, 5)"))]


def test_band_size_exceeding_signature_length_produces_single_band(spark):
    bands_df = lsh_bands(frame(spark, SIGNATURES_SCHEMA, [("d", [1, 2])]), 2**31 - 1)
    assert collect_sorted_rows(bands_df) == [("d", 0, brute_force.crc("List(0, 1, 2)"))]


def test_each_band_can_have_its_own_hash_function(spark):
    signatures_df = frame(spark, SIGNATURES_SCHEMA, [("d", [1, 2, 3, 4])])
    hash_functions = [F.array_min, F.array_max]
    assert collect_sorted_rows(lsh_bands(signatures_df, 2, hash_functions)) == [
        ("d", 0, 1),
        ("d", 1, 4),
    ]
    with pytest.raises(SparkRuntimeException, match="no hash function for band 2"):
        lsh_bands(signatures_df, 1, hash_functions).collect()
