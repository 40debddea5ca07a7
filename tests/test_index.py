"""Tests for incremental updates to persisted indexes, pairs and groups."""

from datetime import datetime

import pytest

from tests import brute_force
from tests.support import frame, collect_sorted_rows
from twinsift import Settings, Store
from twinsift.cli import main
from twinsift.plans.group_store import GroupStore
from twinsift.plans.index import SignatureIndex
from twinsift.plans.pair_index import PairIndex

ONE, OTHER = "a b c d", "w x y z"


def create_texts_df(spark, **bodies):
    return frame(spark, "id string, body string", bodies.items())


def create_changes_df(spark, *changes):
    """Create a change DataFrame from (day, id, body) tuples. A null or empty body marks a delete."""
    rows = [
        (key, "put" if body else "delete", datetime(2024, 1, day), day, body)
        for day, key, body in changes
    ]
    return frame(
        spark,
        "id string, op string, changed_at timestamp_ntz, change_id bigint, body string",
        rows,
    )


def expected_band_entries(**bodies):
    signatures = {
        key: brute_force.signature(shingles)
        for key, shingles in brute_force.shingle_texts(bodies).items()
    }
    return sorted(
        (key, *band)
        for key, signature in signatures.items()
        for band in enumerate(brute_force.bands(signature))
    )


def test_rebuild_replaces_index_and_lists_excluded_records(spark, tmp_path):
    index = SignatureIndex(spark, tmp_path)
    index.build(create_texts_df(spark, old=ONE, stub="a"))
    index.build(create_texts_df(spark, new=OTHER, short="a b", void=None))
    assert collect_sorted_rows(index.bands()) == expected_band_entries(new=OTHER)
    assert collect_sorted_rows(index.left_out()) == [("short", 2), ("void", 0)]
    assert index.store.properties["index"]["coefficients"]["a"] == [
        a for a, _ in brute_force.coefficients(100)
    ]


def test_missing_index_or_mismatched_parameters_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SignatureIndex(spark, tmp_path).probe(create_texts_df(spark, s=ONE))
    SignatureIndex(spark, tmp_path).build(create_texts_df(spark, a=ONE))
    with pytest.raises(ValueError, match="band_size"):
        SignatureIndex(spark, tmp_path, Settings(band_size=5)).probe(
            create_texts_df(spark, s=ONE)
        )
    with pytest.raises(ValueError, match="shingle_size"):
        SignatureIndex(spark, tmp_path, Settings(shingle_size=2)).merge(
            create_changes_df(spark, (1, "a", OTHER))
        )


def test_merge_rehashes_only_changed_texts_and_ignores_stale_and_duplicate_changes(
    spark, tmp_path
):
    index = SignatureIndex(spark, tmp_path)
    index.build(create_texts_df(spark, kept=ONE, edited=ONE, gone=ONE))
    changes_df = create_changes_df(spark, (5, "edited", OTHER), (6, "gone", None))
    stale_changes_df = create_changes_df(spark, (1, "edited", ONE), (2, "gone", ONE))

    assert index.merge(changes_df)
    assert collect_sorted_rows(
        spark.read.parquet(index.store.path("signatures")).select("id")
    ) == [("edited",), ("gone",)]
    assert not index.merge(changes_df) and not index.merge(stale_changes_df)
    assert collect_sorted_rows(index.bands()) == expected_band_entries(
        kept=ONE, edited=OTHER
    )
    assert collect_sorted_rows(index.probe(create_texts_df(spark, s=ONE))) == [
        ("s", 1, 1, "kept", 1.0)
    ]

    index.compact()
    assert collect_sorted_rows(
        index.store.read("bands").drop("weight")
    ) == expected_band_entries(kept=ONE, edited=OTHER)
    assert not index.merge(stale_changes_df)


def test_index_merge_and_probe_commands(spark, tmp_path):
    create_texts_df(spark, a=ONE).write.parquet(f"{tmp_path}/texts")
    create_changes_df(spark, (1, "b", ONE)).write.parquet(f"{tmp_path}/changes")
    index_dir = f"{tmp_path}/index"
    output_dir = f"{tmp_path}/out"
    main(["index", f"{tmp_path}/texts", "id", "body", "--output", index_dir], spark)
    main(["merge", f"{tmp_path}/changes", "id", "body", "--output", index_dir], spark)
    main(
        [
            "probe",
            f"{tmp_path}/texts",
            "id",
            "body",
            "--index",
            index_dir,
            "--output",
            output_dir,
        ],
        spark,
    )
    assert collect_sorted_rows(Store(spark, output_dir).read("result")) == [
        ("a", 2, 2, "a", 1.0)
    ]


@pytest.mark.parametrize("wide_hashes", [False, True])
def test_pair_index_applies_changes_idempotently(spark, tmp_path, wide_hashes):
    index = PairIndex(spark, tmp_path, Settings(wide_hashes=wide_hashes))
    index.build(create_texts_df(spark, a=ONE, b=ONE, c=OTHER))
    changes_df = create_changes_df(spark, (1, "b", OTHER))
    assert collect_sorted_rows(index.apply(changes_df)) == [
        ("a", "b", "removed", 1.0, None),
        ("b", "c", "added", None, 1.0),
    ]
    assert collect_sorted_rows(index.apply(changes_df)) == []
    assert collect_sorted_rows(index.pairs()) == [("b", "c", 1.0)]


def test_group_store_splits_and_merges_groups(spark, tmp_path):
    first, middle, last = (
        " ".join(f"w{i}" for i in range(start, start + 22)) for start in (0, 2, 4)
    )
    group_store = GroupStore(spark, tmp_path)
    group_store.build(create_texts_df(spark, b=first, bridge=middle, c=last))

    assert collect_sorted_rows(
        group_store.apply(create_changes_df(spark, (5, "bridge", None)))
    ) == [("bridge", "b", None), ("c", "b", "c")]
    group_store.compact()
    group_store.apply(
        create_changes_df(
            spark, (1, "bridge", middle), (5, "bridge", None), (6, "a", middle)
        )
    )
    assert collect_sorted_rows(group_store.groups()) == [
        ("a", "a"),
        ("b", "a"),
        ("c", "a"),
    ]
