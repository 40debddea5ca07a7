import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_docs_df,
    generate_text,
    text,
    with_clashing_columns,
)
from tests.support import frame, sort_rows, new_session, collect_sorted_rows
from twinsift.llm.inverted_lists import link_dense_clusters
from twinsift.llm.kernels.shingles import sketches, whole_sets
from twinsift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from twinsift.scaling.staging import stage


def build_shingle_set(body):
    words = (body or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(docs, threshold_percent):
    shingle_sets, components = [build_shingle_set(body) for _, body in docs], list(
        range(len(docs))
    )
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and components[i] != components[j]
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        ):
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    for i, (doc_id, _) in enumerate(docs):
        member_ids = [
            member_id
            for (member_id, _), component in zip(docs, components)
            if component == components[i]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), min_id, doc_id == min_id, len(member_ids)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["an", "be", f"new{rng.random()}"])
    return words


def generate_varied_corpus():
    """Generate a corpus with several near-duplicate patterns.

    Includes unique texts, small clusters, a chain of successive edits, boilerplate-heavy texts,
    a large cluster whose source text is absent, and exact duplicates.
    """
    rng = random.Random(3)
    texts = [generate_text(seed, rng.randint(1, 300)) for seed in range(60)]
    texts += [
        apply_random_edits(words, min(len(words), rng.randint(0, 4)), rng)
        for words in texts[:25] * 3
    ]
    texts.append(generate_text(100, 200))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        generate_text(101, 80) + generate_text(seed, rng.randint(2, 25))
        for seed in range(200, 280)
    ]
    texts += [
        apply_random_edits(generate_text(102, 110), rng.randint(2, 4), rng)
        for _ in range(250)
    ] + [generate_text(103, 30)] * 100
    rng.shuffle(texts)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("percent", "limits"),
    [
        (80, {}),
        (
            85,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.twinsift.tileSide": "20",
            },
        ),
    ],
)
def test_connected_components_match_brute_force(spark, percent, limits):
    docs = generate_varied_corpus()
    session = new_session(spark, {"spark.twinsift.rowsPerKey": "50", **limits})
    groups_df = near_duplicate_groups(
        create_docs_df(session, docs), threshold=percent / 100
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        brute_force_groups(docs, percent)
    )


def test_dense_cluster_is_linked_with_one_edge_per_node(spark):
    rows = [
        (node, 100, [*range(node % 90), *range(node % 90 + 1, 100), -1 - node])
        for node in range(2000)
    ]
    shingle_sets = stage(
        frame(spark, "node bigint, size bigint, shingles array<bigint>", rows)
    )
    edges = collect_sorted_rows(
        link_dense_clusters(shingle_sets, shingle_sets.frame, Fraction(4, 5))
    )
    assert edges == [(node, 0) for node in range(2000)]


def test_edge_case_rows_and_similarity_equal_to_threshold(spark):
    numbered_words = [f"w{i}" for i in range(104)]
    long_doc_words = generate_text(1, 60_000)
    docs = [
        (1, " ".join(numbered_words)),
        (2, " ".join(numbered_words[:89])),
        (3, " ".join(numbered_words[16:])),
    ]
    docs += [
        (4, None),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Two words"),
        (9, "two\tWORDS\x0b"),
        (10, "É"),
        (11, "é"),
    ]
    docs += [
        (None, "two words"),
        (None, "alone"),
        (12, "twice"),
        (12, "twice"),
        (12, "other"),
    ]
    docs += [
        (13, " ".join(long_doc_words)),
        (14, " ".join(long_doc_words[100:])),
        (15, "x" * 100_000),
        (16, "x" * 100_001),
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(
            with_clashing_columns(create_docs_df(spark, docs)), threshold=0.85
        )
    )
    assert actual == sort_rows(brute_force_groups(docs, 85))
    assert [row[2] for row in actual if row[0] in (2, 3)] == [1, 3]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    base_text = text(1, 200)
    docs = [
        (None, base_text),
        (3, base_text + " more"),
        (2, base_text),
        (2, base_text),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(create_docs_df(spark, docs))
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (2, base_text),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    assert_clashing_columns_preserved(deduplicated_df)


def test_rejects_sketch_size_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="take more"):
        near_duplicate_groups(create_docs_df(spark, []), threshold=0.1)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb\0é \n", max_size=40) | st.text("ab", min_size=15),
        min_size=1,
        max_size=5,
    )
)
def test_hashing_preserves_shingle_set_overlap(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    hash_sets = whole_sets(batch, 5).to_pylist()
    assert [row["sketch"] for row in sketches(batch, 5, 3).to_pylist()] == [
        sorted(hashes)[:3] for hashes in hash_sets
    ]
    for left_hashes, left_text in zip(hash_sets, texts):
        assert len(left_hashes) == len(build_shingle_set(left_text))
        for right_hashes, right_text in zip(hash_sets, texts):
            assert len({*left_hashes} & {*right_hashes}) == len(
                build_shingle_set(left_text) & build_shingle_set(right_text)
            )
