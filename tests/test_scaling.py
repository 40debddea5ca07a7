"""Tests that skewed keys are spread across partitions and large duplicate groups avoid all-pairs comparison."""

import contextlib
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOW_LIMITS_CONF,
    frame,
    new_session,
    collect_sorted_rows,
    shuffled_bytes,
    shuffled_rows,
)
from twinsift import Settings
from twinsift.analysis import matches, profiles, provenance, sketches, stories, tuning
from twinsift.analysis.texts import (
    collapse_duplicate_texts,
    build_shingle_sets,
    build_signatures,
)
from twinsift.operators.blocking import (
    generate_candidate_pairs,
    block_by_bucket,
    by_estimate,
    block_by_jaccard,
)
from twinsift.operators.comparison import multi_method_search
from twinsift.operators.copies import SearchSides, collapse
from twinsift.operators.graph import connected_components
from twinsift.operators.grouping import find_matched_left_variants, find_spanning_edges
from twinsift.operators.search import (
    banded_search,
    group_and_band_signatures,
    jaccard_search,
)
from twinsift.queries.inputs import pair_requests
from twinsift.scaling.joins import (
    find_skewed_keys,
    lookup_join,
    lookup_join_pairs,
    tiled_join,
)
from twinsift.scaling.limits import get_task_count
from twinsift.scaling.ordering import top_n_per_group, with_running_totals
from twinsift.scaling.staging import get_shared_folder, stage, stage_table

NUM_TASKS = 8


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with broadcast joins and partition coalescing disabled, so that skew is observable."""
    return new_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
            "spark.twinsift.rowsPerKey": "100",
            "spark.twinsift.tileSide": "40",
        },
    )


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def generate_texts_df(spark, num_rows, body_expr):
    """Generate texts whose body is computed by a SQL expression over the row number ``n``."""
    published_at_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, n) AS published_at"
    )
    return (
        spark.range(num_rows)
        .toDF("n")
        .selectExpr(
            "STRING(n) AS id",
            "'wire' AS feed",
            published_at_expr,
            f"{body_expr} AS body",
        )
    )


def words(prefix_expr, num_words):
    return f"array_join(transform(sequence(1, {num_words}), i -> concat({prefix_expr}, '_', i)), ' ')"


BOILERPLATE = words("'notice'", 40)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_skewed_key(cluster, hot_key):
    skewed_df = cluster.range(9000).selectExpr(
        "id AS row", f"IF(id < 8000, {hot_key}, id % 100) AS key"
    )
    joined_df = lookup_join(
        skewed_df,
        stage(cluster.range(50).selectExpr("id AS key", "-id AS value")),
        ["key"],
        "left",
    )
    assert (
        joined_df.where("value <=> IF(key < 50, -key, NULL)").count()
        == joined_df.count()
        == 9000
    )
    assert max_partition_share(joined_df) < 3 / NUM_TASKS


def test_lookup_join_broadcasts_only_when_measured_size_is_below_threshold(spark):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    lookup_table = stage(
        session.range(10).selectExpr("id", "repeat('x', 50000) AS text")
    )
    assert "Broadcast" in get_query_plan(
        lookup_join(session.range(99), lookup_table.select("id"), ["id"])
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(session.range(99), lookup_table, ["id"])
    )


def test_pair_lookup_does_not_shuffle_unreferenced_rows_even_with_many_pairs(cluster):
    lookup_table = stage(
        cluster.range(30_000).selectExpr("id", "repeat(STRING(id), 30) AS text")
    )
    pairs_df = cluster.range(0, 30_000, 100).selectExpr("id AS id_a", "id + 1 AS id_b")
    joined_df = lookup_join_pairs(pairs_df, lookup_table, lookup_table, "id").select(
        "id_a", "text_a", "text_b"
    )
    assert collect_sorted_rows(joined_df) == [
        (n, str(n) * 30, str(n + 1) * 30) for n in range(0, 30_000, 100)
    ]
    assert 0 < shuffled_rows(joined_df) < 3000


def test_pair_lookup_shuffles_shared_table_once(cluster):
    lookup_table = stage_table(
        cluster.range(600).selectExpr("id", "repeat('x', 5000) AS text")
    )
    pairs_df = cluster.range(300).selectExpr("id AS id_a", "id + 1 AS id_b")
    joined_df = lookup_join_pairs(
        pairs_df, lookup_table, lookup_table, "id"
    ).selectExpr("id_a", "id_b", "text_a = text_b")
    assert collect_sorted_rows(joined_df) == [(n, n + 1, True) for n in range(300)]
    assert 0 < shuffled_bytes(joined_df) < 2.5 * 300 * 5000


def test_tiled_join_distributes_skewed_key_and_emits_each_pair_once(cluster):
    left_df, right_df = (
        cluster.range(420).selectExpr("IF(id < 400, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_df = tiled_join(
        left_df, right_df, ["key"], find_skewed_keys(left_df, right_df, ["key"])
    )
    assert joined_df.count() == joined_df.distinct().count() == 400 * 400 + 20
    assert max_partition_share(joined_df) < 2 / NUM_TASKS


def test_running_totals_accumulate_across_range_partitions_for_skewed_group(cluster):
    skewed_df = cluster.range(3000).selectExpr("IF(id % 5 = 0, id % 7, 3) AS key", "id")
    totals_df = with_running_totals(skewed_df, ["key"], ["id"], place="1", total="id")
    window = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = skewed_df.selectExpr(
        "key", "id", f"count(*) {window}", f"sum(id) {window}"
    )
    assert collect_sorted_rows(
        totals_df.select("key", "id", "place", "total")
    ) == collect_sorted_rows(expected_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_query_plan(
        top_n_per_group(
            spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 6
        )
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_exact_duplicates_are_counted_without_enumerating_pairs(cluster):
    num_rows = 60_000
    duplicates_df = generate_texts_df(
        cluster, num_rows, "'one standing notice for all'"
    )
    num_pairs = num_rows * (num_rows - 1) // 2
    assert collect_sorted_rows(
        tuning.threshold_sweep(duplicates_df, Settings(), [80])
    ) == [(80, num_pairs, num_rows)]
    assert collect_sorted_rows(stories.group_summary(duplicates_df, Settings())) == [
        ("0", num_rows, num_pairs, 1, "0", 1)
    ]
    assert collect_sorted_rows(provenance.feed_overlap(duplicates_df, Settings())) == [
        ("wire", "wire", 2 * num_pairs, num_rows, 1.0)
    ]
    assert (
        provenance.find_earliest_sources(duplicates_df, Settings())
        .agg(F.sum("n_sources"))
        .first()[0]
        == num_pairs
    )
    assert (
        matches.find_nearest_neighbours(duplicates_df, Settings(), 5).count()
        == 5 * num_rows
    )


def test_shingle_size_sweep_materialises_each_set_once(spark, monkeypatch):
    collapsed = []
    monkeypatch.setattr(
        tuning,
        "collapse",
        lambda *args, **kwargs: collapsed.append(collapse(*args, **kwargs))
        or collapsed[-1],
    )
    bodies = ["a b c d"] * 3 + ["d c b a"] * 2 + ["x y", "x y", "x y x y", "", None]
    texts_df = frame(
        spark,
        "id string, body string",
        [(str(n), body) for n, body in enumerate(bodies)],
    )
    result_df = tuning.shingle_size_sweep(texts_df, Settings(), (1, 2, 3))
    assert collect_sorted_rows(result_df) == [
        (1, 8, 26, 13, 8),
        (2, 8, 19, 5, 0),
        (3, 6, 12, 4, 0),
    ]
    assert len(collapsed) == 1


def test_near_duplicates_are_grouped_with_linear_edge_count(cluster):
    near_duplicates_df = generate_texts_df(
        cluster, 600, BOILERPLATE + " || ' number' || n"
    )
    edges = stage(
        find_spanning_edges(
            jaccard_search(
                SearchSides(collapse_duplicate_texts(near_duplicates_df, Settings())),
                0.8,
            )
        )
    )
    assert edges.rows < 3 * 600
    assert collect_sorted_rows(
        connected_components(edges.frame).frame.groupBy("group_id").count()
    ) == [("0", 600)]


def test_near_duplicates_are_scored_without_shuffling_a_set_per_pair(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.twinsift.tileSide": "40",
    }
    session = new_session(spark, conf | {"spark.twinsift.carriedBytes": "0"})
    shingles_expr = "array_append(transform(sequence(1, 999), i -> hash(i)), INT(id % 120)) AS shingles"
    sides = SearchSides(
        collapse(session.range(121).selectExpr("id", shingles_expr), "shingles")
    )
    scored_df = jaccard_search(sides, 0.99).variant_pairs()
    scored_df = scored_df.selectExpr(
        "least(first_id_a, first_id_b)", "greatest(first_id_a, first_id_b)", "n_shared"
    )
    assert collect_sorted_rows(scored_df) == [
        (0, 0, 1000),
        *((a, b, 999) for a in range(120) for b in range(a + 1, 120)),
    ]
    assert 0 < shuffled_bytes(scored_df) < 15 * 120 * 4000


def test_packed_search_finds_all_cross_table_pairs(spark):
    session = new_session(spark, LOW_LIMITS_CONF | {"spark.twinsift.carriedBytes": "0"})
    shingles_df = session.range(30).selectExpr(
        "id", "id % 2 AS k", "array_append(sequence(-9, -1), INT(id)) AS shingles"
    )
    sides = SearchSides(
        *(
            collapse(shingles_df.where(predicate), "shingles", scope=["k"])
            for predicate in ("id < 12", "id >= 10")
        )
    )
    result_df = jaccard_search(sides, 0.8).record_pairs("n_shared")
    expected_pairs = [
        (a, b) for a in range(12) for b in range(10, 30) if a % 2 == b % 2
    ]
    assert collect_sorted_rows(result_df) == sorted(
        (a % 2, a, b, 9 + (a == b)) for a, b in expected_pairs
    )


def test_cross_table_near_duplicates_are_connected_with_linear_edge_count(cluster):
    left_df, right_df = (
        generate_texts_df(cluster, 300, BOILERPLATE + f" || ' {side}' || n")
        for side in ("left", "right")
    )
    right_df = right_df.withColumn("id", F.concat(F.lit("r"), "id"))
    search = jaccard_search(
        SearchSides(
            collapse_duplicate_texts(left_df, Settings()),
            collapse_duplicate_texts(right_df, Settings()),
        ),
        0.8,
    )
    assert find_spanning_edges(search).count() < 3 * 600
    assert find_matched_left_variants(search).count() == 300


def test_near_duplicate_submissions_are_matched_against_bucket_representatives(cluster):
    boilerplate_expr = words("'notice'", 100)
    settings = Settings(wide_hashes=True)
    shingle_dfs = (
        build_shingle_sets(
            generate_texts_df(cluster, 300, f"{boilerplate_expr} || ' {side}' || n"),
            settings,
        )
        for side in ("left", "right")
    )
    sides = SearchSides(
        *(
            collapse(df, "shingles", bands=settings.bands(settings.signature()))
            for df in shingle_dfs
        )
    )
    candidates = collect_sorted_rows(
        sketches.find_source_candidates(sides, 0.3, slack=0.05).select("node_a")
    )
    assert len(set(candidates)) == 300 and len(candidates) <= 3 * 300


def test_nearest_neighbours_stages_only_top_matches_for_near_duplicates(
    spark, monkeypatch
):
    staged_tables = []
    monkeypatch.setattr(
        matches,
        "stage",
        lambda df: staged_tables.append(stage(df)) or staged_tables[-1],
    )
    assert (
        matches.find_nearest_neighbours(
            generate_texts_df(spark, 150, BOILERPLATE + " || ' number' || n"),
            Settings(),
            5,
        ).count()
        == 750
    )
    assert max(table.rows for table in staged_tables) <= 6 * 150


def test_shared_passages_are_found_without_staging_source_text_per_match(
    either_spark, monkeypatch
):
    staged_tables = []
    monkeypatch.setattr(
        matches,
        "stage",
        lambda df: staged_tables.append(stage(df)) or staged_tables[-1],
    )
    passage_expr = words("'story'", 1000)
    submissions_df, sources_df = (
        generate_texts_df(either_spark, 3, f"'{prefix}' || n || ' ' || {passage_expr}")
        for prefix in ("sent", "source")
    )
    expected_passage = " ".join(f"story_{i}" for i in range(1, 1001))
    result_df = matches.find_shared_passages(submissions_df, sources_df, Settings())
    assert collect_sorted_rows(result_df) == [
        (a, b, 2, 1001, expected_passage) for a in "012" for b in "012"
    ]
    assert 0 < sum(table.bytes for table in staged_tables) < 9 * 400


def test_frequent_words_are_paired_into_composite_blocking_keys(spark):
    body_expr = "array_join(transform(sequence(1, 40), i -> STRING(pmod(hash(n DIV 2, i), 300))), ' ') || ' only' || n"
    sides = SearchSides(
        collapse_duplicate_texts(
            generate_texts_df(spark, 3000, body_expr), Settings(shingle_size=1)
        )
    )

    def count_joined_rows(blocks):
        return (
            tiled_join(blocks.left, blocks.right, blocks.on, blocks.crowded)
            .where(blocks.condition)
            .count()
        )

    assert (
        count_joined_rows(block_by_jaccard(sides, 0.8, single_words="TRUE"))
        < count_joined_rows(block_by_jaccard(sides, 0.8)) / 3
    )
    assert (
        jaccard_search(sides, 0.8, single_words="TRUE").variant_pairs().count() == 1500
    )


def test_candidates_exclude_word_sets_with_random_overlap(spark):
    body_expr = "array_join(transform(sequence(1, 60), i -> STRING(pmod(hash(n DIV 2, i), 500))), ' ') || ' only' || n"
    sides = SearchSides(
        collapse_duplicate_texts(
            generate_texts_df(spark, 1000, body_expr), Settings(shingle_size=1)
        )
    )
    assert (
        generate_candidate_pairs(
            [block_by_jaccard(sides, 0.8, single_words="TRUE")]
        ).count()
        == 500
    )


def test_candidates_exclude_long_texts_sharing_only_a_few_rare_shingles(spark):
    shingles_expr = "array_distinct(transform(sequence(1, 1000), i -> pmod(hash(IF(i > 900, id, -1 - id DIV 2), i), 50000)))"
    sides = SearchSides(
        collapse(
            spark.range(200).selectExpr("id", f"{shingles_expr} AS shingles"),
            "shingles",
        )
    )
    assert generate_candidate_pairs([block_by_jaccard(sides, 0.5)]).count() == 100


def test_only_ngrams_with_hash_collisions_are_reshuffled(cluster, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        profiles,
        "stage",
        lambda df, **metrics: staged_dfs.append(df) or stage(df, **metrics),
    )
    suffix_expr = "CASE n WHEN 0 THEN ' a;b c d' WHEN 1 THEN ' a b;c d' ELSE '' END"
    collisions_df = profiles.shingle_collisions(
        generate_texts_df(cluster, 50, f"{words('n', 202)} || {suffix_expr}"),
        Settings(),
    )
    assert [row[1:] for row in collect_sorted_rows(collisions_df)] == [
        (2, "a b;c d", "a;b c d", 2)
    ]
    for staged_df in staged_dfs:
        staged_df.collect()
    assert (
        50 * 200
        < sum(map(shuffled_rows, [*staged_dfs, collisions_df]))
        < 1.1 * 50 * 200
    )


def test_join_prunes_short_signatures_with_too_few_equal_positions(spark):
    value_expr = "CASE WHEN i = id % 20 THEN i WHEN pmod(i - id, 20) < 3 THEN hash(id % 200, i) ELSE hash(-1 - id, i) END"
    signatures_df = spark.range(400).selectExpr(
        "id", f"transform(sequence(0, 19), i -> {value_expr}) AS signature"
    )
    blocks = by_estimate(SearchSides(collapse(signatures_df, "signature")), 20, 0.15)
    assert generate_candidate_pairs([blocks]).count() == 200
    assert (
        tiled_join(blocks.left, blocks.right, blocks.on, blocks.crowded)
        .where(blocks.condition)
        .count()
        < 4 * 200
    )


@pytest.mark.parametrize("wide_hashes", [False, True])
def test_short_texts_are_scored_without_shuffling_their_signatures(
    cluster, wide_hashes
):
    settings = Settings(
        0.7, hash_count=400, band_size=20, do_jaccard=True, wide_hashes=wide_hashes
    )
    near_duplicates_df = generate_texts_df(
        cluster, 60, words("n DIV 2", 20) + " || ' ' || n"
    )
    signatures_by_id = dict(
        collect_sorted_rows(build_signatures(near_duplicates_df, settings))
    )
    pairs_df = multi_method_search(
        build_shingle_sets(near_duplicates_df, settings), settings
    ).variant_pairs()
    scored_df = pairs_df.select("first_id_a", "first_id_b", "estimate")
    rows = collect_sorted_rows(scored_df)
    assert len(rows) == 30
    assert all(
        estimate
        == sum(x == y for x, y in zip(signatures_by_id[a], signatures_by_id[b])) / 400
        for a, b, estimate in rows
    )
    assert 0 < shuffled_bytes(scored_df) < 60 * 400 * (8 if wide_hashes else 4)


def test_task_count_scales_with_pair_count(cluster):
    assert [
        get_task_count(cluster.range(0), num_pairs) for num_pairs in (0, 1e6, 2e9)
    ] == [NUM_TASKS, NUM_TASKS, 100]


def test_buckets_skewed_by_boilerplate_avoid_all_pairs_comparison(cluster):
    signatures_df = build_signatures(
        generate_texts_df(
            cluster, 600, words("n", 20) + " || ' ' || " + words("'footer'", 40)
        ),
        Settings(),
    )
    sides = SearchSides(group_and_band_signatures(signatures_df, Settings()))
    num_candidates = generate_candidate_pairs(
        banded_search(sides, Settings()).blockings
    ).count()
    assert (
        num_candidates < generate_candidate_pairs([block_by_bucket(sides)]).count() / 20
    )


def test_candidates_exclude_false_positive_bucket_collisions(spark):
    same_first_band_expr = (
        "transform(sequence(1, 100), i -> IF(i > 4, hash(id, i), 0)) AS signature"
    )
    sides = SearchSides(
        group_and_band_signatures(
            spark.range(200).selectExpr("id", same_first_band_expr), Settings()
        )
    )
    assert generate_candidate_pairs([block_by_bucket(sides)]).count() == 200 * 199 // 2
    assert (
        generate_candidate_pairs(banded_search(sides, Settings()).blockings).count()
        == 0
    )


@pytest.mark.parametrize("threshold", [0.8, 0])
def test_search_plans_avoid_nested_loop_and_cartesian_joins(cluster, threshold):
    texts_df = frame(
        cluster, "id string, body string", [("1", "a b c"), ("2", "a b c d")]
    )
    settings = Settings(threshold=threshold, do_jaccard=True, do_all_minhash=True)
    search = multi_method_search(build_shingle_sets(texts_df, settings), settings)
    plans = get_query_plan(generate_candidate_pairs(search.blockings)) + get_query_plan(
        search.record_pairs("jaccard")
    )
    assert (
        "SortMergeJoin" in plans
        and "NestedLoop" not in plans
        and "Cartesian" not in plans
    )


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(store,articles)" in get_query_plan(
        pair_requests(spark, odd_dir, "articles")
    )


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_cluster_without_checkpoint_directory_raises():
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session)
