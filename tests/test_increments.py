"""Tests that the cost of probes, merges and regrouping scales with batch size rather than archive size."""

import re
from datetime import datetime

import pytest

from tests.support import frame, new_session, collect_sorted_rows, shuffled_rows
from twinsift import Store
from twinsift.plans.group_store import GroupStore
from twinsift.plans.index import SignatureIndex
from twinsift.plans.pair_index import PairIndex
from twinsift.scaling import staging
from twinsift.sources.keyed import KeyedTable, compact, keep_latest_by
from twinsift.sources.tables import SCHEMAS
from twinsift.streaming.archive import write_match_alerts
from twinsift.streaming.arrivals import read_submission_stream
from twinsift.streaming.sink import process_available

NUM_TEXTS = 6000
CHANGES_SCHEMA = (
    "id string, op string, changed_at timestamp_ntz, change_id bigint, body string"
)


def body(story):
    return (
        " ".join(f"{story}_{i}" for i in range(30)) + " all rights reserved by the wire"
    )


def archive(spark):
    """Create an archive with two copies of each story, all ending in the same boilerplate."""
    return frame(
        spark,
        "id string, body string",
        [(f"a{n}", body(n // 2)) for n in range(NUM_TEXTS)],
    )


def create_upsert_df(spark, key, story):
    return frame(
        spark, CHANGES_SCHEMA, [(key, "put", datetime(2024, 1, 1), 1, body(story))]
    )


def scanned_rows(table):
    """Execute a DataFrame and return the number of rows read from Parquet, according to its plan metrics."""
    table.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    table = table.select("*")
    table.collect()
    table.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    leaves = table._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_probe_and_merge_scan_few_rows_and_compaction_skips_unchanged_shards(
    spark, tmp_path, lookups
):
    session = new_session(spark, {"spark.twinsift.shards": "16"})
    index = PairIndex(session, tmp_path)
    index.build(archive(session))
    initial_parts = index.store.newest().parts

    probe_df = frame(session, "id string, body string", [("s", body(7))])
    assert collect_sorted_rows(index.probe(probe_df)) == [("s", 2, 2, "a14", 1.0)]
    band_rows, signature_rows = map(scanned_rows, lookups)
    assert 0 < band_rows < 25 * NUM_TEXTS / 5 and 0 < signature_rows < NUM_TEXTS / 5

    lookups.clear()
    assert len(index.apply(create_upsert_df(session, "a0", 7)).collect()) == 3
    assert sum(map(scanned_rows, lookups)) < 27 * NUM_TEXTS / 5

    index.compact()
    compacted_parts = index.store.newest().parts
    assert (
        len(set(initial_parts["signatures"]) - set(compacted_parts["signatures"])) == 1
        and len(compacted_parts["signatures"]) == 16
    )
    assert len(set(initial_parts["pairs"]) - set(compacted_parts["pairs"])) <= 4


def test_alerts_do_not_fetch_articles_sharing_only_boilerplate(
    spark, tmp_path, lookups
):
    boilerplate = " ".join(f"footer_{i}" for i in range(25))
    index = SignatureIndex(spark, tmp_path / "index")
    store = Store(spark, tmp_path / "alerts")
    index.build(
        frame(
            spark,
            "id string, body string",
            [(f"a{n}", f"{body(n)} {boilerplate}") for n in range(300)],
        )
    )
    submissions = [
        (f"s{n}", 1, "wire", None, datetime(2024, 1, 1), f"{body(n)} {boilerplate}")
        for n in range(299, 400)
    ]
    landing_dir = str(tmp_path / "landing")
    frame(spark, SCHEMAS["submissions"], submissions).write.parquet(landing_dir)
    process_available(
        write_match_alerts(read_submission_stream(spark, landing_dir), index, store)
    )
    assert collect_sorted_rows(store.read("alerts")) == [("s299", "a299", "wire", 1.0)]
    entries_df, signatures_df = lookups
    assert 0 < signatures_df.count() < entries_df.select("id").distinct().count() / 5


def test_lookup_above_broadcast_threshold_does_not_shuffle_table(
    spark, tmp_path, monkeypatch, capsys
):
    session = new_session(
        spark,
        {"spark.twinsift.shards": "8", "spark.sql.autoBroadcastJoinThreshold": "64k"},
    )
    table = KeyedTable(Store(session, tmp_path), "numbers", "id")
    with table.store.replace() as transaction:
        table.add(transaction, session.range(10_000))
    monkeypatch.setattr(
        "twinsift.sources.keyed.stage_table",
        lambda df: df.explain() or staging.stage_table(df),
    )
    keys_df = session.range(0, 10_000, 5)
    assert collect_sorted_rows(table.matching(keys_df)) == collect_sorted_rows(keys_df)
    exchanges = re.findall(r"\w*Exchange", capsys.readouterr().out)
    assert len(exchanges) > 1 and set(exchanges) == {"BroadcastExchange"}


def test_large_lookup_uses_single_pass_and_shuffles_few_unmatched_rows(
    spark, tmp_path, monkeypatch
):
    session = new_session(
        spark,
        {"spark.twinsift.shards": "16", "spark.sql.autoBroadcastJoinThreshold": "16k"},
    )
    table = KeyedTable(Store(session, tmp_path), "numbers", "id")
    with table.store.replace() as transaction:
        table.add(transaction, session.range(100_000))
    monkeypatch.delattr("twinsift.sources.keyed.stage_table")
    keys_df = session.range(0, 100_000, 50)
    result_df = table.matching(keys_df)
    assert (
        collect_sorted_rows(result_df) == collect_sorted_rows(keys_df)
        and shuffled_rows(result_df) < 6000
    )


def test_small_commits_are_compacted_without_rewriting_large_commit(spark, tmp_path):
    session = new_session(
        spark,
        {"spark.twinsift.shards": "1", "spark.twinsift.commitsBeforeCompaction": "3"},
    )
    table = KeyedTable(Store(session, tmp_path), "numbers", "id", keep_latest_by("id"))
    for version, num_rows in enumerate([10_000, 3, 2, 1]):
        with table.store.append() as transaction:
            table.add(
                transaction,
                session.range(num_rows).selectExpr("id", f"{version} AS version"),
            )
        compact([table], fully=False)
    assert [int(part.commit[:9]) for part in table.store.newest().parts["numbers"]] == [
        1,
        5,
    ]
    assert collect_sorted_rows(table.rows().where("id < 4")) == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 0),
    ]


@pytest.mark.parametrize(("story", "moves"), [(-1, 1), (7, 3)])
def test_single_upsert_stages_far_fewer_bytes_than_full_build(
    spark, tmp_path, monkeypatch, story, moves
):
    staged_tables = []
    original_measured = staging._measured
    monkeypatch.setattr(
        staging,
        "_measured",
        lambda *args: staged_tables.append(original_measured(*args))
        or staged_tables[-1],
    )
    group_store = GroupStore(spark, tmp_path)
    group_store.build(archive(spark))
    build_bytes = sum(staged.bytes for staged in staged_tables)
    assert (
        len(group_store.apply(create_upsert_df(spark, "A", story)).collect()) == moves
    )
    assert (
        sum(staged.bytes for staged in staged_tables) - build_bytes < build_bytes / 50
    )


def test_build_writes_same_prefixes_that_updates_retract_without_joining_every_shingle(
    spark, tmp_path, monkeypatch
):
    group_store = GroupStore(spark, tmp_path)
    rows = [
        (f"a{n}", " ".join(f"w{n // 2 * 3 + i}" for i in range(3 + n // 2 % 25)))
        for n in range(200)
    ]
    with monkeypatch.context() as patch:
        patch.delattr(GroupStore, "_prefix_entries")
        group_store.build(frame(spark, "id string, body string", rows))
    sets_df = group_store._sets.rows().selectExpr("id", "shingles", "1 AS weight")
    assert group_store._common.rows().count() > 0
    assert collect_sorted_rows(group_store._prefixes.rows()) == collect_sorted_rows(
        group_store._prefix_entries(sets_df, group_store._common.rows())
    )
