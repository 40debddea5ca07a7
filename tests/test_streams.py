"""Tests for streaming job restarts, duplicate deliveries and side outputs."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import frame, new_session, collect_sorted_rows
from twinsift import Settings, Store
from twinsift.plans.index import SignatureIndex
from twinsift.sources.files import Folder
from twinsift.sources.tables import SCHEMAS
from twinsift.streaming.archive import (
    count_daily_copies,
    read_daily_copy_rates,
    write_match_alerts,
)
from twinsift.streaming.arrivals import read_line_stream, read_submission_stream
from twinsift.streaming.bursts import read_current_bursts, detect_bucket_bursts
from twinsift.streaming.recent_pairs import match_recent_submissions
from twinsift.streaming.signature_store import (
    read_current_signatures,
    upsert_line_signatures,
)
from twinsift.streaming.sink import process_available

NOON = datetime(2024, 1, 10, 12)
TEXT = "a b c d"


def submission(key, hours=0, delay=0, body=TEXT):
    event_time = NOON + timedelta(hours=hours)
    return key, 1, "wire", event_time, event_time + timedelta(hours=delay), body


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends submissions to a landing directory and reads it as a stream."""

    def append_submissions(*rows):
        frame(spark, SCHEMAS["submissions"], rows).coalesce(1).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        return read_submission_stream(spark, f"{tmp_path}/landing", files_per_batch=1)

    return append_submissions


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    index = SignatureIndex(spark, tmp_path_factory.mktemp("archive"))
    index.build(frame(spark, "id string, body string", [("article", TEXT)]))
    return index


@pytest.mark.parametrize("stored_before_crash", [False, True])
def test_alerts_are_written_exactly_once_despite_crash_before_or_after_commit(
    store, deliver, archive, monkeypatch, stored_before_crash
):
    original_create_text = Folder.create_text

    def simulate_crash(*args):
        if stored_before_crash:
            original_create_text(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Folder, "create_text", simulate_crash)
        process_available(write_match_alerts(deliver(submission("s1")), archive, store))
    process_available(
        write_match_alerts(deliver(submission("s1"), submission("s2")), archive, store)
    )
    assert collect_sorted_rows(store.read("alerts")) == [
        ("s1", "article", "wire", 1.0),
        ("s2", "article", "wire", 1.0),
    ]


def test_daily_counts_use_event_date_for_late_submissions_and_ignore_redeliveries(
    store, deliver, archive
):
    process_available(
        count_daily_copies(
            deliver(submission("s1"), submission("s2", hours=240)), archive, store
        )
    )
    process_available(
        count_daily_copies(
            deliver(submission("s1"), submission("s3", delay=300, body=None)),
            archive,
            store,
        )
    )
    expected = [
        ("wire", date(2024, 1, 10), 2, 1, 0.5),
        ("wire", date(2024, 1, 20), 1, 1, 1.0),
    ]
    assert collect_sorted_rows(read_daily_copy_rates(store)) == expected


def test_out_of_order_rows_match_across_batches_and_late_rows_are_quarantined_once(
    store, deliver
):
    deliver(
        submission("s1"), submission("late", delay=25), submission("far", hours=500)
    )
    stream_df = deliver(
        submission("s1"),
        submission("late", delay=25),
        submission("s0", hours=24, delay=-24),
    )
    process_available(match_recent_submissions(stream_df, store, Settings()))
    assert store.newest().number == 2
    assert collect_sorted_rows(store.read("pairs")) == [("s0", "s1", 1.0, 86_400)]
    assert collect_sorted_rows(store.read("set_aside").select("id", "reason")) == [
        ("late", "too_late")
    ]


def test_burst_counts_accumulate_across_restarts(store, deliver):
    for submission_ids, expected in (
        ("bc", []),
        ("cd", [(3, "b")]),
        ("ab", [(4, "a")]),
    ):
        process_available(
            detect_bucket_bursts(
                deliver(*map(submission, submission_ids)),
                store,
                Settings(band_size=100),
                least_size=3,
            )
        )
        assert (
            collect_sorted_rows(
                read_current_bursts(store).select("n_submissions", "first_id")
            )
            == expected
        )


def test_state_and_lookups_stay_bounded_and_redelivery_after_two_weeks_is_deduplicated(
    spark, tmp_path, lookups
):
    session = new_session(
        spark,
        {"spark.twinsift.shards": "2", "spark.twinsift.commitsBeforeCompaction": "3"},
    )
    store = Store(session, tmp_path / "store")
    days = range(0, 20, 2)
    for day in (*days, 0):
        rows = [submission(f"{day}-{n}", hours=24 * day) for n in range(3)]
        frame(session, SCHEMAS["submissions"], rows).coalesce(1).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
    stream_df = read_submission_stream(
        session, f"{tmp_path}/landing", files_per_batch=1
    )
    query = (
        detect_bucket_bursts(stream_df, store, Settings(band_size=100), least_size=3)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    assert collect_sorted_rows(read_current_bursts(store).select("n_submissions")) == [
        (3,)
    ] * len(days)
    assert not any(progress.stateOperators for progress in query.recentProgress)
    assert all(len(parts) <= 2 * 3 for parts in store.newest().parts.values())
    assert (
        len(lookups) == 2 * len(days)
        and max(lookup_df.count() for lookup_df in lookups) == 3
    )


def test_upsert_replaces_signature_only_for_lexicographically_smaller_line(
    spark, store, tmp_path
):
    (tmp_path / "landing").mkdir()
    for filename, text in (
        ("first", "d1 m m m\nd2 m m m\nd3 x"),
        ("second", "d1 a a a a\nd2 z z z z\n "),
    ):
        (tmp_path / "landing" / filename).write_text(text)
        process_available(
            upsert_line_signatures(
                read_line_stream(spark, f"{tmp_path}/landing"), store, Settings()
            )
        )
    assert collect_sorted_rows(
        read_current_signatures(store).select("id", "n_words")
    ) == [("d1", 4), ("d2", 3)]
    assert collect_sorted_rows(store.read("quarantine")) == [
        (" ", "no_id"),
        ("d3 x", "too_short"),
    ]
    assert store.history("signatures").where("id = 'd2'").count() == 1


def test_store_written_by_another_stream_is_rejected(store, deliver):
    with store.append(stream_id="another", last_batch=7):
        pass
    with pytest.raises(StreamingQueryException, match="progress has been lost"):
        process_available(
            match_recent_submissions(deliver(submission("s1")), store, Settings())
        )
