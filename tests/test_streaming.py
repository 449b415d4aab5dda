"""Tests that streaming matches batch results regardless of batching, arrival order or restarts."""

from pathlib import Path

import pytest

from studylog.audits.steps_sql import REVIEWS_WITH_DECKS
from studylog.plans.build_sql import BUILT_REVLOGS
from studylog.sources.bucketed import BUCKET_BYTES_SETTING, BucketedLog
from studylog.sources.release import Release
from studylog.sources.tables import read_tables
from studylog.streaming import totals, totals_sql
from studylog.streaming.runner import read_stream
from tests.support import brute_force
from tests.support.comparison import assert_matches_sql
from tests.support.tables import read_rows, write_table
from tests.support.wire import encode

MINUTE_MS = 60_000


class StreamHarness:
    """Writes batches to an input directory, restarting the job on the same root for each one."""

    def __init__(self, spark, base_dir, table, start_job):
        self.spark = spark
        self.table = table
        self.start_job = start_job
        self.inbox = base_dir / "inbox"
        self.root = str(base_dir / "root")
        self.n_batches = 0

    def deliver(self, rows):
        write_table(self.inbox / f"{self.n_batches}.parquet", self.table, rows)
        self.n_batches += 1
        stream = read_stream(self.spark, str(self.inbox), self.table, files_per_batch=1)
        self.start_job(stream, self.root).awaitTermination()

    def deliver_with_a_crash(self, data_dir):
        """Deliver a table in three batches, deleting the second's commit to force a replay."""
        rows = read_rows(data_dir, self.table)
        self.deliver(rows[2::3])
        self.deliver(rows[0::3])
        for commit_file in Path(self.root, "_checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
        self.deliver(rows[1::3])
        return self.root


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table, start_job: StreamHarness(spark, tmp_path, table, start_job)


def wrap_release_job(start_job):
    return lambda stream, root: start_job(stream, Release(stream.sparkSession, root))


def entry(pos, minute, cid=1, kind=1):
    return (1, pos, minute * MINUTE_MS, cid, 0, 3, 1, 0, 2500, 100, kind, 0)


def get_distinct_reviews(data_dir):
    return {
        (file.user_id, r.id, r.cid, r.button_chosen, r.review_kind, r.taken_millis)
        for file in brute_force.get_deliveries(data_dir)
        if file.is_usable
        for r in file.export.revlogs
        if r.button_chosen and (r.review_kind, r.ease_factor) != (3, 0)
    }


@pytest.mark.parametrize(
    ("table", "start_job", "stored", "sql"),
    [
        (
            "raw_reviews",
            totals.stream_card_state,
            totals.card_state_table,
            "CARD_STATES",
        ),
        (
            "raw_reviews",
            totals.stream_daily_totals,
            totals.daily_totals_table,
            "DAILY_TOTALS",
        ),
        (
            "raw_reviews",
            totals.stream_study_sessions,
            totals.sessions_table,
            "SESSION_SPANS",
        ),
        ("pub_revlogs", totals.stream_profile, totals.profile_table, "RUNNING_PROFILE"),
    ],
)
def test_aggregates_recover_after_crash(
    spark, odd_dir, feed, table, start_job, stored, sql
):
    root = feed(table, start_job).deliver_with_a_crash(odd_dir)
    assert_matches_sql(stored(spark, root).read(), getattr(totals_sql, sql), odd_dir)


@pytest.mark.parametrize(
    "start_job", [totals.stream_study_sessions, totals.stream_daily_totals]
)
def test_small_batch_reads_single_history_bucket(
    feed, set_option, monkeypatch, start_job
):
    set_option(BUCKET_BYTES_SETTING, 2_000)
    harness = feed("raw_reviews", start_job)
    original_read = BucketedLog.read
    bucket_counts = []

    def read_spy(log, *args, **kwargs):
        result = original_read(log, *args, **kwargs)
        bucket_counts.append(
            [
                len({path.split("/")[-2] for path in df.inputFiles()})
                for df in (result, original_read(log))
            ]
        )
        return result

    harness.deliver(
        [(n % 40, *entry(n, 1_440 * n, cid=n, kind=0)[1:]) for n in range(600)]
    )
    monkeypatch.setattr(BucketedLog, "read", read_spy)
    harness.deliver([entry(600, 1_441)])
    assert bucket_counts and all(
        n_read == 1 and n_total > 3 for n_read, n_total in bucket_counts
    )


def test_late_reviews_merge_and_extend_existing_sessions(spark, feed):
    harness = feed("raw_reviews", totals.stream_study_sessions)

    def sessionize(*minutes):
        harness.deliver([entry(minute, minute) for minute in minutes])
        sessions = totals.sessions_table(spark, harness.root).read().collect()
        return sorted(
            (s.start_ms // MINUTE_MS, s.end_ms // MINUTE_MS, s.n_reviews)
            for s in sessions
        )

    assert sessionize(100, 160, 500) == [(100, 100, 1), (160, 160, 1), (500, 500, 1)]
    assert sessionize(130) == [(100, 160, 3), (500, 500, 1)]
    assert sessionize(70, 101, 191) == [(70, 160, 5), (191, 191, 1), (500, 500, 1)]


def test_batch_writes_only_changed_cards(spark, feed):
    harness = feed("raw_reviews", totals.stream_card_state)
    harness.deliver([entry(0, 5, cid=1), entry(1, 5, cid=2)])
    harness.deliver([entry(2, 1, cid=2)])
    changes = totals.card_state_table(spark, harness.root).changes.read_batch(1)
    assert changes.select("cid", "last_ms", "n_answers").collect() == [
        (2, 5 * MINUTE_MS, 2)
    ]
