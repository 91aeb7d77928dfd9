"""Test each streaming job on out-of-order chunks of the edge-case feed, with a crash and restarts in between."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from segmill.queries import live
from segmill.queries.extract import ANALYSIS_CONFIG, build_wallet_segmentation
from segmill.queries.updates import AFTER_FEED_CONFIG
from segmill.sources.batches import BatchTable
from segmill.sources.schemas import CHANGES_SCHEMA, FEED_SCHEMA
from segmill.sources.tables import Wallet, read_stream
from segmill.streaming.accounts import BonusHunterMonitor, StreamingAccountActivity
from segmill.streaming.base import RunOptions
from segmill.streaming.landing import FeedIngestion
from segmill.streaming.segments import (
    HourlyVolume,
    StreamingSegments,
    union_wallet_events,
)
from segmill.streaming.silences import ActivitySessions, Reactivations
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_wallet import arrow_table
from tests.stops import stops_at
from tests.tables import AS_OF, accounts_table, ago, transactions_table

NUM_CHUNKS = 3


class FileStreamSource:
    """Write test files to input directories and read those directories as streams."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        for name in ("transaction_feed", "account_changes"):
            (folder / name).mkdir(parents=True)

    def deliver_piece_of(self, wallet: Wallet):
        for name in ("transaction_feed", "account_changes"):
            table = pq.read_table(wallet.path(name))
            chunk = table.take(list(range(self.deliveries, table.num_rows, NUM_CHUNKS)))
            pq.write_table(chunk, self.folder / name / f"{self.deliveries}.parquet")
        self.deliveries += 1

    def deliver(self, message_id, *transaction):
        table = arrow_table("transaction_feed", [(message_id, AS_OF, *transaction)])
        pq.write_table(table, self.folder / "incoming")
        (self.folder / "incoming").rename(
            self.folder / "transaction_feed" / f"{self.deliveries}.parquet"
        )
        self.deliveries += 1

    def feed(self):
        return read_stream(
            self.spark,
            str(self.folder / "transaction_feed"),
            FEED_SCHEMA,
            files_per_batch=1,
        )

    def events(self):
        changes = read_stream(
            self.spark,
            str(self.folder / "account_changes"),
            CHANGES_SCHEMA,
            files_per_batch=1,
        )
        return union_wallet_events(self.feed(), changes)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def wallet(spark, odd_wallet):
    return Wallet(spark, odd_wallet)


def delete_batch_commit(job_dir, batch_id):
    """Delete a micro-batch's checkpoint commit to simulate a crash after the write but before the commit."""
    commits = [
        path
        for name in (batch_id, f".{batch_id}.crc")
        for path in Path(job_dir).glob(f"checkpoint/**/commits/{name}")
    ]
    assert commits
    for commit in commits:
        commit.unlink()


def run_with_failures(
    create_job, create_stream, source, wallet, job_dir, failing_write
):
    source.deliver_piece_of(wallet)
    create_job().catch_up(create_stream())
    source.deliver_piece_of(wallet)
    if failing_write:
        with stops_at(BatchTable, "append", failing_write):
            create_job().catch_up(create_stream())
    create_job().catch_up(create_stream())
    delete_batch_commit(job_dir, 1)
    source.deliver_piece_of(wallet)
    return create_job().catch_up(create_stream())


def test_feed_ingestion(spark, inbox, wallet, home):
    result = run_with_failures(
        lambda: FeedIngestion(spark, home),
        inbox.feed,
        inbox,
        wallet,
        home,
        failing_write=None,
    )
    assert_matches_sql(result, live.STREAM_FEED_TO_LEDGER_SQL, wallet.folder)


def test_ingestion_starts_on_empty_source_and_uses_rocksdb_state_store(
    spark, inbox, home
):
    job = FeedIngestion(spark, home)
    assert collect_sorted_rows(job.catch_up(inbox.feed())) == []
    queries = job.start(
        inbox.feed(), RunOptions(interval="100 milliseconds", state_partitions=3)
    )
    try:
        inbox.deliver(1, 5, ago(2), 1.0, "card")
        for query in queries:
            query.processAllAvailable()
        assert "rocksdb" in queries[0].lastProgress.json
        assert queries[0].lastProgress.stateOperators[0].numShufflePartitions == 3
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(job.read(), "message_id", "destination", "late") == [
        (1, "ledger", True)
    ]


def test_streaming_account_activity(spark, inbox, wallet, home):
    result = run_with_failures(
        lambda: StreamingAccountActivity(spark, home, ANALYSIS_CONFIG),
        inbox.feed,
        inbox,
        wallet,
        home,
        2,
    )
    assert_matches_sql(result, live.STREAM_ACCOUNT_ACTIVITY_SQL, wallet.folder)


def test_streaming_segments(spark, inbox, wallet, home):
    StreamingSegments(spark, home, AFTER_FEED_CONFIG).seed(
        wallet.accounts, wallet.transactions
    )
    result = run_with_failures(
        lambda: StreamingSegments(spark, home, AFTER_FEED_CONFIG),
        inbox.events,
        inbox,
        wallet,
        home,
        2,
    )
    assert_matches_sql(result, live.STREAM_RFV_SEGMENTS_SQL, wallet.folder)


def test_streaming_segments_can_be_scored_as_of_current_time(spark, home):
    accounts = accounts_table(spark, [(1, ago(-30), True)])
    job = StreamingSegments(spark, home, ANALYSIS_CONFIG, follow_clock=True)
    job.seed(accounts, transactions_table(spark, [(1, ago(-31), 50.0, "card")]))
    assert collect_sorted_rows(job.read(), "aid", "group") == [(1, "awaken, unengaged")]


def test_bonus_hunter_monitor(spark, inbox, wallet, home):
    BonusHunterMonitor(spark, home, ANALYSIS_CONFIG).seed(wallet.transactions)
    result = run_with_failures(
        lambda: BonusHunterMonitor(spark, home, ANALYSIS_CONFIG),
        inbox.feed,
        inbox,
        wallet,
        home,
        1,
    )
    assert_matches_sql(result, live.STREAM_BONUS_HUNTER_WATCH_SQL, wallet.folder)


def test_hourly_volume(spark, inbox, wallet, home):
    segments = build_wallet_segmentation(spark, wallet.folder).members()
    result = run_with_failures(
        lambda: HourlyVolume(spark, home, segments, ANALYSIS_CONFIG),
        inbox.feed,
        inbox,
        wallet,
        home,
        1,
    )
    assert_matches_sql(result, live.STREAM_SEGMENT_HOURLY_VOLUME_SQL, wallet.folder)


def test_reactivations(spark, inbox, wallet, home):
    Reactivations(spark, home).seed(wallet.accounts, wallet.transactions)
    result = run_with_failures(
        lambda: Reactivations(spark, home), inbox.feed, inbox, wallet, home, 2
    )
    assert_matches_sql(result, live.STREAM_REACTIVATIONS_SQL, wallet.folder)


def test_activity_sessions(spark, inbox, wallet, home):
    result = run_with_failures(
        lambda: ActivitySessions(spark, home), inbox.feed, inbox, wallet, home, 1
    )
    assert_matches_sql(result, live.STREAM_ACTIVITY_SPELLS_SQL, wallet.folder)


def test_bonus_hunter_flag_is_raised_cleared_corrected_and_retracted(
    spark, inbox, home
):
    monitor = BonusHunterMonitor(spark, home, ANALYSIS_CONFIG)
    for message_id, ttype, expected_flags in [
        (5, "pixOut", [(1, "feed", 20.0, None)]),
        (9, "card", [(1, "feed", 20.0, 9)]),
        (7, "card", [(1, "feed", 20.0, 7)]),
        (2, "card", []),
    ]:
        inbox.deliver(message_id, 1, AS_OF, -20.0, ttype)
        assert collect_sorted_rows(monitor.catch_up(inbox.feed())) == expected_flags


def test_late_messages_update_then_retract_reactivation(spark, inbox, home):
    job = Reactivations(spark, home)
    job.seed(
        accounts_table(spark, []),
        transactions_table(spark, [(1, ago(100), 5.0, "card")]),
    )
    for message_id, (days_ago, expected) in enumerate(
        [(0, [(ago(0), 100)]), (40, [(ago(40), 60)]), (50, [])]
    ):
        inbox.deliver(message_id, 1, ago(days_ago), 5.0, "card")
        assert (
            collect_sorted_rows(job.catch_up(inbox.feed()), "tdate", "silent_days")
            == expected
        )
