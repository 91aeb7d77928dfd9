"""Tests for incremental updates to persisted tables: out-of-order batches, replays and failure recovery."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from segmill import RFVConfig
from segmill.config import SettingsError
from segmill.operators.ledger import prepare_ledger
from segmill.operators.totals import compute_account_totals
from segmill.plans import campaigns, frozen_edges, incremental
from segmill.plans.history import (
    SnapshotHistory,
    SegmentIntervalHistory,
    build_segment_intervals,
)
from segmill.plans.incremental import (
    AccountTable,
    LedgerState,
    SegmentTable,
    append_feed,
)
from segmill.plans.segmentation import (
    build_account_state,
    select_features,
    segment_point_in_time,
)
from segmill.plans.snapshots import build_snapshots
from segmill.queries import history, updates
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    MONTHLY_SNAPSHOT_TIMES,
    build_wallet_segmentation,
)
from segmill.sources.batches import BatchTable, KeyedTable
from segmill.sources.files import SharedPath
from segmill.sources.schemas import FEED_SCHEMA, SEGMENTS_SCHEMA
from segmill.sources.scratch import materialize, create_local_relation
from segmill.sources.tables import Wallet
from segmill.streaming.accounts import BonusHunterMonitor
from segmill.streaming.silences import ActivitySessions, Reactivations
from tests.compare import assert_matches_sql, assert_same_table, collect_sorted_rows
from tests.stops import stops_at
from tests.tables import AS_OF, accounts_table, ago, get_query_plan, transactions_table

CONFIG = RFVConfig(as_of=AS_OF)


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    table.append(spark.range(10, 15), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]
    table.append(spark.range(20, 21), 0)
    table.append(spark.range(30, 31), table.last_batch() + 1)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0), (30, 1)]


def test_upserts_deletes_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id int, note string", key=["id"], compact_every=2
    )
    table.seed(
        create_local_relation(spark, [(1, "a"), (2, "b")], "id int, note string")
    )
    expected = {1: "a", 2: "b"}
    for key, note, deleted in [
        (1, None, False),
        (2, None, True),
        (3, "c", False),
        (2, "back", False),
        (3, "", True),
    ]:
        table.upsert(
            create_local_relation(
                spark, [(key, note, deleted)], "id int, note string, deleted boolean"
            )
        )
        expected = {
            k: v
            for k, v in (expected | {key: note}).items()
            if not (deleted and k == key)
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(
        table.read(only=create_local_relation(spark, [(2,), (9,)], "id int"))
    ) == [(2, "back")]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_keyed_table_read_avoids_shuffling_base_snapshot_and_pushes_down_key_filter(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, note string", key=["id"])
    table.seed(spark.range(100).withColumn("note", F.lit("old")))
    table.upsert(spark.range(3).withColumn("note", F.lit("new")))
    assert "hashpartitioning" not in get_query_plan(table.read(), capsys)
    assert "In(id, [2,3])" in get_query_plan(
        table.read(only=spark.range(2, 4, numPartitions=1)), capsys
    )


def test_batch_compaction_reduces_directories_scanned(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", merge_every=4)
    for batch in range(101):
        table.append(spark.range(batch, batch + 1, numPartitions=1), batch)
    assert collect_sorted_rows(table.read()) == [(batch, batch) for batch in range(101)]
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {
        "batch=0",
        "run=1to64",
        "run=65to80",
        "run=81to96",
        "run=97to100",
    }
    (tmp_path / "merged" / "run=1to64" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(batch, batch) for batch in range(101)]


def test_reversing_latest_transaction_prunes_other_month_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MERGE_EVERY", 2)
    ledger = transactions_table(
        spark,
        [(aid, ago(days), 9.0, "card") for aid in (1, 2) for days in (3, 50, 400)],
    )
    state = LedgerState(spark, str(tmp_path), CONFIG)
    state.seed(ledger)
    other_month_files = [
        path
        for path in tmp_path.glob("rows/batch=0/*/*.parquet")
        if path.parent.name != "month=202206"
    ]
    for path in other_month_files:
        path.write_text("Corrupted for the test, so that opening it fails.")
    feed = [
        (1, AS_OF, 1, ago(3), -9.0, "card"),
        (2, AS_OF, 2, ago(1), 4.0, "bill"),
        (3, AS_OF, 2, ago(1), 4.0, "bill"),
    ]
    for messages in (feed[:1], feed[:2], feed[1:]):
        state.apply(create_local_relation(spark, messages, FEED_SCHEMA))
    full_ledger = prepare_ledger(
        append_feed(ledger, create_local_relation(spark, feed, FEED_SCHEMA))
    )
    assert len(other_month_files) == 2 and collect_sorted_rows(
        state.totals(), "max_tdate"
    ) == [(ago(50),), (ago(3),)]
    assert_same_table(state.totals(), compute_account_totals(full_ledger, CONFIG))


@pytest.mark.parametrize(
    ("job", "first", "changed", "named"),
    [
        (
            LedgerState,
            CONFIG,
            replace(CONFIG, bonus_max_value=50),
            "bonus_max_value=20",
        ),
        (LedgerState, CONFIG, replace(CONFIG, repeats="keep_one"), "repeats=drop_all"),
        (
            BonusHunterMonitor,
            CONFIG,
            replace(CONFIG, withdrawal_types=("card",)),
            "withdrawal_types",
        ),
        (Reactivations, 60, 30, "min_days=60"),
        (
            ActivitySessions,
            timedelta(hours=1),
            timedelta(hours=2),
            "max_gap_seconds=3600",
        ),
    ],
)
def test_persisted_state_rejects_changed_settings(
    spark, tmp_path, job, first, changed, named
):
    job(spark, str(tmp_path), first)
    with pytest.raises(SettingsError, match=named):
        job(spark, str(tmp_path), changed)
    job(spark, str(tmp_path), first)


@pytest.mark.parametrize("failing_write", [1, 2])
def test_new_messages_retract_old_rows_and_clear_bonus_hunter_status(
    spark, tmp_path, failing_write
):
    accounts = accounts_table(spark, [(aid, ago(500), True) for aid in (1, 2, 3)])
    ledger = [(1, ago(400), 50.0, "card"), (1, ago(3), 3e30, "card")]
    ledger += [(2, ago(9), -20.0, "pixOut"), (3, ago(8), 5.0, "")]
    reversal = create_local_relation(
        spark, [(1, AS_OF, 1, ago(3), -3e30, "card")] * 2, FEED_SCHEMA
    )
    second_transaction = create_local_relation(
        spark, [(2, AS_OF, 2, ago(1), 80.0, "card")], FEED_SCHEMA
    )

    def load_state():
        return LedgerState(spark, str(tmp_path), CONFIG)

    load_state().seed(transactions_table(spark, ledger))
    with stops_at(BatchTable, "append", failing_write):
        load_state().apply(second_transaction)
    for messages in (reversal, second_transaction, second_transaction):
        load_state().apply(messages)
    features = select_features(
        build_account_state(accounts, load_state().totals(), CONFIG)
    )
    assert collect_sorted_rows(features) == [
        (1, 400, 0.002, 0.1),
        (2, 1, 0.004, 0.2),
        (3, 8, 0.002, 0.01),
    ]


@pytest.mark.parametrize("repeats", ["drop_all", "keep_one", "keep_all"])
def test_incremental_totals_match_full_recompute(spark, odd_wallet, tmp_path, repeats):
    wallet = Wallet(spark, odd_wallet)
    config = replace(CONFIG, repeats=repeats)
    feed = wallet.table("transaction_feed")
    state = LedgerState(spark, str(tmp_path), config)
    state.seed(wallet.transactions)
    state.apply(feed.filter("message_id >= 150"))
    state.apply(feed.filter("message_id < 200"))
    assert_same_table(
        state.totals(),
        compute_account_totals(
            prepare_ledger(append_feed(wallet.transactions, feed)), config
        ),
    )


def test_account_merge_handles_out_of_order_and_duplicate_changes(
    spark, odd_wallet, tmp_path
):
    wallet = Wallet(spark, odd_wallet)
    table = AccountTable(spark, str(tmp_path))
    table.seed(wallet.accounts)
    for predicate in (
        "change_id >= 100",
        "change_id < 40",
        "change_id BETWEEN 30 AND 110",
        "change_id < 40",
    ):
        table.merge(wallet.table("account_changes").filter(predicate))
    table.seed(wallet.accounts)
    assert_matches_sql(table.read(), updates.ACCOUNT_CHANGES_MERGE_SQL, odd_wallet)


def test_merging_segment_changes_is_idempotent(spark, tmp_path):
    unchanged_row = (1, 4, 4, 4, 12, "Hero!")
    old_rows = [
        unchanged_row,
        (2, 1, 1, 1, 3, "sleepy, unengaged"),
        (3, 0, 0, 0, 0, "stucked"),
    ]
    new_rows = [
        unchanged_row,
        (2, 2, 1, 1, 4, "sleepy, unengaged"),
        (4, 0, 0, 0, 1, "hibernated"),
    ]
    table = SegmentTable(spark, str(tmp_path))
    table.seed(create_local_relation(spark, old_rows, SEGMENTS_SCHEMA))
    changes = materialize(
        table.changes_to(create_local_relation(spark, new_rows, SEGMENTS_SCHEMA))
    )
    assert collect_sorted_rows(changes, "aid", "action") == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]
    for _ in range(2):
        table.merge(changes)
        assert collect_sorted_rows(table.read()) == new_rows


def test_resumed_backfill_recomputes_only_missing_and_uncommitted_dates(
    spark, odd_wallet, tmp_path
):
    wallet = Wallet(spark, odd_wallet)
    snapshot_history = SnapshotHistory(spark, str(tmp_path))
    days = [time.date() for time in MONTHLY_SNAPSHOT_TIMES]
    with stops_at(SnapshotHistory, "save", 2):
        snapshot_history.backfill(
            wallet.accounts,
            wallet.transactions,
            MONTHLY_SNAPSHOT_TIMES,
            ANALYSIS_CONFIG,
            dates_per_pass=5,
        )
    (tmp_path / "snapshots" / f"snapshot_date={days[1]}" / "_SUCCESS").unlink()
    assert snapshot_history.backfill(
        wallet.accounts, wallet.transactions, MONTHLY_SNAPSHOT_TIMES, ANALYSIS_CONFIG
    ) == [days[1], *days[5:]]
    assert (
        snapshot_history.backfill(
            wallet.accounts,
            wallet.transactions,
            MONTHLY_SNAPSHOT_TIMES,
            ANALYSIS_CONFIG,
        )
        == []
    )
    assert_matches_sql(
        snapshot_history.read(), history.RFV_MONTHLY_BACKFILL_SQL, odd_wallet
    )


def test_save_overwrites_only_target_partition_even_when_snapshot_is_empty(
    spark, tmp_path
):
    snapshot_history = SnapshotHistory(spark, str(tmp_path))
    empty_transactions = transactions_table(spark, [])
    for ids, times in (
        ([1], [ago(3), ago(2), ago(1)]),
        ([2], [ago(2)]),
        ([], [ago(1)]),
    ):
        accounts = accounts_table(spark, [(aid, ago(9), True) for aid in ids])
        snapshot_history.save(
            build_snapshots(accounts, empty_transactions, times, CONFIG)
        )
    assert collect_sorted_rows(snapshot_history.read(), "snapshot_date", "aid") == [
        (ago(3).date(), 1),
        (ago(2).date(), 2),
    ]
    assert len(snapshot_history.dates()) == 3


def test_backfill_resumed_on_corrected_input_removes_stale_rows(spark, tmp_path):
    snapshot_history = SnapshotHistory(spark, str(tmp_path))
    empty_transactions = transactions_table(spark, [])
    with stops_at(SharedPath, "touch", 1):
        snapshot_history.backfill(
            accounts_table(spark, [(1, ago(9), True)]),
            empty_transactions,
            [ago(5), ago(1)],
            CONFIG,
        )
    snapshot_history.backfill(
        accounts_table(spark, [(1, ago(3), True)]),
        empty_transactions,
        [ago(5), ago(1)],
        CONFIG,
    )
    assert collect_sorted_rows(snapshot_history.read(), "snapshot_date", "aid") == [
        (ago(1).date(), 1)
    ]
    assert len(snapshot_history.dates()) == 2


def test_snapshots_at_irregular_times_match_point_in_time_segmentations(
    spark, odd_wallet
):
    wallet = Wallet(spark, odd_wallet)
    times = [datetime(2022, 3, 13, 2, 30), datetime(2021, 2, 3)]
    snapshots_df = build_snapshots(
        wallet.accounts, wallet.transactions, times, ANALYSIS_CONFIG
    ).segments()
    for time in times:
        expected = segment_point_in_time(
            wallet.accounts, wallet.transactions, replace(ANALYSIS_CONFIG, as_of=time)
        )
        assert_same_table(
            snapshots_df.filter(F.col("snapshot_date") == time.date()).drop(
                "snapshot_date"
            ),
            expected.segments(),
        )


def test_incremental_segment_intervals_match_full_rebuild(spark, tmp_path):
    days = [date(2022, month, 1) for month in range(1, 6)]
    segment_sequences = {1: "aabba", 2: "a.aa.", 3: "....b", 4: "bbbbb"}
    rows = [
        (aid, day, group)
        for aid, sequence in segment_sequences.items()
        for day, group in zip(days, sequence)
        if group != "."
    ]
    snapshots_df = create_local_relation(
        spark, rows, "aid bigint, snapshot_date date, group string"
    )
    interval_history = SegmentIntervalHistory(spark, str(tmp_path))
    for day in [*days, days[-1]]:
        interval_history.merge(snapshots_df.filter(F.col("snapshot_date") == day), day)
    assert_same_table(
        interval_history.read(), build_segment_intervals(snapshots_df, days)
    )
    assert collect_sorted_rows(interval_history.read().filter("aid = 2")) == [
        (2, days[0], days[1], "a", 1),
        (2, days[2], days[4], "a", 2),
    ]
    with pytest.raises(ValueError, match="moved past"):
        interval_history.merge(snapshots_df, date(2022, 2, 15))


def test_saved_edges_round_trip_with_as_of_timestamp(spark, odd_wallet, tmp_path):
    edges = build_wallet_segmentation(spark, odd_wallet).edges
    frozen_edges.save_edges(spark, edges, AS_OF, str(tmp_path))
    assert frozen_edges.load_edges(spark, str(tmp_path)) == edges
    assert {
        row.as_of for row in spark.read.parquet(str(tmp_path / "edges")).collect()
    } == {AS_OF}


def test_audience_export_overwrites_previous_export(spark, tmp_path):
    for rows in ([(1, "sleepy, high"), (2, "sleepy, median")], [(3, "sleepy, high")]):
        exported = campaigns.export_audience(
            create_local_relation(spark, rows, "aid bigint, group string"),
            str(tmp_path),
        )
        assert collect_sorted_rows(exported) == rows
    (file,) = tmp_path.glob("audience/*/*.csv")
    assert (file.parent.name, file.read_text()) == ("group=sleepy, high", "aid\n3\n")
