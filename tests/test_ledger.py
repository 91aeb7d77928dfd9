"""Tests for ledger operators and time arithmetic with settings the built-in queries don't use."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from segmill import RFVConfig
from segmill.functions import times
from segmill.operators.ledger import bonus_hunters, prepare_ledger, scoring_transactions
from segmill.plans.rescoring import score_trailing_window
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.tables import AS_OF, accounts_table, ago, transactions_table


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        (1, ago(1), -5.0, "pixOut"),
        (2, ago(1), 30.0, "atm"),
        (3, ago(2), 7.0, "card"),
        (None, ago(1), 1.0, "atm"),
    ]
    return prepare_ledger(
        transactions_table(
            spark, rows + [(3, None, value, None) for value in (9.0, -9.0, 9.0)]
        )
    )


@pytest.mark.parametrize(
    ("settings", "hunters"),
    [
        ({}, [(1, "pixOut")]),
        ({"withdrawal_types": ()}, []),
        ({"withdrawal_types": ("tedOut", "atm"), "bonus_max_value": 30}, [(2, "atm")]),
    ],
)
def test_bonus_hunter_detection_respects_config(ledger, settings, hunters):
    assert (
        collect_sorted_rows(
            bonus_hunters(ledger, RFVConfig(**settings)), "aid", "ttype"
        )
        == hunters
    )


@pytest.mark.parametrize(
    ("repeats", "copies"), [("drop_all", 0), ("keep_one", 1), ("keep_all", 3)]
)
def test_scoring_transactions_respect_deduplication_policy(ledger, repeats, copies):
    scoring_df = scoring_transactions(ledger, RFVConfig(repeats=repeats))
    assert collect_sorted_rows(scoring_df, "aid", "amount") == [
        (2, 30),
        (3, 7),
        *[(3, 9)] * copies,
    ]


def test_trailing_window_caps_tenure_and_detects_bonus_hunters_on_full_ledger(spark):
    accounts = accounts_table(
        spark, [(1, ago(400), True), (2, ago(4), True), (3, ago(400), True)]
    )
    rows = [
        (1, ago(10), 99.0, "card"),
        (1, ago(3), -5.0, "pixOut"),
        (2, ago(1), 8.0, "card"),
    ]
    rows += [(3, AS_OF, 5.0, "pixOut")]
    config = RFVConfig(as_of=AS_OF)
    scores = score_trailing_window(
        accounts, transactions_table(spark, rows), config, days=10
    )
    assert collect_sorted_rows(scores) == [
        (1, 3, 0.1, 0.5, 1, 1, 1),
        (2, 1, 0.25, 2.0, 4, 4, 4),
    ]


def test_time_arithmetic_matches_python_across_datetime_range(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2022, 3, 13, 2, 30),
        AS_OF,
        datetime.max,
    ]
    timestamp_col = F.col("moment")
    result_df = create_local_relation(
        spark, zip(timestamps), "moment timestamp_ntz"
    ).select(
        times.epoch_seconds(timestamp_col),
        times.interval_to_micros(times.elapsed(AS_OF, timestamp_col)),
        times.whole_days_between(timestamp_col, AS_OF),
        times.hour_start(timestamp_col).cast("string"),
    )
    assert collect_sorted_rows(result_df) == [
        (
            (timestamp - times.EPOCH) // timedelta(seconds=1),
            (timestamp - AS_OF) // timedelta(microseconds=1),
            (AS_OF - timestamp).days,
            str(timestamp.replace(minute=0, second=0, microsecond=0)),
        )
        for timestamp in timestamps
    ]
