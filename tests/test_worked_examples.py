"""Test reports and analyses against hand-calculated results on small wallet datasets."""

from dataclasses import replace
from datetime import date
from math import log

import pytest

from segmill import RFVConfig
from segmill.operators.scoring import Bins, score_features_by
from segmill.plans import (
    breakdowns,
    campaigns,
    forecast,
    lookups,
    movement,
    quality,
    rescoring,
    signups,
    what_if,
)
from segmill.plans.blocks import summarise_blocked_activity
from segmill.plans.lifecycle import (
    compute_inactivity_survival_curves,
    compute_volume_bridge,
)
from segmill.plans.rhythm import compute_transaction_gaps
from segmill.plans.segmentation import segment_accounts
from segmill.plans.snapshots import Snapshots, build_snapshots
from segmill.sources.mapped import LedgerMapping
from segmill.sources.scratch import create_local_relation
from tests.compare import assert_rows
from tests.tables import AS_OF, accounts_table, ago, transactions_table

CONFIG = RFVConfig(as_of=AS_OF, on_tied_edges="keep")
HERO = "Hero!"
MEDIAN = "sleepy, median"
IDLE = "sleepy, unengaged"
MARCH, APRIL, MAY, JUNE, JULY = (date(2022, month, 1) for month in range(3, 8))
HISTORY_SCHEMA = (
    "entry_id long, aid long, effective_at timestamp_ntz, status boolean, reason string"
)

# Account n paid 100 by card on n consecutive days, so at 100 days of tenure its daily frequency is n / 100 and its
# daily value is n. The bin edges are 8.2, 20 and 30 days for recency, and 2, 3 and 4.2 for daily value.
# Account 6 is blocked, and account 7 has no transactions.
RECENCY = {1: 40, 2: 30, 3: 20, 4: 10, 5: 1}
LEDGER = [
    (aid, ago(days + n), 100.0, "card")
    for aid, days in RECENCY.items()
    for n in range(aid)
]
LEDGER += [(6, ago(2), -10.0, "bill"), (6, ago(3), 30.0, "bill")]


@pytest.fixture(scope="module")
def accounts(spark):
    return accounts_table(
        spark, [*((aid, ago(100), aid < 6) for aid in range(1, 7)), (7, ago(10), True)]
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return transactions_table(spark, LEDGER)


@pytest.fixture(scope="module")
def today(accounts, ledger):
    return segment_accounts(accounts, ledger, CONFIG)


@pytest.fixture(scope="module")
def two_months(spark):
    """Build two monthly snapshots of five accounts.

    One of two HERO accounts moves to IDLE, three accounts stay IDLE, and the value bin edges rise above
    account 5's unchanged value.
    """
    idle = (40, 1.0, 1.0)
    june_features = [(5, 4.0, 4.0), (5, 4.0, 4.0), idle, idle, (40, 1.0, 1.5)]
    july_features = [(5, 4.0, 6.0), idle, idle, idle, (40, 1.0, 1.5)]
    rows = [(aid, 0, JUNE, 0, 0.0, *rfv) for aid, rfv in enumerate(june_features, 1)]
    rows += [
        (aid, 1, JULY, 2, {1: 300.0, 2: 100.0}.get(aid, 10.0), *rfv)
        for aid, rfv in enumerate(july_features, 1)
    ]
    features_df = create_local_relation(
        spark,
        [(*row, False, False, False) for row in rows],
        "aid long, snapshot int, snapshot_date date, period_TPN long, period_TPV double, "
        "recency long, mfrequency double, mvalue double, blocked boolean, hibernated boolean, bonus_hunter boolean",
    )

    def make_bins(*inner_edges: float) -> Bins:
        return Bins(5, (), (0.0, *inner_edges, 99.0))

    june_bins = {
        "r": make_bins(10.0, 20.0, 30.0),
        "f": make_bins(1.0, 2.0, 3.0),
        "v": make_bins(1.0, 2.0, 3.0),
    }
    edges = {0: june_bins, 1: june_bins | {"v": make_bins(2.0, 3.0, 5.0)}}
    return Snapshots(
        score_features_by(features_df, "snapshot", edges),
        CONFIG,
        (ago(30), AS_OF),
        edges,
    )


def test_gini_median_and_top_shares(today):
    # The IDLE accounts have volumes of 100, 200 and 300. Their pairwise differences sum to 400, so the Gini
    # coefficient is 400 / (3 * 600) = 2 / 9.
    concentration = breakdowns.compute_value_concentration(today).filter(
        f"group IN ('{HERO}', '{IDLE}')"
    )
    assert_rows(
        concentration,
        [(HERO, 1, 500, 500, 1, 1, 0), (IDLE, 3, 600, 200, 0.5, 0.5, 2 / 9)],
    )
    top_accounts = breakdowns.get_top_accounts(today, places=2).filter(
        f"group = '{IDLE}'"
    )
    assert_rows(
        top_accounts, [(IDLE, 1, 3, 3, 300, 1 / 2), (IDLE, 2, 2, 2, 200, 1 / 3)]
    )


def test_cube_subtotals_count_distinct_customers(accounts, ledger):
    cube = breakdowns.build_month_type_cube(accounts, ledger, CONFIG)
    assert_rows(
        cube.filter("int(by_group) + int(by_month) + int(by_ttype) <= 1").drop(
            "by_group", "by_month", "by_ttype"
        ),
        [
            (None, None, None, 6, 17, 1540),
            (None, None, "bill", 1, 2, 40),
            (None, None, "card", 5, 15, 1500),
            (None, MAY, None, 2, 2, 200),
            (None, JUNE, None, 5, 15, 1340),
            (HERO, None, None, 1, 5, 500),
            (MEDIAN, None, None, 1, 4, 400),
            (IDLE, None, None, 3, 6, 600),
            ("stucked", None, None, 1, 2, 40),
        ],
    )


def test_migration_and_trend(two_months):
    expected_transitions = [
        (JULY, HERO, HERO, 1, 0.5),
        (JULY, HERO, IDLE, 1, 0.5),
        (JULY, IDLE, IDLE, 3, 1),
    ]
    assert_rows(movement.compute_migration_matrix(two_months), expected_transitions)
    trend = movement.compute_segment_trend(two_months).filter("TPN > 0")
    assert_rows(
        trend, [(JULY, HERO, 1, 1, 2, 300, 150), (JULY, IDLE, 4, 4, 8, 130, 16.25)]
    )


def test_population_stability_index(two_months):
    # One of five accounts moves from the top bin to the bottom bin. A bin's smoothed share is (count + 0.5) / 7.
    rf_psi = (log(2.5 / 1.5) + log(4.5 / 3.5)) / 7
    v_psi = (log(2.5 / 1.5) + log(3.5 / 2.5)) / 7
    drift = movement.compute_edge_drift(two_months).select(
        "snapshot_date", "metric", "psi"
    )
    june_rows = [(JUNE, metric, None) for metric in "frv"]
    assert_rows(
        drift,
        [*june_rows, (JULY, "f", rf_psi), (JULY, "r", rf_psi), (JULY, "v", v_psi)],
    )


def test_edge_drift_alone_can_lower_score(two_months):
    expected_causes = [
        (JULY, "f", 5, 0, 1, 0),
        (JULY, "r", 5, 0, 1, 0),
        (JULY, "v", 5, 0, 2, 1),
    ]
    assert_rows(movement.attribute_score_changes(two_months), expected_causes)


def test_markov_forecast_and_lifetime_value(two_months):
    projected = forecast.forecast_segment_sizes(two_months, months=2).filter(
        "expected_accounts > 0"
    )
    expected_sizes = [
        (0, HERO, 1),
        (0, IDLE, 4),
        (1, HERO, 0.5),
        (1, IDLE, 4.5),
        (2, HERO, 0.25),
        (2, IDLE, 4.75),
    ]
    assert_rows(projected, expected_sizes)
    # Lifetime value is 10 / (1 - 1/2) = 20 for IDLE, and solves x = 200 + (x + 20) / 4 for HERO.
    lifetime_value = forecast.estimate_lifetime_value(two_months, discount=0.5).filter(
        "moves > 0"
    )
    assert_rows(lifetime_value, [(HERO, 2, 200, 820 / 3), (IDLE, 3, 10, 20)])


def test_winback_audience(spark, today, two_months):
    audience = campaigns.build_winback_audience(
        today, two_months, create_local_relation(spark, [(1,)], "aid long")
    )
    assert_rows(audience, [(2, IDLE, 30, 2, JUNE, 1)])


def test_score_headroom(today):
    assert_rows(
        campaigns.compute_score_headroom(today),
        [
            (1, IDLE, 1, 1, 1, None, 2, 100),
            (2, IDLE, 2, 1, 1, 1, 1, 0),
            (3, IDLE, 3, 2, 2, 1, 1, 0),
            (4, MEDIAN, 3, 3, 3, 11, 1, 20),
            (5, HERO, 4, 4, 4, 8, None, None),
        ],
    )


def test_holdout_is_stratified_by_segment(today):
    assert_rows(
        campaigns.assign_holdout(today, "spring", share=1 / 3)
        .filter("control")
        .select("group"),
        [(IDLE,)],
    )


def test_segment_backtest(spark, today):
    future_rows = [
        (1, AS_OF, 7.0, "card"),
        (2, ago(-1), 8.0, "card"),
        (3, ago(-5), -30.0, "card"),
        (3, ago(-6), 9.0, "card"),
    ]
    outcomes = campaigns.backtest_segments(
        today, transactions_table(spark, future_rows), ago(-5)
    )
    assert_rows(outcomes.filter("returned > 0"), [(IDLE, 3, 2, 2 / 3, 2, 38, 8)])


def test_quality_report(spark, accounts):
    rows = [
        (1, ago(1), 5.0, "card"),
        (1, ago(1), -5.0, "card"),
        (None, ago(2), None, None),
        (9, ago(3), 0.0, "Card"),
    ]
    rows += [
        (7, ago(11), 1.0, "card"),
        (1, ago(-1), 1.0, "card"),
        (1, None, 1.0, "card"),
    ]
    assert_rows(
        quality.build_quality_report(
            accounts, transactions_table(spark, rows), AS_OF, ["card"]
        ),
        [
            (None, 1, *[0] * 9),
            (JUNE, 5, 1, 1, 1, 1, 1, 1, 0, 1, 2),
            (JULY, 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        ],
    )


def test_signup_cohorts(today, accounts, ledger):
    by_month = signups.count_segments_by_signup_month(today).filter(
        f"group IN ('{IDLE}', 'hibernated')"
    )
    assert_rows(
        by_month, [(MARCH, IDLE, 3, 1 / 2, 7 / 6), (JUNE, "hibernated", 1, 1, 7)]
    )
    retention = signups.compute_signup_retention(accounts, ledger, AS_OF)
    assert_rows(
        retention, [(MARCH, 2, 6, 2, 2 / 6, 200), (MARCH, 3, 6, 5, 5 / 6, 1340)]
    )


def test_lower_value_quantiles_promote_three_accounts(accounts, ledger):
    variants = {"now": CONFIG, "low": replace(CONFIG, value_cuts=(0.1, 0.2, 0.3))}
    changed_segments = what_if.run_settings_sweep(accounts, ledger, variants).filter(
        "gained + lost > 0"
    )
    assert_rows(
        changed_segments,
        [
            ("low", "sleepy, high", 2, 2, 0),
            ("low", MEDIAN, 1, 1, 1),
            ("low", IDLE, 1, 0, 2),
        ],
    )


def test_lookup_audit_and_summary_with_invalid_entries(spark, today):
    entries = [
        (44412, "top"),
        (3339, "top"),
        (1113, "a"),
        (1113, "b"),
        (7, "x"),
        (0, ""),
        (1, "a"),
        (1, "a"),
    ]
    lookup_df = create_local_relation(
        spark,
        [("s", *entry) for entry in entries],
        "scheme string, code long, label string",
    )
    assert_rows(
        lookups.audit_lookups(today, lookup_df)
        .filter("entries + accounts > 0")
        .drop("scheme"),
        [
            *(
                (0, "no label", 1, 1),
                (1, "repeated", 2, 1),
                (7, "impossible", 1, 0),
                (1113, "conflict", 2, 1),
            ),
            *((2114, "missing", 0, 1), (3227, "missing", 0, 1)),
        ],
    )
    top_summary = lookups.summarize_by_scheme(today, lookup_df).filter("group = 'top'")
    assert_rows(top_summary, [("s", "top", 2, 9, 900, 100, 4.5, 450, 1)])


def test_median_gaps(spark):
    days_ago = {1: (10, 9, 7, 1, 1), 2: (30, 29, 27), 3: (5, 4, -1)}
    df = transactions_table(
        spark,
        [
            (aid, ago(day), 1.0, "card")
            for aid, days in days_ago.items()
            for day in days
        ],
    )
    assert_rows(
        compute_transaction_gaps(df, AS_OF),
        [(1, 3, 48, 144, 24, False), (2, 2, 36, 48, 648, True)],
    )


def test_transaction_types_are_scored_independently(spark, accounts):
    df = transactions_table(
        spark, [*LEDGER, (1, ago(2), 900.0, "bill"), (2, ago(3), 100.0, "bill")]
    )
    assert_rows(
        rescoring.score_by_type(accounts, df, CONFIG).filter(
            "aid = 1 OR ttype = 'bill'"
        ),
        [
            ("bill", 1, 2, 0.01, 9, 4, 1, 4),
            ("bill", 2, 3, 0.01, 1, 1, 1, 1),
            ("card", 1, 40, 0.01, 1, 1, 1, 1),
        ],
    )


def test_customer_tenure_starts_at_first_order(spark):
    orders = transactions_table(
        spark,
        [(1, ago(10), 100.0, "a"), (2, ago(20), 300.0, "a"), (2, ago(2), 300.0, "a")],
    )
    segmentation = rescoring.segment_orders(
        spark.range(1, 4), "id", orders, LedgerMapping(*orders.columns), CONFIG
    )
    assert_rows(segmentation.features(), [(1, 10, 0.1, 10), (2, 2, 0.1, 30)])
    assert_rows(
        segmentation.segments().select("aid", "group"),
        [(1, IDLE), (2, "awaken, high"), (3, "hibernated")],
    )


def test_event_log_scoring_skips_bonus_hunter_detection(spark):
    events = transactions_table(
        spark,
        [(1, ago(3), 5.0, "pixOut"), (2, ago(2), 50.0, "a"), (3, ago(1), 90.0, "a")],
    )
    scores = rescoring.score_event_log(events, LedgerMapping(*events.columns), CONFIG)
    assert_rows(
        scores.select("aid", "r", "f", "v", "tied"),
        [(1, 1, 1, 1, ""), (2, 3, 2, 2, ""), (3, 4, 4, 4, "")],
    )


def test_volume_bridge(spark):
    rows = [
        (1, ago(100), 10.0),
        (1, ago(40), -4.0),
        (1, ago(5), 9.0),
        (2, ago(45), 7.0),
        (2, AS_OF, 99.0),
    ]
    assert_rows(
        compute_volume_bridge(
            transactions_table(spark, [(*row, "card") for row in rows]), JULY
        ),
        [
            *(
                (MARCH, "new", 1, 10, 0),
                (APRIL, "lapsed", 1, 0, 10),
                (MAY, "new", 1, 7, 0),
                (MAY, "returned", 1, 4, 0),
            ),
            *((JUNE, "lapsed", 1, 0, 7), (JUNE, "retained", 1, 5, 0)),
        ],
    )


def test_ongoing_inactivity_periods_are_right_censored(spark):
    days_ago = {1: (30, 30, 28), 2: (30, 25), 3: (4,), 4: (30,)}
    df = transactions_table(
        spark,
        [
            (aid, ago(day), 1.0, "card")
            for aid, days in days_ago.items()
            for day in days
        ],
    )
    assert_rows(
        compute_inactivity_survival_curves(df, JULY),
        [("first", 2, 4, 1, 3 / 4), ("first", 5, 2, 1, 3 / 8)],
    )


def test_blocked_period_is_start_inclusive_and_end_exclusive(spark, ledger):
    entries = [
        (ago(4), True, "slip"),
        (ago(4), False, "fraud"),
        (ago(3), False, "again"),
        (ago(2), None, "review"),
    ]
    entries += [(ago(0.5), False, "open"), (ago(-1), True, "not yet")]
    history = create_local_relation(
        spark, [(n, 5, *entry) for n, entry in enumerate(entries)], HISTORY_SCHEMA
    )
    assert_rows(
        summarise_blocked_activity(
            history, ledger, replace(CONFIG, withdrawal_types=("card",))
        ),
        [
            (5, ago(4), ago(2), "fraud", 2, 200, 200, ago(2)),
            (5, ago(0.5), None, "open", 0, 0, 0, None),
        ],
    )


def test_snapshots_use_point_in_time_account_status(spark, accounts, ledger):
    entries = [
        (1, 5, ago(20), False, ""),
        (2, 5, ago(10), None, ""),
        (3, 99, ago(20), False, ""),
    ]
    history = create_local_relation(spark, entries, HISTORY_SCHEMA)
    members = build_snapshots(
        accounts, ledger, [ago(21), ago(20), ago(10)], CONFIG, history
    ).members()
    assert_rows(
        members.filter("aid IN (5, 99)").select("snapshot", "group"),
        [(0, "hibernated"), (1, "stucked")],
    )
