"""Tests for the public RFVSegmenter API on a small dataset with hand-computed expected values."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from segmill import RFVConfig, RFVSegmenter, SchemaError, SettingsError, TiedEdgesError
from segmill.functions.scores import SEGMENT_ORDER
from segmill.operators import cohorts, features, ledger, scoring, segments, totals
from segmill.plans.segmentation import compute_account_features
from tests.compare import assert_same_table, collect_sorted_rows
from tests.tables import AS_OF, accounts_table, ago, transactions_table

CONFIG = RFVConfig(as_of=AS_OF)
KEEP_TIED_EDGES_CONFIG = replace(CONFIG, on_tied_edges="keep")

# aid: (transaction count, amount per transaction, r, f, v, group). Accounts 4, 9 and 16 fall exactly on a quantile edge.
SCORED_ACCOUNTS = {
    1: (16, 100, 4, 4, 4, "Hero!"),
    2: (2, 700, 4, 1, 4, "awaken, high"),
    3: (10, 5, 4, 3, 1, "awaken, median"),
    4: (1, 20.25, 4, 1, 1, "awaken, unengaged"),
    5: (15, 80, 3, 4, 4, "sleepy, high"),
    6: (3, 10, 3, 1, 1, "sleepy, unengaged"),
    7: (14, 30, 3, 4, 2, "sleepy, median"),
    8: (4, 15, 3, 1, 1, "sleepy, unengaged"),
    9: (13, 50, 2, 3, 3, "sleepy, median"),
    10: (5, 20, 2, 2, 2, "sleepy, unengaged"),
    11: (12, 60, 2, 3, 3, "sleepy, median"),
    12: (6, 25, 2, 2, 2, "sleepy, unengaged"),
    13: (11, 70, 1, 3, 3, "sleepy, median"),
    14: (7, 40, 1, 2, 2, "sleepy, unengaged"),
    15: (9, 90, 1, 3, 3, "sleepy, median"),
    16: (8, 120, 1, 2, 3, "sleepy, median"),
}
SCORED_ROWS = [
    (aid, r, f, v, r + f + v, group)
    for aid, (_, _, r, f, v, group) in SCORED_ACCOUNTS.items()
]
COHORT_ROWS = [
    (aid, 0, 0, 0, rfv, SEGMENT_ORDER[rfv])
    for aid, rfv in [
        (101, 1),
        (102, 0),
        (103, 0),
        (104, 2),
        (105, 0),
        (105, 1),
        (105, 2),
        (106, 1),
    ]
]


@pytest.fixture(scope="module")
def accounts(spark):
    statuses = (
        dict.fromkeys([*SCORED_ACCOUNTS, 101, 104, 107], True)
        | dict.fromkeys([102, 103, 105], False)
        | {110: None}
    )
    return accounts_table(
        spark,
        [
            *((aid, ago(100), status) for aid, status in statuses.items()),
            (109, None, True),
        ],
    )


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        (
            aid,
            ago(aid - 1 + n),
            float(amount if n % 3 else -amount),
            ("pixOut", "card", "pixIn")[n % 3],
        )
        for aid, (count, amount, *_) in SCORED_ACCOUNTS.items()
        for n in range(count)
    ]
    rows += [
        (aid, ago(days), 10.0, "card") for aid in (103, 108, 109) for days in (1, 2)
    ]
    rows += [
        (104, ago(1), -20.0, "pixOut"),
        (105, ago(1), -5.0, "tedOut"),
        (106, ago(1), 40.0, "card"),
    ]
    rows += [(107, ago(1), 30.0, "card"), (107, ago(1), -30.0, "card")]
    return transactions_table(spark, rows)


@pytest.fixture(scope="module")
def model(accounts, transactions):
    return RFVSegmenter(CONFIG).fit(accounts, transactions)


def test_quantile_edges(model):
    assert model.edges["r"].edges == (0, 3, 7.5, 11.25, 15)
    assert model.edges["f"].edges == pytest.approx((0.01, 0.0475, 0.085, 0.13, 0.16))
    assert model.edges["v"].edges == pytest.approx((0.2025, 0.9, 5.35, 9.6, 16))


def test_segments_are_sorted_by_account(model):
    assert [
        tuple(row) for row in model.segments().collect()
    ] == SCORED_ROWS + COHORT_ROWS


def test_summary(model):
    # customers, TPN, TPV, non-withdrawal count, volume by type (card, pixIn, pixOut, tedOut), feature means
    expected = [
        (2, 3, 25, 2, (20, 0, 0, 5), (None, None, None)),
        (2, 2, 45, 1, (40, 0, 0, 5), (None, None, None)),
        (2, 2, 25, 0, (0, 0, 20, 5), (None, None, None)),
        (5, 25, 620, 15, (195, 175, 250, 0), (9, 0.05, 1.24)),
        (6, 67, 4330, 43, (1500, 1280, 1550, 0), (65 / 6, 0.67 / 6, 43.3 / 6)),
        (1, 15, 1200, 10, (400, 400, 400, 0), (4, 0.15, 12)),
        (1, 1, 20.25, 0, (0, 0, 20.25, 0), (3, 0.01, 0.2025)),
        (1, 10, 50, 6, (15, 15, 20, 0), (2, 0.1, 0.5)),
        (1, 2, 1400, 1, (700, 0, 700, 0), (1, 0.02, 14)),
        (1, 16, 1600, 10, (500, 500, 600, 0), (0, 0.16, 16)),
    ]
    summary = model.summary()
    assert summary.columns[8:12] == [
        "cardTPVshare",
        "pixInTPVshare",
        "pixOutTPVshare",
        "tedOutTPVshare",
    ]
    for row, group, metrics in zip(
        summary.collect(), SEGMENT_ORDER, expected, strict=True
    ):
        customers, count, volume, non_withdrawals, type_volumes, means = metrics
        ratios = (
            volume / count,
            count / customers,
            volume / customers,
            non_withdrawals / count,
        )
        shares = (type_volume / volume for type_volume in type_volumes)
        assert tuple(row) == pytest.approx(
            (group, customers, count, volume, *ratios, *shares, *means)
        )


def test_composed_operators_match_model_segments(spark, accounts, transactions, model):
    ledger_df = ledger.prepare_ledger(transactions)
    activity_df = totals.summarise_account_activity(
        ledger.scoring_transactions(ledger_df, CONFIG), CONFIG.withdrawal_types
    )
    activated_df = features.attach_activation(
        activity_df, cohorts.get_active_accounts(accounts)
    )
    features_df = features.get_scorable_features(activated_df, AS_OF)
    scored_df = scoring.add_total_score(
        scoring.score_features(
            features_df, scoring.fit_quantile_edges(features_df, CONFIG)
        )
    )
    combined_df = cohorts.union_cohorts(
        scored_df,
        cohorts.get_blocked_accounts(accounts),
        cohorts.get_hibernated_accounts(accounts, ledger_df),
        ledger.bonus_hunters(ledger_df, CONFIG),
    )
    segments_df = segments.assign_segments(
        segments.add_segment_code(combined_df), segments.build_segment_lookup(spark)
    )
    assert segments.order_accounts(segments_df).collect() == model.segments().collect()


def test_results_ignore_signs_partitioning_column_order_and_id_width(
    accounts, transactions, model
):
    modified_df = transactions.select(
        "ttype", (-F.col("value")).alias("value"), "tdate", F.col("aid").cast("int")
    )
    refitted_model = RFVSegmenter(CONFIG).fit(
        accounts.repartition(3), modified_df.repartition(7)
    )
    for result, expected in zip(refitted_model.transform(), model.transform()):
        assert_same_table(result, expected)


def test_exclusive_cohorts_return_one_row_per_known_account(accounts, transactions):
    exclusive_model = RFVSegmenter(replace(CONFIG, exclusive=True)).fit(
        accounts, transactions
    )
    assert (
        collect_sorted_rows(exclusive_model.segments()) == SCORED_ROWS + COHORT_ROWS[:5]
    )


def test_unmapped_code_has_null_group_and_is_excluded_from_summary(
    accounts, transactions
):
    config = replace(
        CONFIG,
        mapping={0: "closed", 4149: "rich", 34411: "rich"},
        segment_order=("rich", "unused"),
    )
    custom_model = RFVSegmenter(config).fit(accounts, transactions)
    assert collect_sorted_rows(
        custom_model.segments().where("aid <= 2"), "aid", "group"
    ) == [(1, None), (2, "rich")]
    assert [row[:4] for row in custom_model.summary().collect()] == [
        ("rich", 2, 17, 2600),
        ("unused", 0, 0, 0),
    ]


def test_lookup_accepts_string_codes(spark, model):
    lookup = spark.sql(
        "SELECT * FROM VALUES ('0001', 'idle'), ('junk', 'never') AS t(code, `group`)"
    )
    assert collect_sorted_rows(model.segments(lookup).dropna(), "aid", "group") == [
        (101, "idle"),
        (105, "idle"),
        (106, "idle"),
    ]


@pytest.mark.parametrize(
    ("last_seen", "recency"),
    [
        (ago(hours=13), 0),
        (ago(1), 1),
        (ago(1, microseconds=-1), 1),
        (ago(1, seconds=-1), 0),
        (ago(seconds=-1), -1),
    ],
)
def test_recency_counts_whole_days_from_timestamp_truncated_to_seconds(
    spark, last_seen, recency
):
    accounts = accounts_table(spark, [(1, ago(10), True)])
    transactions = transactions_table(spark, [(1, last_seen, 50.0, "card")])
    assert collect_sorted_rows(
        compute_account_features(accounts, transactions, CONFIG)
    ) == [(1, recency, 0.1, 5.0)]


def test_accounts_under_a_day_old_are_not_scored(spark):
    accounts = accounts_table(
        spark, [(1, ago(hours=1), True), (2, ago(-3), True), (3, ago(1), True)]
    )
    transactions = transactions_table(
        spark, [(aid, AS_OF, 50.0, "card") for aid in (1, 2, 3)]
    )
    assert collect_sorted_rows(
        compute_account_features(accounts, transactions, CONFIG), "aid"
    ) == [(3,)]


def test_timezone_aware_timestamps_are_normalised_to_utc(spark):
    accounts = spark.sql(
        "SELECT 1 AS aid, TIMESTAMP '2022-06-21 12:00:00Z' AS adate, true AS status"
    )
    transactions = spark.sql(
        "SELECT 1 AS aid, TIMESTAMP '2022-06-30 12:00:01Z' AS tdate, 50F AS value, '' AS ttype"
    )
    config = RFVConfig(
        as_of=datetime(2022, 7, 1, 9, tzinfo=timezone(timedelta(hours=-3)))
    )
    assert collect_sorted_rows(
        compute_account_features(accounts, transactions, config)
    ) == [(1, 0, 0.1, 5.0)]


def test_as_of_defaults_to_fit_time(accounts, transactions):
    before = datetime.now(UTC).replace(tzinfo=None)
    assert (
        before
        <= RFVSegmenter().fit(accounts, transactions).config.as_of
        <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_tied_edges_raise_with_feature_name_unless_allowed(spark):
    accounts = accounts_table(
        spark, [(aid, ago(10 * aid), True) for aid in range(1, 9)]
    )
    transactions = transactions_table(
        spark, [(aid, AS_OF, 50.0, "card") for aid in range(1, 9)]
    )
    with pytest.raises(TiedEdgesError, match="recency") as exc_info:
        RFVSegmenter(CONFIG).fit(accounts, transactions)
    assert "mvalue" not in str(exc_info.value)
    assert {
        row.r
        for row in RFVSegmenter(KEEP_TIED_EDGES_CONFIG)
        .fit(accounts, transactions)
        .segments()
        .collect()
    } == {4}


def test_empty_transactions_produce_cohorts_and_zero_filled_summary(spark):
    accounts = accounts_table(spark, [(1, ago(5), True), (2, ago(5), False)])
    segments_df, summary_df = (
        RFVSegmenter(CONFIG).fit(accounts, transactions_table(spark, [])).transform()
    )
    assert collect_sorted_rows(segments_df, "aid", "group") == [
        (1, "hibernated"),
        (2, "stucked"),
    ]
    assert [tuple(row) for row in summary_df.collect()] == [
        (g, *[0] * 7, None, None, None) for g in SEGMENT_ORDER
    ]


def test_every_observed_type_gets_a_valid_share_column(spark, tmp_path):
    types = ["", "CARD", "a`b", "card", "card.refund", "card_2", None, None]
    transactions = transactions_table(
        spark, [(1, ago(n), 10.0, ttype) for n, ttype in enumerate(types)]
    )
    summary = (
        RFVSegmenter(KEEP_TIED_EDGES_CONFIG)
        .fit(accounts_table(spark, [(1, ago(50), True)]), transactions)
        .summary()
    )
    summary.write.parquet(str(tmp_path / "summary"))
    summary_row = (
        spark.read.parquet(str(tmp_path / "summary")).where("TPN > 0").first().asDict()
    )
    shares = {
        name.removesuffix("TPVshare"): share
        for name, share in summary_row.items()
        if name.endswith("TPVshare")
    }
    assert shares == dict.fromkeys(
        ["", "CARD", "a`b", "card_3", "card.refund", "card_2"], 1 / 8
    )
    assert (summary_row["TPN"], summary_row["TPV"], summary_row["notPixFrac"]) == (
        8,
        80,
        1,
    )


def test_invalid_ledger_schema_reports_all_errors(accounts, transactions):
    invalid_df = transactions.select(
        "aid", F.col("value").cast("double"), "ttype", "ttype", F.lit(1).alias("memo")
    )
    with pytest.raises(SchemaError) as exc_info:
        RFVSegmenter(CONFIG).fit(accounts, invalid_df)
    assert exc_info.value.faults == (
        "missing column 'tdate'",
        "column 'value' is double, not float",
        "column 'ttype' occurs 2 times",
        "extra column 'memo'",
    )


def test_rejects_accounts_with_string_status(accounts, transactions):
    with pytest.raises(SchemaError, match="'status' is string"):
        RFVSegmenter(CONFIG).fit(
            accounts.withColumn("status", F.lit("active")), transactions
        )


@pytest.mark.parametrize(
    "setting",
    [
        {"value_cuts": (0.5, 0.25, 0.8)},
        {"recency_cuts": (0.5, 1)},
        {"repeats": "some"},
        {"rank_error": -1},
        {"x": 1},
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(SettingsError):
        RFVConfig.from_settings(setting)


def test_from_settings_parses_json_values():
    settings = {
        "as_of": "2022-07-01T09:00-03:00",
        "withdrawal_types": ["pixOut"],
        "mapping": {"0001": "idle"},
    }
    assert RFVConfig.from_settings(settings) == replace(
        CONFIG, withdrawal_types=("pixOut",), mapping={1: "idle"}
    )


def test_pandas_on_spark_input_returns_same_segments_as_pandas_on_spark_frames(
    spark, accounts, transactions
):
    max_bigint = 2**63 - 1
    df = transactions.union(
        transactions_table(
            spark, [(max_bigint, ago(1), float("nan"), None), (None, None, 1.0, "a")]
        )
    )
    indexed_psdf = df.withColumn(
        "label", F.monotonically_increasing_id() % 2
    ).pandas_api(index_col="label")
    segments_psdf, summary_psdf = (
        RFVSegmenter(CONFIG).fit(accounts, indexed_psdf).transform()
    )
    assert collect_sorted_rows(segments_psdf.to_spark()) == [
        *SCORED_ROWS,
        *COHORT_ROWS,
        (max_bigint, 0, 0, 0, 1, "hibernated"),
    ]
    assert tuple(summary_psdf["group"].to_list()) == SEGMENT_ORDER
    assert indexed_psdf["value"].min() < 0
    with pytest.raises(SchemaError, match="missing column 'aid'"):
        RFVSegmenter(CONFIG).fit(accounts.pandas_api(), df.pandas_api(index_col="aid"))
