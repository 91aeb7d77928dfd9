"""Tests for the ML models against brute-force references and held-out outcomes."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmill.functions.times import instant
from segmill.learning import alive, clusters, lookalikes, outlook, tiers
from segmill.queries import marketing
from segmill.queries import rules_sql as sql
from segmill.queries.extract import BACKTEST_CUTOFF, STANDARD_TRANSACTION_TYPES
from segmill.sources.scratch import create_local_relation
from segmill.sources.tables import Wallet
from tests.compare import connect_duckdb, collect_sorted_rows

FEATURES_SCHEMA = "aid bigint, recency bigint, mfrequency double, mvalue double"
BACKTEST_SQL = f"""
SELECT aid, floor((epoch({sql.BACKTEST_CUT}) - epoch(max(tdate) FILTER (seen))) / 86400) AS recency,
    count(*) FILTER (past) > 0 AS recent, count(*) FILTER (later) = 0 AS churned,
    coalesce(sum(amount) FILTER (past), 0) AS past_volume, coalesce(sum(amount) FILTER (later), 0) AS actual_volume
FROM wallet_accounts JOIN (
    SELECT *, abs(value)::DOUBLE AS amount, tdate <= {sql.BACKTEST_CUT} AS seen,
        seen AND tdate > {sql.BACKTEST_CUT} - INTERVAL 90 DAY AS past, NOT seen AND tdate <= {sql.COPIED_AT} AS later
    FROM wallet_transactions) USING (aid)
WHERE status GROUP BY aid HAVING bool_or(seen) ORDER BY aid
"""


@pytest.fixture(params=["odd_wallet", "sample_wallet"])
def folder(request):
    return request.getfixturevalue(request.param)


def frame(df, sort_key="aid"):
    return df.toArrow().to_pandas().sort_values(sort_key, ignore_index=True)


def assert_same_columns(actual, expected, columns):
    expected = expected.reset_index(drop=True)
    pd.testing.assert_frame_equal(
        actual[columns], expected[columns], check_dtype=False, rtol=1e-9
    )


def auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def log_transform_features(features):
    return np.log(
        1
        + np.column_stack(
            [features.recency.clip(0), 30 * features.mfrequency, 30 * features.mvalue]
        )
    )


def reference_kmeans(raw, x):
    centroids = np.quantile(x, [0.125, 0.375, 0.625, 0.875])
    for _ in range(20):
        labels = np.abs(x[:, None] - centroids).argmin(axis=1)
        centroids = np.array(
            [x[labels == n].mean() if n in labels else centroids[n] for n in range(4)]
        )
    return [
        (
            centroids[n],
            (labels == n).sum(),
            raw[labels == n].min(),
            raw[labels == n].max(),
        )
        for n in range(4)
    ]


def test_natural_breaks_assign_constant_values_to_lowest_bin(spark):
    features = create_local_relation(
        spark, [(aid, 6, 0.1, 0.7) for aid in range(49)], FEATURES_SCHEMA
    )
    bins = clusters.fit_natural_breaks(features).where("metric = 'r'")
    assert collect_sorted_rows(bins, "bin", "accounts", "low") == [
        (1, 49, 6),
        (2, 0, None),
        (3, 0, None),
        (4, 0, None),
    ]


def test_saved_cluster_model_assigns_new_accounts_after_single_point_fit(
    spark, tmp_path
):
    clusters.fit_clusters(
        create_local_relation(spark, [(1, 3, 0.1, 2.0)], FEATURES_SCHEMA), str(tmp_path)
    )
    new_features = create_local_relation(spark, [(2, -4, 5.0, 0.0)], FEATURES_SCHEMA)
    assert collect_sorted_rows(
        clusters.assign_clusters(new_features, str(tmp_path)), "aid", "cluster"
    ) == [(2, 0)]


@pytest.mark.parametrize(
    ("forecast", "column"),
    [(outlook.churn_risk, "risk"), (outlook.future_value, "predicted_volume")],
)
def test_forecasts_do_not_leak_data_after_cutoff(
    spark, odd_wallet, tmp_path, forecast, column
):
    wallet = Wallet(spark, odd_wallet)
    ledgers = (
        wallet.transactions,
        wallet.transactions.where(F.col("tdate") <= instant(BACKTEST_CUTOFF)),
    )
    full_result, truncated_result = (
        frame(forecast(wallet.accounts, ledger, BACKTEST_CUTOFF, str(tmp_path)))
        for ledger in ledgers
    )
    np.testing.assert_allclose(full_result[column], truncated_result[column], rtol=1e-4)


def mean_log_likelihood(histories, r, alpha, a, b):
    """Compute the mean BG/NBD log-likelihood using the formula from the paper."""
    lgamma = np.vectorize(math.lgamma)
    x, t_x, age = (histories[name].to_numpy(float) for name in ("x", "t_x", "age"))
    common_term = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    common_term += lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    dropout_term = np.where(
        x > 0,
        np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + t_x),
        -np.inf,
    )
    return (
        common_term + np.logaddexp(-(r + x) * np.log(alpha + age), dropout_term)
    ).mean()


def test_alive_model_recovers_simulation_parameters(spark):
    rng = np.random.default_rng(1)
    num_accounts = 20_000
    age = 400
    purchase_times = (
        rng.exponential(1, (num_accounts, 400)).cumsum(axis=1)
        / rng.gamma(0.8, 1 / 40, num_accounts)[:, None]
    )
    is_observed = (purchase_times <= age) & (
        np.arange(400) < rng.geometric(rng.beta(0.9, 4, num_accounts))[:, None]
    )
    histories = pa.table(
        {
            "x": is_observed.sum(axis=1),
            "t_x": np.rint((purchase_times * is_observed).max(axis=1)),
            "age": [age] * num_accounts,
        }
    )
    model = alive.fit_alive_model(spark.createDataFrame(histories))
    assert (model.r, model.alpha, model.a, model.b) == pytest.approx(
        (0.8, 40, 0.9, 4), rel=0.15
    )


def test_alive_model_handles_zero_and_extreme_repeat_counts(spark):
    schema = "x bigint, t_x bigint, age bigint"
    model = alive.fit_alive_model(
        create_local_relation(spark, [(0, 0, 10), (0, 0, 300)], schema)
    )
    assert all(
        0 < value < math.inf for value in (model.r, model.alpha, model.a, model.b)
    )
    extreme_histories = create_local_relation(
        spark, [(0, 0, 700), (100_000, 5, 700)], schema
    )
    assert collect_sorted_rows(
        extreme_histories.select(alive.AliveModel(0.5, 3.0, 0.8, 2.0).p_alive())
    ) == [(0.0,), (1.0,)]


def test_alive_model_raises_when_not_converged(spark):
    histories = create_local_relation(
        spark,
        [(0, 0, 10), (5, 30, 300), (9, 280, 300)],
        "x bigint, t_x bigint, age bigint",
    )
    with pytest.raises(alive.NotConvergedError, match="after 1 passes"):
        alive.fit_alive_model(histories, max_passes=1)


def test_optimal_classes_match_brute_force():
    rng = np.random.default_rng(2)
    values = np.sort(rng.normal(size=7))
    weights = rng.integers(1, 50, 7)

    def loss(labels):
        means = np.bincount(labels, weights * values) / np.maximum(
            np.bincount(labels, weights), 1
        )
        return weights @ (values - means[list(labels)]) ** 2

    assert loss(tiers.find_optimal_classes(values, weights, 3)) == pytest.approx(
        min(map(loss, product(range(3), repeat=7)))
    )
    assert tiers.find_optimal_classes([1.0, 2.0], [5, 5], 7) == [1, 2]


def test_lookalikes_have_high_nearest_neighbour_recall(spark, sample_wallet):
    shares = ", ".join(
        f"count(*) FILTER (ttype = '{ttype}') / count(*)"
        for ttype in STANDARD_TRANSACTION_TYPES
    )
    accounts = connect_duckdb(sample_wallet).sql(
        f"""{sql.CURRENT_RULES} SELECT aid, rfv = 12 AS hero, [{shares}, log10(1 + avg(amount))] AS profile
        FROM scored JOIN ledger USING (aid) ANTI JOIN house_accounts USING (aid) GROUP BY aid, rfv"""
    )
    accounts = accounts.df().set_index("aid")
    candidates = accounts[~accounts.hero]
    actual = (
        marketing.hero_lookalikes(spark, sample_wallet).toPandas().sort_values("place")
    )
    assert actual.groupby("hero_aid").aid.nunique().to_dict() == dict.fromkeys(
        accounts.index[accounts.hero], 10
    )
    num_hits = 0
    for hero_aid, neighbours in actual.groupby("hero_aid"):
        distances = pd.Series(
            np.linalg.norm(
                np.stack(candidates.profile) - accounts.profile[hero_aid], axis=1
            ),
            candidates.index,
        )
        assert neighbours.distance.is_monotonic_increasing and np.allclose(
            neighbours.distance, distances[neighbours.aid]
        )
        num_hits += (neighbours.distance <= distances.nsmallest(10).max() + 1e-6).sum()
    assert num_hits >= 0.95 * len(actual)


def test_identical_profiles_split_across_tasks_break_ties_by_id(spark):
    profiles = spark.range(60).selectExpr("id AS aid", "array(1d, 0d) AS profile")
    neighbours = lookalikes.find_nearest_profiles(
        profiles.where("aid < 20"), profiles.where("aid >= 20"), 2, rows_per_task=3
    )
    assert collect_sorted_rows(neighbours) == [
        (aid, rank, 19 + rank, 0) for aid in range(20) for rank in (1, 2)
    ]
