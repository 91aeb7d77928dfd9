"""Tests comparing distributed quantiles and ranks with NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmill import RFVConfig
from segmill.operators.quantiles import estimated_quantiles, exact_quantiles
from segmill.operators.scoring import fit_quantile_edges, score_features

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.7, 0.999, 1.0]
RNG = np.random.default_rng(0)

DISTRIBUTIONS = {
    "long tail": RNG.lognormal(0, 4, 30_000),
    "both signs": np.append(RNG.normal(0, 1, 5_000), [0.0, -0.0] * 50),
    "mostly one value": np.append(np.full(9_000, 3.0), RNG.uniform(0, 6, 1_000)),
    "very narrow": 1e9 + RNG.uniform(0, 1e-3, 20_000),
    "neighbouring doubles under an outlier": np.append(
        1 + np.arange(2_000) * 2.0**-52, [1 + 1e-8, 1.004, 1e300]
    ),
    "tiny": RNG.uniform(0, 1e-310, 500),
    "one value": np.array([42.0]),
    "two values": np.array([1.0, 2.0]),
}
GROUPS = {"shape": [*DISTRIBUTIONS, "no values"]}


@pytest.fixture(scope="module")
def shapes(spark):
    names = [name for name, values in DISTRIBUTIONS.items() for _ in values]
    samples = np.concatenate(list(DISTRIBUTIONS.values())).tolist()
    return spark.createDataFrame(
        pa.table({"shape": [*names, "tiny", "no values"], "x": [*samples, None, None]})
    )


def test_exact_quantiles_match_numpy_on_edge_case_distributions(shapes):
    result = exact_quantiles(shapes, GROUPS, "x", PROBABILITIES)
    assert set(result) == {(name,) for name in DISTRIBUTIONS}
    for name, values in DISTRIBUTIONS.items():
        assert result[(name,)].count == len(values)
        np.testing.assert_array_max_ulp(
            list(result[(name,)].at.values()), np.quantile(values, PROBABILITIES), 2**13
        )


def test_exact_quantile_has_expected_rank(shapes):
    result = exact_quantiles(shapes, GROUPS, "x", [0.7])
    for name, values in DISTRIBUTIONS.items():
        lower_neighbour = np.sort(values)[7 * (len(values) - 1) // 10]
        assert (values <= result[(name,)].at[0.7]).sum() == (
            values <= lower_neighbour
        ).sum(), name


def compute_quantiles(spark, values, probabilities):
    df = spark.createDataFrame(pa.table({"all": [0] * len(values), "x": values}))
    return exact_quantiles(df, {"all": [0]}, "x", probabilities)[(0,)].at


def test_quantile_at_integer_rank_has_no_rounding_error(spark):
    assert 0.7 * 90 < 63
    assert compute_quantiles(spark, list(range(91)), [0.7]) == {0.7: 63}


def test_quantiles_ignore_nan_and_include_infinity(spark):
    assert compute_quantiles(spark, [1.0, 2.0, math.inf, math.nan], [0.5, 1.0]) == {
        0.5: 2,
        1.0: math.inf,
    }


def test_collects_only_requested_groups_for_high_cardinality_key(spark):
    result = exact_quantiles(
        spark.range(300_000).selectExpr("id", "id / 2 AS x"),
        {"id": [3, 8, -1]},
        "x",
        [0.5],
    )
    assert {group: quantiles.at for group, quantiles in result.items()} == {
        (3,): {0.5: 1.5},
        (8,): {0.5: 4},
    }


def test_estimated_quantiles_are_within_rank_error(shapes):
    result = estimated_quantiles(shapes, GROUPS, "x", PROBABILITIES, rank_error=0.01)
    for name, values in DISTRIBUTIONS.items():
        quantiles, count = result[(name,)].at, len(values)
        assert (quantiles[0], quantiles[1]) == (values.min(), values.max())
        for p, edge in quantiles.items():
            assert (values < edge).sum() <= (p + 0.01) * count + 1
            assert (values <= edge).sum() >= (p - 0.01) * count - 1


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-50, 5_000), min_size=8, max_size=60, unique=True),
    st.integers(0, 2),
)
def test_scores_match_pandas_qcut(spark, distinct_values, num_duplicates):
    values = pd.Series(distinct_values + distinct_values[:num_duplicates])
    features = pa.table(
        {
            "row": values.index,
            "recency": values,
            "mfrequency": values / 8,
            "mvalue": values * 1.5,
        }
    )
    features = spark.createDataFrame(features)
    edges = fit_quantile_edges(features, RFVConfig())
    scored = score_features(features, edges).orderBy("row").toArrow()
    assert (
        scored["r"].to_pylist()
        == pd.qcut(values, [0, 0.2, 0.5, 0.75, 1], labels=[4, 3, 2, 1]).tolist()
    )
    expected_fv_scores = pd.qcut(
        values, [0, 0.25, 0.5, 0.8, 1], labels=[1, 2, 3, 4]
    ).tolist()
    assert scored["f"].to_pylist() == scored["v"].to_pylist() == expected_fv_scores
