"""Tests comparing each query with its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest

from segmill import scratch_scope
from segmill.operators import joins
from segmill.queries.index import discover_queries, get_reference_sql
from tests.compare import assert_matches_sql
from tests.tables import LARGE_PLAN_SETTINGS, LARGE_PROBE_FRACTION

QUERIES = discover_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if get_reference_sql(query))
WITHOUT_SQL = sorted(set(QUERIES) - set(WITH_SQL))

CORE_QUERIES = [
    "rfv_features",
    "rfv_quantile_edges",
    "rfv_segments",
    "rfv_summary",
    "rfv_monthly_backfill",
]

# These queries choose between a broadcast and a salted join, or propagate values across partitions of sorted rows.
SIZE_DEPENDENT_QUERIES = [
    "blocked_spell_activity",
    "label_transactions",
    "raw_accounts_rfv_segments",
    "rfv_account_profiles",
    "rfv_incremental_refresh",
    "rfv_scores_by_type",
    "rfv_segments_custom",
    "scoring_transactions",
    "sole_transactions",
    "segment_month_type_cube",
    "segment_value_concentration",
    "transaction_quality_report",
]

# These queries fit parameters to the accounts or persist state, so they need coverage on empty input.
FITTED_OR_PERSISTED_QUERIES = [
    "rfv_edge_drift",
    "rfv_monthly_backfill",
    "rfv_persist",
    "rfv_scores_frozen_edges",
    "rfv_settings_sweep",
    "segment_code_grid",
    "segment_lifetime_value",
    "stream_rfv_segments",
    "winback_audience_export",
]

CASES = [
    *((name, "odd") for name in WITH_SQL),
    *((name, "realistic") for name in CORE_QUERIES),
    *((name, "odd, planned as if large") for name in SIZE_DEPENDENT_QUERIES),
    *((name, "empty") for name in FITTED_OR_PERSISTED_QUERIES + WITHOUT_SQL),
]


def check(name, session, folder):
    query = QUERIES[name]
    with scratch_scope():
        if get_reference_sql(query):
            assert_matches_sql(query(session, folder), get_reference_sql(query), folder)
        else:
            assert query(session, folder).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, odd_wallet, sample_wallet, empty_wallet):
    """Run the selected cases concurrently, since single-threaded query planning dominates on small tables."""
    large_plan_session = spark.newSession()
    for key, value in LARGE_PLAN_SETTINGS.items():
        large_plan_session.conf.set(key, value)
    inputs = {
        "odd": (spark, odd_wallet),
        "realistic": (spark, sample_wallet),
        "odd, planned as if large": (large_plan_session, odd_wallet),
        "empty": (spark, empty_wallet),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with patch.object(
        joins, "PROBE_FRACTION", LARGE_PROBE_FRACTION
    ), ThreadPoolExecutor(5) as pool:
        yield {
            (name, dataset): pool.submit(check, name, *inputs[dataset])
            for name, dataset in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=" on ".join)
def test_query(checks, case):
    checks[case].result()


def test_assert_matches_sql_detects_mismatch(spark, odd_wallet):
    query = QUERIES["rfv_features"]
    with pytest.raises(AssertionError):
        assert_matches_sql(
            query(spark, odd_wallet),
            get_reference_sql(query).replace("/ 86400", "/ 86401"),
            odd_wallet,
        )
