"""Tests comparing approximate queries with exact counts and ranks."""

import numpy as np
import pytest

from segmill.queries import estimates
from segmill.queries import rules_sql as sql
from tests.compare import connect_duckdb, collect_sorted_rows

QUANTILE_SPECS = {
    "r": ("recency", [0.2, 0.5, 0.75]),
    "f": ("mfrequency", [0.25, 0.5, 0.8]),
    "v": ("mvalue", [0.25, 0.5, 0.8]),
}


@pytest.fixture(params=["odd_wallet", "sample_wallet"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(folder, statement):
    return connect_duckdb(folder).sql(f"{sql.CURRENT_RULES} {statement}")


def assert_rank_close(values, estimate, probability, rank_error):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def assert_count_close(estimate, exact_count):
    assert estimate >= 1 and abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_quantile_edges(spark, folder):
    features = run_reference_query(folder, "SELECT * FROM features").df()
    edges = (
        estimates.approx_quantile_edges(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("position")
    )
    for metric, (feature, probabilities) in QUANTILE_SPECS.items():
        metric_edges = edges[edges.metric == metric]
        values = features[feature]
        assert (metric_edges.q.tolist(), set(metric_edges.accounts)) == (
            [0, *probabilities, 1],
            {len(values)},
        )
        assert (metric_edges.edge.iloc[0], metric_edges.edge.iloc[-1]) == (
            values.min(),
            values.max(),
        )
        assert metric_edges.edge.is_monotonic_increasing
        for probability, edge in zip(metric_edges.q, metric_edges.edge):
            assert_rank_close(values, edge, probability, 0.001)


def test_approx_rfv_scores(spark, folder):
    scored = (
        estimates.approx_rfv_scores(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("aid")
    )
    features = run_reference_query(
        folder, "SELECT aid, recency, mfrequency, mvalue FROM features ORDER BY aid"
    ).df()
    np.testing.assert_allclose(scored[features.columns], features, rtol=1e-12)
    for metric, (feature, probabilities) in QUANTILE_SPECS.items():
        edges_below = 4 - scored[metric] if metric == "r" else scored[metric] - 1
        for edge_index, probability in enumerate(probabilities):
            edge = scored[feature][edges_below <= edge_index].max()
            assert ((scored[feature] > edge) == (edges_below > edge_index)).all()
            assert_rank_close(scored[feature], edge, probability, 0.001)


def test_approx_segment_customers_per_period(spark, folder):
    exact_counts = run_reference_query(
        folder,
        """SELECT "group", grain, date_trunc(grain, tdate)::DATE, count(*), count(DISTINCT aid)
        FROM segments JOIN (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM ledger) USING (aid)
        WHERE tdate IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = collect_sorted_rows(estimates.approx_segment_customers(spark, folder))
    for approx_row, exact_row in zip(
        approx_rows, sorted(exact_counts.fetchall()), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert_count_close(approx_row[4], exact_row[4])


def test_approx_rolling_active_accounts(spark, folder):
    exact_counts = run_reference_query(
        folder,
        """, visits AS (SELECT aid, tdate::DATE AS seen, count(*) AS n FROM ledger WHERE aid IS NOT NULL GROUP BY ALL)
        SELECT day, sum(n) FILTER (seen = day), count(DISTINCT aid) FILTER (seen = day),
            count(DISTINCT aid) FILTER (seen > day - 7), count(DISTINCT aid)
        FROM (SELECT DISTINCT seen AS day FROM visits) JOIN visits ON seen BETWEEN day - 29 AND day GROUP BY day""",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_rolling_active_accounts(spark, folder)
    )
    for approx_row, exact_row in zip(
        approx_rows, sorted(exact_counts.fetchall()), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        for pair in zip(approx_row[2:], exact_row[2:], strict=True):
            assert_count_close(*pair)


def test_approx_ticket_percentiles(spark, folder):
    grouped_amounts = run_reference_query(
        folder,
        """SELECT "group", ttype, list(amount::DOUBLE) FROM segments JOIN ledger USING (aid)
        WHERE amount IS NOT NULL AND ttype IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_ticket_percentiles(spark, folder)
    )
    for row, (group, ttype, amounts) in zip(
        approx_rows, sorted(grouped_amounts.fetchall()), strict=True
    ):
        assert (*row[:3], row[6]) == (group, ttype, len(amounts), max(amounts))
        assert min(amounts) <= row[3] <= row[4] <= row[5] <= row[6]
        for probability, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            assert_rank_close(amounts, estimate, probability, 0.002)


def test_approx_heavy_accounts(spark, folder):
    exact_counts = dict(
        run_reference_query(
            folder,
            "SELECT aid, count(*) FROM ledger WHERE aid IS NOT NULL GROUP BY aid",
        ).fetchall()
    )
    house_account_ids = {
        aid
        for (aid,) in run_reference_query(
            folder, "SELECT aid FROM house_accounts"
        ).fetchall()
    }
    total_rows = sum(exact_counts.values())
    heavy_hitters = estimates.approx_heavy_accounts(spark, folder).collect()
    assert {
        aid for aid, count in exact_counts.items() if count >= 0.002 * total_rows
    } <= {row.aid for row in heavy_hitters}
    for row in heavy_hitters:
        assert exact_counts[row.aid] >= 0.001 * total_rows
        assert abs(row.TPN - exact_counts[row.aid]) <= 0.001 * total_rows
        assert (row.ledger_rows, row.is_house) == (
            total_rows,
            row.aid in house_account_ids,
        )
