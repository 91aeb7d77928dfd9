"""Backfill, trend and forecast queries over the past year of monthly snapshots."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.operators.scoring import score_features
from segmill.plans import forecast, frozen_edges, movement
from segmill.plans.history import SnapshotHistory, SegmentIntervalHistory
from segmill.plans.segmentation import compute_account_features, segment_point_in_time
from segmill.queries import rules_sql as sql
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    MONTHLY_SNAPSHOT_TIMES,
    build_wallet_snapshots,
)
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import Wallet

QUARTER_START = datetime(2022, 4, 1, 12)


def rfv_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill twelve monthly segment tables, each from activity up to its snapshot date."""
    wallet = Wallet(spark, folder)
    history = SnapshotHistory(spark, create_scratch_folder(spark))
    history.backfill(
        wallet.accounts, wallet.transactions, MONTHLY_SNAPSHOT_TIMES, ANALYSIS_CONFIG
    )
    return history.read()


RFV_MONTHLY_BACKFILL_SQL = f"""{sql.SNAPSHOT_RULES}
SELECT as_of::DATE AS snapshot_date, aid, r, f, v, rfv, "group" FROM segments JOIN runs USING (run)
"""


def snapshot_with_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the twelve monthly segment tables using each account's point-in-time status."""
    wallet = Wallet(spark, folder)
    history = SnapshotHistory(
        spark, create_scratch_folder(spark), wallet.table("account_status_history")
    )
    history.backfill(
        wallet.accounts, wallet.transactions, MONTHLY_SNAPSHOT_TIMES, ANALYSIS_CONFIG
    )
    return history.read()


_POINT_IN_TIME_ACCOUNTS = """(
    SELECT as_of AS seen_at, a.aid, adate, CASE WHEN entry_id IS NULL THEN a.status ELSE h.status END AS status
    FROM runs JOIN wallet_accounts a ON adate <= as_of
    LEFT JOIN account_status_history h ON h.aid = a.aid AND effective_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, a.aid ORDER BY effective_at DESC, entry_id DESC) = 1)"""

_POINT_IN_TIME_RULES = sql.build_rule_ctes(
    sql.MONTHLY_RUNS,
    accounts=_POINT_IN_TIME_ACCOUNTS,
    sees_account="seen_at = as_of",
    sees_transaction="tdate <= as_of",
)

SNAPSHOT_WITH_STATUS_HISTORY_SQL = f"""{_POINT_IN_TIME_RULES}
SELECT as_of::DATE AS snapshot_date, aid, r, f, v, rfv, "group", status
FROM segments JOIN runs USING (run) LEFT JOIN owners USING (run, aid)
"""


def segment_migration_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month account transitions between segments."""
    return movement.compute_migration_matrix(
        build_wallet_snapshots(spark, folder, paired=True)
    )


SEGMENT_MIGRATION_MATRIX_SQL = f"""{sql.SNAPSHOT_RULES}
SELECT *, accounts / sum(accounts) OVER (PARTITION BY to_date, from_group) AS share FROM (
    SELECT as_of::DATE AS to_date, coalesce(earlier, 'none') AS from_group, coalesce("group", 'none') AS to_group,
        count(*) AS accounts
    FROM (SELECT run + 1 AS run, aid, "group" AS earlier FROM first_segments)
    FULL JOIN first_segments USING (run, aid) JOIN runs USING (run)
    WHERE run > 0 GROUP BY ALL)
"""


def segment_history_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Build each account's segment validity intervals, merging the latest month into the saved history."""
    segments = (
        build_wallet_snapshots(spark, folder)
        .segmented()
        .select("aid", "snapshot_date", "group")
    )
    *earlier_dates, latest_date = (time.date() for time in MONTHLY_SNAPSHOT_TIMES)
    history = SegmentIntervalHistory(spark, create_scratch_folder(spark))
    history.seed(segments, earlier_dates)
    history.merge(segments.filter(F.col("snapshot_date") == latest_date), latest_date)
    return history.read()


SEGMENT_HISTORY_SPELLS_SQL = f"""{sql.SNAPSHOT_RULES},
marked AS (
    SELECT run, aid, "group", lag((run + 1, "group")) OVER months IS DISTINCT FROM (run, "group") AS opens
    FROM first_segments WINDOW months AS (PARTITION BY aid ORDER BY run)),
spells AS (
    SELECT aid, "group", min(run) AS first_run, max(run) AS last_run
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY aid ORDER BY run) AS spell FROM marked)
    GROUP BY aid, "group", spell)
SELECT aid, opened.as_of::DATE AS valid_from, closed.as_of::DATE AS valid_to, "group",
    last_run - first_run + 1 AS snapshots
FROM spells JOIN runs opened ON opened.run = first_run LEFT JOIN runs closed ON closed.run = last_run + 1
"""


def segment_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's monthly size and transaction metrics over the year."""
    return movement.compute_segment_trend(build_wallet_snapshots(spark, folder))


_MONTH_LEDGER = "(SELECT ledger.* FROM ledger JOIN runs USING (run) WHERE tdate > as_of - INTERVAL 1 MONTH)"

SEGMENT_MONTHLY_TREND_SQL = f"""{sql.SNAPSHOT_RULES}
SELECT as_of::DATE AS snapshot_date, "group", count(DISTINCT segments.aid) AS accounts,
    count(DISTINCT recent.aid) AS customers, count(recent.aid) AS TPN, {sql.VOLUME} AS TPV,
    coalesce(TPV / nullif(TPN, 0), 0) AS ATP
FROM segments JOIN runs USING (run) LEFT JOIN {_MONTH_LEDGER} recent USING (run, aid)
GROUP BY as_of, "group"
"""


def rfv_edge_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-over-month drift as bin edges and the population stability index (PSI)."""
    return movement.compute_edge_drift(build_wallet_snapshots(spark, folder))


RFV_EDGE_DRIFT_SQL = f"""{sql.SNAPSHOT_RULES}, {sql.EDGE_CTES},
binned AS (
    SELECT fitted.run + 1 AS run, metric, stacked.run > fitted.run AS now, len([e FOR e IN edges IF e < x]) AS own,
        unnest(range(4)) AS bin
    FROM fitted JOIN stacked USING (metric) WHERE stacked.run - fitted.run IN (0, 1)),
shares AS (
    SELECT run, metric, (count(*) FILTER (now AND own = bin) + 0.5) / (count(*) FILTER (now) + 2) AS a,
        (count(*) FILTER (NOT now AND own = bin) + 0.5) / (count(*) FILTER (NOT now) + 2) AS b
    FROM binned GROUP BY run, metric, bin)
SELECT as_of::DATE AS snapshot_date, metric, n AS accounts, edges[1] AS edge1, edges[2] AS edge2, edges[3] AS edge3, psi
FROM fitted JOIN runs USING (run)
LEFT JOIN (SELECT run, metric, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL) USING (run, metric)
"""


def score_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly score increases and decreases, and the changes caused solely by edge drift."""
    return movement.attribute_score_changes(
        build_wallet_snapshots(spark, folder, paired=True)
    )


SCORE_CHANGE_CAUSES_SQL = f"""{sql.SNAPSHOT_RULES}, {sql.EDGE_CTES}
SELECT as_of::DATE AS snapshot_date, a.metric, count(*) AS accounts,
    count(*) FILTER (b.score > a.score) AS rose, count(*) FILTER (b.score < a.score) AS fell,
    count(*) FILTER (b.score <> a.score AND [e < a.x FOR e IN edges] = [e < b.x FOR e IN edges]) AS by_edges
FROM stacked a JOIN fitted USING (run, metric)
JOIN stacked b ON b.run = a.run + 1 AND b.aid = a.aid AND b.metric = a.metric JOIN runs ON runs.run = b.run
GROUP BY ALL
"""


def rfv_scores_frozen_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Score current accounts against saved edges fitted as of the start of the quarter."""
    wallet = Wallet(spark, folder)
    baseline = segment_point_in_time(
        wallet.accounts,
        wallet.transactions,
        replace(ANALYSIS_CONFIG, as_of=QUARTER_START),
    )
    edges_path = create_scratch_folder(spark)
    frozen_edges.save_edges(spark, baseline.edges, QUARTER_START, edges_path)
    features = compute_account_features(
        wallet.accounts, wallet.transactions, ANALYSIS_CONFIG
    )
    return score_features(features, frozen_edges.load_edges(spark, edges_path))


_FIT_AND_CURRENT_RULES = sql.build_rule_ctes(
    sql.run(),
    sql.run("'fit'", f"TIMESTAMP '{QUARTER_START}'"),
    sees_transaction="run = 'default' OR tdate <= as_of",
)

RFV_SCORES_FROZEN_EDGES_SQL = f"""{_FIT_AND_CURRENT_RULES},
edges AS (
    SELECT quantile_cont(recency::DOUBLE, [0.2, 0.5, 0.75]) AS r_edges,
        quantile_cont(mfrequency, [0.25, 0.5, 0.8]) AS f_edges, quantile_cont(mvalue, [0.25, 0.5, 0.8]) AS v_edges
    FROM features WHERE run = 'fit')
SELECT aid, recency, mfrequency, mvalue, 4 - len([e FOR e IN r_edges IF e < recency]) AS r,
    1 + len([e FOR e IN f_edges IF e < mfrequency]) AS f, 1 + len([e FOR e IN v_edges IF e < mvalue]) AS v
FROM features JOIN edges ON run = 'default'
"""


def segment_mix_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Project current segment sizes two years ahead using the past year's transitions."""
    return forecast.forecast_segment_sizes(
        build_wallet_snapshots(spark, folder, paired=True), months=24
    )


_MARKOV_CHAIN_CTES = f"""{sql.SNAPSHOT_RULES},
names AS (SELECT DISTINCT "group" AS g FROM {sql.CODE_GRID}),
moves AS (
    SELECT b.run, b.aid, a."group" AS g, b."group" AS h
    FROM first_segments a JOIN first_segments b ON a.aid = b.aid AND a.run + 1 = b.run),
chances AS MATERIALIZED (
    SELECT g, coalesce(moves.h, g) AS h, count(*) / sum(count(*)) OVER (PARTITION BY g) AS p
    FROM names LEFT JOIN moves USING (g) GROUP BY g, moves.h)"""

SEGMENT_MIX_FORECAST_SQL = f"""{_MARKOV_CHAIN_CTES}
SELECT * FROM (
    WITH RECURSIVE mix(months_ahead, "group", expected_accounts) AS (
        SELECT 0, g, count(aid)::DOUBLE FROM names LEFT JOIN first_segments ON "group" = g AND run = 11 GROUP BY g
        UNION ALL
        SELECT months_ahead + 1, h, sum(expected_accounts * p) FROM mix JOIN chances ON "group" = g
        WHERE months_ahead < 24 GROUP BY ALL)
    SELECT * FROM mix)
"""


def segment_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate discounted lifetime volume per account in each segment, allowing for future transitions."""
    return forecast.estimate_lifetime_value(
        build_wallet_snapshots(spark, folder, paired=True), discount=0.99
    )


# Sum the discounted monthly volumes iteratively. After 3000 months, the remainder is negligible at double precision.
SEGMENT_LIFETIME_VALUE_SQL = f"""{_MARKOV_CHAIN_CTES},
monthly AS MATERIALIZED (
    SELECT g, count(DISTINCT (run, aid)) FILTER (h IS NOT NULL) AS n, coalesce({sql.VOLUME} / nullif(n, 0), 0) AS volume
    FROM names LEFT JOIN moves USING (g) LEFT JOIN {_MONTH_LEDGER} USING (run, aid) GROUP BY g)
SELECT g AS "group", n AS moves, volume AS monthly_volume, lifetime_volume FROM monthly JOIN (
    WITH RECURSIVE ahead(month, origin, expected) AS (
        SELECT 0, g, volume FROM monthly
        UNION ALL
        SELECT month + 1, g, 0.99 * sum(p * expected) FROM ahead JOIN chances ON origin = h
        WHERE month < 3000 GROUP BY ALL)
    SELECT origin AS g, sum(expected) AS lifetime_volume FROM ahead GROUP BY origin) USING (g)
"""
