"""Queries for planning segment-based campaigns and backtesting the segments' predictive value."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from segmill.learning import lookalikes
from segmill.plans import campaigns
from segmill.plans.segmentation import segment_point_in_time
from segmill.plans.snapshots import build_snapshots_and_segmentation
from segmill.queries import rules_sql as sql
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    BACKTEST_CUTOFF,
    EXTRACTED_AT,
    MONTHLY_SNAPSHOT_TIMES,
    STANDARD_TRANSACTION_TYPES,
    build_wallet_segmentation,
)
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import Wallet


def segment_forward_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the segments as of 90 days ago against their subsequent transactions."""
    wallet = Wallet(spark, folder)
    past_segmentation = segment_point_in_time(
        wallet.accounts,
        wallet.transactions,
        replace(ANALYSIS_CONFIG, as_of=BACKTEST_CUTOFF),
    )
    return campaigns.backtest_segments(
        past_segmentation, wallet.transactions, EXTRACTED_AT
    )


SEGMENT_FORWARD_OUTCOMES_SQL = f"""{sql.BACKTEST_RULES},
outcomes AS (
    SELECT "group", count(t.aid) AS n, coalesce(sum(abs(value)::DOUBLE), 0) AS volume
    FROM segments s LEFT JOIN wallet_transactions t
        ON s.aid = t.aid AND tdate > {sql.BACKTEST_CUT} AND tdate <= {sql.COPIED_AT}
    GROUP BY "group", s.aid)
SELECT "group", count(*) AS accounts, count(*) FILTER (n > 0) AS returned, returned / accounts AS return_rate,
    sum(n)::BIGINT AS TPN, sum(volume) AS TPV, median(volume) AS median_TPV
FROM outcomes GROUP BY "group"
"""


def winback_audience_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a CSV of customers who were in a top segment earlier this year and are now dormant."""
    wallet = Wallet(spark, folder)
    ytd_snapshot_times = [
        time
        for time in MONTHLY_SNAPSHOT_TIMES
        if time.year == EXTRACTED_AT.year and time < EXTRACTED_AT
    ]
    snapshots, current_segmentation = build_snapshots_and_segmentation(
        wallet.accounts, wallet.transactions, ytd_snapshot_times, ANALYSIS_CONFIG
    )
    audience = campaigns.build_winback_audience(
        current_segmentation, snapshots, wallet.table("house_accounts")
    )
    return campaigns.export_audience(audience, create_scratch_folder(spark))


WINBACK_AUDIENCE_EXPORT_SQL = f"""
SELECT aid, "group", recency, mvalue, last_top_date, top_snapshots
FROM ({sql.CURRENT_RULES} SELECT * FROM scored WHERE "group" LIKE 'sleepy%' AND recency >= 30)
JOIN ({sql.SNAPSHOT_RULES}
    SELECT aid, max(as_of)::DATE AS last_top_date, count(*) AS top_snapshots FROM scored JOIN runs USING (run)
    WHERE "group" IN ('Hero!', 'awaken, high') AND as_of::DATE BETWEEN '2022-01-01' AND '2022-06-01' GROUP BY aid
) USING (aid)
WHERE aid NOT IN (SELECT aid FROM house_accounts)
"""


def campaign_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return all campaign-eligible accounts, with a reproducible 10% holdout per segment."""
    return campaigns.assign_holdout(
        build_wallet_segmentation(
            spark, folder, replace(ANALYSIS_CONFIG, exclusive=True)
        ),
        "july",
        0.1,
    )


CAMPAIGN_HOLDOUT_SPLIT_SQL = f"""{sql.CURRENT_RULES}
SELECT aid, "group", 10 * (rank() OVER (own ORDER BY md5('july:' || aid)) - 1) < count(*) OVER own - 1 AS control
FROM first_segments JOIN wallet_accounts USING (aid) WHERE status IS NOT NULL
WINDOW own AS (PARTITION BY "group")
"""


def account_score_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days until each account's recency score drops and the activity needed to raise its other scores."""
    return campaigns.compute_score_headroom(build_wallet_segmentation(spark, folder))


ACCOUNT_SCORE_HEADROOM_SQL = f"""{sql.CURRENT_RULES}, {sql.EDGE_CTES}
SELECT aid, "group", r, f, v, floor(r_edge)::BIGINT + 1 - recency AS days_to_lower_r,
    list_min([n FOR n IN range(guess - 2, guess + 3) IF n / tenure > f_edge]) - (mfrequency * tenure)::BIGINT
        AS transactions_to_higher_f,
    (v_edge - mvalue) * tenure AS volume_to_higher_v
FROM (
    SELECT *, {sql.days("adate", sql.COPIED_AT)} AS tenure, r_edges[5 - r] AS r_edge, f_edges[f] AS f_edge,
        v_edges[v] AS v_edge, (f_edge * tenure)::BIGINT AS guess
    FROM scored JOIN wallet_accounts USING (aid)
    JOIN (PIVOT fitted ON metric IN ('r', 'f', 'v') USING first(edges) AS edges GROUP BY run) USING (run))
"""


def hero_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """For each Hero account, find the ten other customers most similar in transaction mix and ticket size."""
    wallet = Wallet(spark, folder)
    profiles = lookalikes.build_behaviour_profiles(
        wallet.transactions, STANDARD_TRANSACTION_TYPES
    )
    return lookalikes.find_hero_lookalikes(
        build_wallet_segmentation(spark, folder),
        profiles,
        wallet.table("house_accounts"),
    )
