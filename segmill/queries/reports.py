"""Analytical reports on the current segments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from segmill.plans import breakdowns, lifecycle, lookups, rhythm, signups
from segmill.queries import rules_sql as sql
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    EXTRACTED_AT,
    fit_wallet_model,
    build_wallet_segmentation,
)
from segmill.sources.tables import Wallet

_CUSTOMER_TOTALS_CTES = f"""{sql.CURRENT_RULES},
customers AS (
    SELECT "group", aid, count(*) AS TPN, {sql.VOLUME} AS TPV FROM segments JOIN ledger USING (aid) GROUP BY ALL)
"""


def rfv_account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's scoring breakdown: features, percentile ranks, scores, code and segment."""
    return breakdowns.build_account_profiles(build_wallet_segmentation(spark, folder))


RFV_ACCOUNT_PROFILES_SQL = f"""{sql.CURRENT_RULES}
SELECT aid, recency, mfrequency, mvalue,
    percent_rank() OVER (ORDER BY recency) AS recency_rank,
    percent_rank() OVER (ORDER BY mfrequency) AS mfrequency_rank,
    percent_rank() OVER (ORDER BY mvalue) AS mvalue_rank,
    r, f, v, {sql.SEGMENT_CODE} AS code, "group"
FROM scored
"""


def segment_code_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts for each code in the standard lookup, for use in a heat map."""
    return lookups.build_code_grid(build_wallet_segmentation(spark, folder))


SEGMENT_CODE_GRID_SQL = f"""{sql.CURRENT_RULES}
SELECT *, coalesce(accounts / nullif(sum(accounts) OVER (), 0), 0) AS share FROM (
    SELECT grid.*, count(aid) AS accounts FROM {sql.CODE_GRID} grid LEFT JOIN segments USING (r, f, v, rfv) GROUP BY ALL)
"""


def rfv_segments_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel every segment row under each custom lookup scheme."""
    return lookups.assign_segments_by_scheme(
        build_wallet_segmentation(spark, folder),
        Wallet(spark, folder).table("segment_maps"),
    )


RFV_SEGMENTS_CUSTOM_SQL = f"""{sql.CURRENT_RULES}
SELECT scheme, aid, r, f, v, rfv, label AS "group"
FROM (SELECT *, {sql.SEGMENT_CODE} AS code, unnest((SELECT list(DISTINCT scheme) FROM segment_maps)) AS scheme FROM segments)
LEFT JOIN segment_maps USING (scheme, code)
"""


def rfv_summary_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary totals and ratios by custom lookup scheme and label."""
    return lookups.summarize_by_scheme(
        build_wallet_segmentation(spark, folder),
        Wallet(spark, folder).table("segment_maps"),
    )


RFV_SUMMARY_CUSTOM_SQL = f"""{sql.CURRENT_RULES}
SELECT scheme, label AS "group", {sql.BUSINESS_METRICS}
FROM segment_maps LEFT JOIN segments ON code = {sql.SEGMENT_CODE} LEFT JOIN ledger USING (aid)
WHERE label IS NOT NULL GROUP BY scheme, label
"""


def segment_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each segment's volume by transaction type, including rare and null types."""
    return fit_wallet_model(
        spark, folder, replace(ANALYSIS_CONFIG, types=None)
    ).type_shares()


SEGMENT_TYPE_SHARES_SQL = f"""{sql.CURRENT_RULES}
SELECT *, coalesce(TPV / nullif(sum(TPV) OVER (PARTITION BY "group"), 0), 0) AS share FROM (
    SELECT "group", ttype, count(*) AS TPN, {sql.VOLUME} AS TPV FROM segments JOIN ledger USING (aid) GROUP BY ALL)
"""


def top_accounts_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 accounts by volume in each segment."""
    return breakdowns.get_top_accounts(
        build_wallet_segmentation(spark, folder), places=100
    )


TOP_ACCOUNTS_PER_SEGMENT_SQL = f"""{_CUSTOMER_TOTALS_CTES}
SELECT "group", (row_number() OVER (PARTITION BY "group" ORDER BY TPV DESC, aid))::INT AS place, aid, TPN, TPV,
    coalesce(TPV / nullif(sum(TPV) OVER (PARTITION BY "group"), 0), 0) AS share
FROM customers QUALIFY place <= 100
"""


def segment_value_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each segment's volume is among its largest accounts."""
    return breakdowns.compute_value_concentration(
        build_wallet_segmentation(spark, folder)
    )


SEGMENT_VALUE_CONCENTRATION_SQL = f"""{_CUSTOMER_TOTALS_CTES}
SELECT "group", n AS customers, sum(volume) AS TPV, median(volume) AS median_volume,
    coalesce(sum(volume) FILTER (place <= (n + 99) // 100) / nullif(sum(volume), 0), 0) AS top1_share,
    coalesce(sum(volume) FILTER (place <= (n + 9) // 10) / nullif(sum(volume), 0), 0) AS top10_share,
    coalesce(sum(volume * (n + 1 - 2 * place)) / nullif(n * sum(volume), 0), 0) AS gini
FROM (
    SELECT "group", TPV AS volume, count(*) OVER (PARTITION BY "group") AS n,
        row_number() OVER (PARTITION BY "group" ORDER BY TPV DESC) AS place
    FROM customers)
GROUP BY "group", n
"""


def segment_month_type_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard cube of exact customer counts, transactions and volume by segment, month and type."""
    wallet = Wallet(spark, folder)
    return breakdowns.build_month_type_cube(
        wallet.accounts, wallet.transactions, ANALYSIS_CONFIG
    )


SEGMENT_MONTH_TYPE_CUBE_SQL = f"""{sql.CURRENT_RULES}
SELECT grouping("group") = 0 AS by_group, grouping(month) = 0 AS by_month, grouping(ttype) = 0 AS by_ttype,
    "group", month, ttype, count(DISTINCT aid) AS customers, count(*) AS TPN, {sql.VOLUME} AS TPV
FROM (
    SELECT aid, amount, ttype, coalesce("group", 'none') AS "group", date_trunc('month', tdate)::DATE AS month
    FROM ledger LEFT JOIN first_segments USING (aid))
GROUP BY CUBE ("group", month, ttype) HAVING count(*) > 0
"""


def activation_month_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts by sign-up month and current segment."""
    return signups.count_segments_by_signup_month(
        build_wallet_segmentation(spark, folder)
    )


ACTIVATION_MONTH_SEGMENTS_SQL = f"""{sql.CURRENT_RULES}
SELECT *, accounts / sum(accounts) OVER (PARTITION BY activation_month) AS share,
    share / (sum(accounts) OVER (PARTITION BY "group") / sum(accounts) OVER ()) AS lift
FROM (
    SELECT date_trunc('month', adate)::DATE AS activation_month, coalesce("group", 'none') AS "group",
        count(*) AS accounts
    FROM wallet_accounts LEFT JOIN first_segments USING (aid) GROUP BY ALL)
"""


def activation_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention as the share of each monthly sign-up cohort that transacts in each month since sign-up."""
    wallet = Wallet(spark, folder)
    return signups.compute_signup_retention(
        wallet.accounts, wallet.transactions, EXTRACTED_AT
    )


ACTIVATION_RETENTION_SQL = """
WITH cohorts AS (
    SELECT aid, date_trunc('month', adate)::DATE AS activation_month,
        count(*) OVER (PARTITION BY date_trunc('month', adate)) AS cohort_size
    FROM wallet_accounts WHERE adate < DATE '2022-07-01')
SELECT activation_month, date_diff('month', activation_month, tdate::DATE)::INT AS age_months, cohort_size,
    count(DISTINCT aid) AS customers, customers / cohort_size AS retention,
    coalesce(sum(abs(value)::DOUBLE), 0) AS TPV
FROM cohorts JOIN wallet_transactions USING (aid)
WHERE tdate >= activation_month AND tdate < DATE '2022-07-01'
GROUP BY activation_month, age_months, cohort_size
"""


def account_transaction_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's median gap between transactions and flag those inactive for much longer."""
    return rhythm.compute_transaction_gaps(
        Wallet(spark, folder).transactions, EXTRACTED_AT
    )


ACCOUNT_TRANSACTION_GAPS_SQL = f"""
WITH steps AS (
    SELECT aid, epoch_us({sql.COPIED_AT}) - epoch_us(tdate) AS ago,
        epoch_us(tdate) - lag(epoch_us(tdate)) OVER (PARTITION BY aid ORDER BY tdate) AS gap
    FROM (SELECT DISTINCT aid, tdate FROM wallet_transactions WHERE aid IS NOT NULL AND tdate <= {sql.COPIED_AT}))
SELECT aid, count(gap) AS gaps, median(gap) / 3.6e9 AS median_gap_hours, max(gap) / 3.6e9 AS max_gap_hours,
    min(ago) / 3.6e9 AS silence_hours, min(ago) > 3 * median(gap) AS overdue
FROM steps GROUP BY aid HAVING count(gap) >= 2
"""


def monthly_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the month-over-month volume change by new, returning, retained and lapsed accounts."""
    return lifecycle.compute_volume_bridge(
        Wallet(spark, folder).transactions, EXTRACTED_AT.date()
    )


_BEFORE_JULY = (
    "FROM wallet_transactions WHERE aid IS NOT NULL AND tdate < DATE '2022-07-01'"
)

MONTHLY_VOLUME_BRIDGE_SQL = f"""
WITH present AS (
    SELECT aid, date_trunc('month', tdate)::DATE AS month, coalesce(sum(abs(value)::DOUBLE), 0) AS volume
    {_BEFORE_JULY} GROUP BY ALL),
carried AS (SELECT aid, (month + INTERVAL 1 MONTH)::DATE AS month, volume AS earlier FROM present)
SELECT month, CASE WHEN volume IS NULL THEN 'lapsed' WHEN earlier IS NOT NULL THEN 'retained'
        WHEN month = opening THEN 'new' ELSE 'returned' END AS movement,
    count(*) AS accounts, sum(greatest(coalesce(volume, 0) - coalesce(earlier, 0), 0)) AS gained,
    sum(greatest(coalesce(earlier, 0) - coalesce(volume, 0), 0)) AS lost
FROM (SELECT * FROM present FULL JOIN carried USING (aid, month))
JOIN (SELECT aid, min(month) AS opening FROM present GROUP BY aid) USING (aid)
WHERE month < DATE '2022-07-01' GROUP BY ALL
"""


def silence_return_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute survival curves for time to next transaction, treating ongoing inactivity as right-censored."""
    return lifecycle.compute_inactivity_survival_curves(
        Wallet(spark, folder).transactions, EXTRACTED_AT.date()
    )


SILENCE_RETURN_CURVES_SQL = f"""
WITH silences AS (
    SELECT CASE WHEN count(*) OVER own = 1 THEN 'first' WHEN count(*) OVER own <= 9 THEN 'early'
        ELSE 'established' END AS stage,
        coalesce(lead(day) OVER own, DATE '2022-06-30') - day AS days, lead(day) OVER own AS back
    FROM (SELECT DISTINCT aid, tdate::DATE AS day {_BEFORE_JULY}) WINDOW own AS (PARTITION BY aid ORDER BY day)),
lengths AS (
    SELECT stage, days, at_risk, count(back) AS returned
    FROM (SELECT *, count(*) OVER (PARTITION BY stage ORDER BY days DESC) AS at_risk FROM silences) GROUP BY ALL)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY stage ORDER BY days) AS still_silent
FROM lengths WHERE returned > 0
"""
