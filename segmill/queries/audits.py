"""Data quality audits of the input tables and the segmentation output."""

from pyspark.sql import DataFrame, SparkSession

from segmill.plans import blocks, lookups, quality
from segmill.queries import rules_sql as sql
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    EXTRACTED_AT,
    STANDARD_TRANSACTION_TYPES,
    build_wallet_segmentation,
)
from segmill.sources.tables import Wallet


def transaction_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ledger rows per month that would distort the scores or be silently excluded from them."""
    wallet = Wallet(spark, folder)
    return quality.build_quality_report(
        wallet.accounts, wallet.transactions, EXTRACTED_AT, STANDARD_TRANSACTION_TYPES
    )


TRANSACTION_QUALITY_REPORT_SQL = f"""
SELECT date_trunc('month', tdate)::DATE AS month, count(*) AS row_count,
    count(*) FILTER (t.aid IS NULL) AS null_aid,
    count(*) FILTER (value IS NULL) AS null_value,
    count(*) FILTER (ttype IS NULL) AS null_ttype,
    count(*) FILTER (t.aid IS NOT NULL AND a.aid IS NULL) AS unknown_aid,
    count(*) FILTER (value = 0) AS zero_value,
    count(*) FILTER (ttype NOT IN {STANDARD_TRANSACTION_TYPES}) AS odd_ttype,
    count(*) FILTER (tdate > {sql.COPIED_AT}) AS future_dated,
    count(*) FILTER (tdate < adate) AS before_activation,
    count(*) FILTER (copies > 1) AS repeated
FROM (SELECT *, count(*) OVER (PARTITION BY aid, tdate, abs(value), ttype) AS copies FROM wallet_transactions) t
LEFT JOIN wallet_accounts a ON t.aid = a.aid
GROUP BY month
"""


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate transactions and reversals excluded from scoring."""
    return quality.find_duplicate_transactions(Wallet(spark, folder).transactions)


REPEATED_TRANSACTIONS_SQL = """
SELECT aid, tdate, abs(value) AS amount, ttype, count(*) AS copies, count(*) FILTER (value < 0) AS negatives,
    CASE WHEN negatives > 0 AND count(*) FILTER (value > 0) > 0 THEN 'reversal' ELSE 'repeat' END AS kind
FROM wallet_transactions WHERE aid IS NOT NULL GROUP BY aid, tdate, amount, ttype HAVING copies > 1
"""


def unsegmented_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return account IDs with no segment, with the reason and the volume omitted from the report."""
    return quality.find_unsegmented_accounts(build_wallet_segmentation(spark, folder))


UNSEGMENTED_ACCOUNTS_SQL = f"""{sql.CURRENT_RULES}
SELECT aid,
    CASE WHEN aid NOT IN (SELECT aid FROM wallet_accounts) THEN 'unknown'
        WHEN status IS NULL THEN 'no status'
        WHEN adate IS NULL THEN 'no activation'
        WHEN date_trunc('second', adate) > {sql.COPIED_AT} - INTERVAL 24 HOUR THEN 'too new'
        WHEN aid NOT IN (SELECT aid FROM counted) THEN 'only repeats'
        WHEN aid NOT IN (SELECT aid FROM counted WHERE tdate IS NOT NULL) THEN 'no time'
        WHEN aid NOT IN (SELECT aid FROM counted WHERE amount IS NOT NULL) THEN 'no amount' END AS reason,
    coalesce(TPN, 0) AS TPN, coalesce(TPV, 0) AS TPV
FROM wallet_accounts FULL JOIN (SELECT aid, count(*) AS TPN, {sql.VOLUME} AS TPV FROM ledger GROUP BY aid) USING (aid)
WHERE aid IS NOT NULL AND aid NOT IN (SELECT aid FROM segments)
"""


def summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the summary report against the ledger, showing overcounted and omitted volume."""
    return quality.reconcile_summary(
        build_wallet_segmentation(spark, folder), Wallet(spark, folder).transactions
    )


SUMMARY_RECONCILIATION_SQL = f"""{sql.CURRENT_RULES},
memberships AS (SELECT aid, string_agg("group", '+' ORDER BY rfv) AS names, count(*) AS n FROM segments GROUP BY aid)
SELECT coalesce(names, 'none') AS membership, coalesce(n, 0)::INT AS group_count,
    count(DISTINCT aid) AS accounts, count(booked) AS TPN, {sql.VOLUME} AS TPV,
    TPN * group_count AS reported_TPN, TPV * group_count AS reported_TPV
FROM (SELECT aid, amount, true AS booked FROM ledger UNION ALL SELECT aid, NULL, NULL FROM wallet_accounts)
LEFT JOIN memberships USING (aid)
GROUP BY names, n
"""


def account_source_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that differ between the analytics table and the operational table."""
    wallet = Wallet(spark, folder)
    return quality.find_source_mismatches(wallet.accounts, wallet.table("raw_accounts"))


ACCOUNT_SOURCE_MISMATCHES_SQL = """
SELECT coalesce(w.aid, account_id) AS aid,
    CASE WHEN account_id IS NULL THEN 'only wallet' WHEN w.aid IS NULL THEN 'only raw'
        WHEN status IS DISTINCT FROM raw_status THEN 'status'
        WHEN adate::DATE IS DISTINCT FROM activated_at::DATE THEN 'activation' END AS issue,
    status, raw_status, adate, activated_at
FROM wallet_accounts w
FULL JOIN (SELECT *, CASE state WHEN 'Apta' THEN true WHEN 'Não Apta' THEN false END AS raw_status FROM raw_accounts)
    ON w.aid = account_id
WHERE issue IS NOT NULL
"""


def segment_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, duplicate and invalid codes in caller-supplied lookups, with affected account counts."""
    return lookups.audit_lookups(
        build_wallet_segmentation(spark, folder),
        Wallet(spark, folder).table("segment_maps"),
    )


SEGMENT_MAP_AUDIT_SQL = f"""{sql.CURRENT_RULES},
considered AS (
    SELECT scheme, code FROM segment_maps
    UNION SELECT unnest((SELECT list(DISTINCT scheme) FROM segment_maps)), code FROM {sql.CODE_GRID}),
listed AS (
    SELECT c.scheme, c.code, count(m.scheme) AS entries, count(DISTINCT [label]) AS labels, max(label) AS label
    FROM considered c LEFT JOIN segment_maps m ON c.scheme = m.scheme AND c.code IS NOT DISTINCT FROM m.code
    GROUP BY ALL)
SELECT scheme, code,
    CASE WHEN code IS NULL OR code NOT IN (SELECT code FROM {sql.CODE_GRID}) THEN 'impossible'
        WHEN entries = 0 THEN 'missing' WHEN labels > 1 THEN 'conflict' WHEN entries > 1 THEN 'repeated'
        WHEN coalesce(label, '') = '' THEN 'no label' END AS problem,
    entries, (SELECT count(*) FROM segments WHERE {sql.SEGMENT_CODE} = code) AS accounts
FROM listed WHERE problem IS NOT NULL
"""


def blocked_spell_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise activity during each blocked interval, with the time of the account's first transaction after it."""
    wallet = Wallet(spark, folder)
    return blocks.summarise_blocked_activity(
        wallet.table("account_status_history"), wallet.transactions, ANALYSIS_CONFIG
    )


BLOCKED_SPELL_ACTIVITY_SQL = f"""
WITH entries AS (
    SELECT * FROM account_status_history WHERE effective_at <= {sql.COPIED_AT}
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY aid, effective_at)),
starts AS (
    SELECT aid, effective_at AS blocked_at, reason FROM entries
    QUALIFY NOT status AND (lag(status) OVER (PARTITION BY aid ORDER BY effective_at)) IS NOT false),
booked AS (SELECT aid, tdate, abs(value) AS amount, ttype FROM wallet_transactions WHERE tdate <= {sql.COPIED_AT}),
spells AS (
    SELECT s.aid, blocked_at, min(effective_at) AS ended_at, s.reason
    FROM starts s LEFT JOIN entries e ON e.aid = s.aid AND effective_at > blocked_at AND status IS NOT false
    GROUP BY ALL)
SELECT aid, blocked_at, ended_at, reason, count(*) FILTER (inside) AS TPN,
    coalesce(sum(amount::DOUBLE) FILTER (inside), 0) AS TPV,
    coalesce(sum(amount::DOUBLE) FILTER (inside AND {sql.IS_WITHDRAWAL}), 0) AS withdrawn,
    min(tdate) FILTER (NOT inside) AS returned_at
FROM (
    SELECT s.*, tdate, amount, ttype, tdate < coalesce(ended_at, 'infinity') AS inside
    FROM spells s LEFT JOIN booked b ON b.aid = s.aid AND tdate >= blocked_at)
GROUP BY aid, blocked_at, ended_at, reason
"""
