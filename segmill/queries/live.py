"""Queries that run each streaming job until it has processed all available feed data."""

from pyspark.sql import DataFrame, SparkSession

from segmill.queries import rules_sql as sql
from segmill.queries.extract import ANALYSIS_CONFIG, build_wallet_segmentation
from segmill.queries.updates import AFTER_FEED_CONFIG, AFTER_FEED_RULES
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import Wallet
from segmill.streaming.accounts import BonusHunterMonitor, StreamingAccountActivity
from segmill.streaming.base import StreamingTable
from segmill.streaming.landing import FeedIngestion
from segmill.streaming.segments import (
    HourlyVolume,
    StreamingSegments,
    union_wallet_events,
)
from segmill.streaming.silences import ActivitySessions, Reactivations


def _run_feed_job(
    job: FeedIngestion | StreamingTable, spark: SparkSession, folder: str
) -> DataFrame:
    """Run a job over the available feed. State is discarded afterwards, so one state store per core is enough."""
    return job.catch_up(
        Wallet(spark, folder).feed_stream(), spark.sparkContext.defaultParallelism
    )


def stream_feed_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest deduplicated messages into the ledger, quarantining those with no account ID."""
    return _run_feed_job(
        FeedIngestion(spark, create_scratch_folder(spark)), spark, folder
    )


STREAM_FEED_TO_LEDGER_SQL = f"""
SELECT message_id, if(aid IS NULL, 'quarantine', 'ledger') AS destination, aid, tdate, value, ttype,
    coalesce(posted_at > tdate + INTERVAL 24 HOUR, false) AS late
FROM {sql.MESSAGES}
"""


def stream_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running scoring totals per account, retracting duplicates and reversals."""
    return _run_feed_job(
        StreamingAccountActivity(spark, create_scratch_folder(spark), ANALYSIS_CONFIG),
        spark,
        folder,
    )


STREAM_ACCOUNT_ACTIVITY_SQL = f"""
SELECT aid, count(*) AS messages, count(*) FILTER (alone) AS frequency,
    sum(amount::DOUBLE) FILTER (alone) AS sum_value, max(tdate) FILTER (alone) AS max_tdate
FROM (SELECT *, count(*) OVER (PARTITION BY aid, tdate, amount, ttype) = 1 AS alone FROM {sql.MESSAGES})
WHERE aid IS NOT NULL GROUP BY aid
"""


def stream_rfv_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Update the segment table from the transaction and account change streams."""
    wallet = Wallet(spark, folder)
    job = StreamingSegments(spark, create_scratch_folder(spark), AFTER_FEED_CONFIG)
    job.seed(wallet.accounts, wallet.transactions)
    return job.catch_up(
        union_wallet_events(wallet.feed_stream(), wallet.change_stream())
    )


STREAM_RFV_SEGMENTS_SQL = (
    f"""{AFTER_FEED_RULES} SELECT aid, r, f, v, rfv, "group" FROM segments"""
)


def stream_bonus_hunter_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Flag bonus hunters when they withdraw their bonus, and clear the flag when they transact again."""
    wallet = Wallet(spark, folder)
    job = BonusHunterMonitor(spark, create_scratch_folder(spark), ANALYSIS_CONFIG)
    job.seed(wallet.transactions)
    return _run_feed_job(job, spark, folder)


STREAM_BONUS_HUNTER_WATCH_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY aid ORDER BY message_id NULLS FIRST) AS place FROM (
        SELECT aid, 'ledger' AS origin, abs(value) AS amount, ttype, NULL::BIGINT AS message_id FROM wallet_transactions
        UNION ALL SELECT aid, 'feed', amount, ttype, message_id FROM {sql.MESSAGES})
    ANTI JOIN (SELECT aid FROM wallet_transactions GROUP BY aid HAVING count(*) > 1) USING (aid)
    WHERE aid IS NOT NULL)
SELECT aid, origin, amount, cleared_by
FROM numbered LEFT JOIN (SELECT aid, message_id AS cleared_by FROM numbered WHERE place = 2) USING (aid)
WHERE place = 1 AND {sql.IS_WITHDRAWAL} AND amount <= 20
"""


def stream_segment_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the feed's volume and withdrawal mix by hour and published segment."""
    job = HourlyVolume(
        spark,
        create_scratch_folder(spark),
        build_wallet_segmentation(spark, folder).members(),
        ANALYSIS_CONFIG,
    )
    return _run_feed_job(job, spark, folder)


STREAM_SEGMENT_HOURLY_VOLUME_SQL = f"""{sql.CURRENT_RULES}
SELECT date_trunc('hour', tdate) AS hour_start, coalesce("group", 'none') AS "group", count(*) AS TPN,
    {sql.VOLUME} AS TPV, count(*) FILTER (NOT {sql.IS_WITHDRAWAL}) / count(*) AS notPixFrac
FROM {sql.MESSAGES} LEFT JOIN segments USING (aid) WHERE tdate IS NOT NULL GROUP BY ALL
"""


def stream_reactivations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect accounts that transact after at least 60 days of inactivity."""
    wallet = Wallet(spark, folder)
    job = Reactivations(spark, create_scratch_folder(spark), min_days=60)
    job.seed(wallet.accounts, wallet.transactions)
    return _run_feed_job(job, spark, folder)


STREAM_REACTIVATIONS_SQL = f"""
SELECT live.aid, live.tdate, coalesce(earlier.tdate, adate) AS silent_since,
    (epoch_us(live.tdate) - epoch_us(silent_since)) // 86400000000 AS silent_days,
    earlier.tdate IS NULL AS first_use
FROM (SELECT DISTINCT aid, tdate FROM transaction_feed WHERE aid IS NOT NULL AND tdate IS NOT NULL) live
ASOF LEFT JOIN {sql.LEDGER_WITH_FEED} earlier ON live.aid = earlier.aid AND live.tdate > earlier.tdate
LEFT JOIN wallet_accounts ON live.aid = wallet_accounts.aid
WHERE silent_days >= 60
"""


def stream_activity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each account's feed activity, starting a new session after a gap of more than 72 hours."""
    return _run_feed_job(
        ActivitySessions(spark, create_scratch_folder(spark)), spark, folder
    )


STREAM_ACTIVITY_SPELLS_SQL = f"""
WITH marked AS (
    SELECT *, tdate > lag(tdate) OVER (PARTITION BY aid ORDER BY tdate) + INTERVAL 72 HOUR AS opens
    FROM {sql.MESSAGES} WHERE aid IS NOT NULL AND tdate IS NOT NULL)
SELECT aid, min(tdate) AS first_tdate, max(tdate) AS last_tdate, count(*) AS TPN, {sql.VOLUME} AS TPV
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY aid ORDER BY tdate) AS spell FROM marked)
GROUP BY aid, spell
"""
