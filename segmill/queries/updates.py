"""Batch updates of persisted tables from exports, the transaction feed and the change log."""

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.functions.times import instant
from segmill.operators.segments import SEGMENT_COLUMNS
from segmill.plans import incremental
from segmill.plans.closing import DaySources, close_day
from segmill.plans.erasure import ErasableStore, get_deleted_accounts
from segmill.plans.segmentation import (
    build_account_state,
    select_features,
    segment_accounts,
)
from segmill.queries import rules_sql as sql
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    EXTRACTED_AT,
    FEED_ENDS_AT,
    build_wallet_segmentation,
    build_wallet_snapshots,
)
from segmill.sources.catalog import scratch_database
from segmill.sources.exports import ExportLoader
from segmill.sources.scratch import materialize, create_scratch_folder
from segmill.sources.tables import Wallet

AFTER_FEED_CONFIG = replace(ANALYSIS_CONFIG, as_of=FEED_ENDS_AT)

AFTER_FEED_RULES = sql.build_rule_ctes(
    sql.run(as_of=sql.FEED_ENDS_AT),
    accounts=sql.CHANGED_ACCOUNTS,
    transactions=sql.LEDGER_WITH_FEED,
)


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export lines, quarantine invalid ones, and return each line's validation result."""
    loader = ExportLoader(spark, create_scratch_folder(spark))
    loader.load(Wallet(spark, data_dir).table("transaction_exports"))
    return loader.verdicts()


def account_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a persisted account table and return the updated table."""
    wallet = Wallet(spark, data_dir)
    table = incremental.AccountTable(spark, create_scratch_folder(spark))
    table.seed(wallet.accounts)
    table.merge(wallet.table("account_changes"))
    return table.read()


ACCOUNT_CHANGES_MERGE_SQL = f"SELECT * FROM {sql.CHANGED_ACCOUNTS}"


def rfv_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the ledger state, apply the feed in weekly batches, and return the refreshed features."""
    wallet = Wallet(spark, data_dir)
    state = incremental.LedgerState(
        spark, create_scratch_folder(spark), AFTER_FEED_CONFIG
    )
    state.seed(wallet.transactions)
    feed = wallet.table("transaction_feed")
    is_first_week = F.col("posted_at") <= instant(EXTRACTED_AT + timedelta(weeks=1))
    state.apply(feed.filter(is_first_week))
    state.apply(feed.filter(~is_first_week))
    return select_features(
        build_account_state(wallet.accounts, state.totals(), AFTER_FEED_CONFIG)
    )


RFV_INCREMENTAL_REFRESH_SQL = f"""{sql.build_rule_ctes(sql.run(as_of=sql.FEED_ENDS_AT), transactions=sql.LEDGER_WITH_FEED)}
SELECT * EXCLUDE (run) FROM features
"""


def segment_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published segments as of the end of the feed and return the applied changes."""
    wallet = Wallet(spark, data_dir)
    table = incremental.SegmentTable(spark, create_scratch_folder(spark))
    table.seed(
        incremental.deduplicate_segments(build_wallet_segmentation(spark, data_dir))
    )
    accounts = incremental.apply_account_changes(
        wallet.accounts, wallet.table("account_changes")
    )
    transactions = incremental.append_feed(
        wallet.transactions, wallet.table("transaction_feed")
    )
    new_segments = incremental.deduplicate_segments(
        segment_accounts(accounts, transactions, AFTER_FEED_CONFIG)
    )
    changes = materialize(table.changes_to(new_segments))
    table.merge(changes)
    return changes


SEGMENT_DELTA_MERGE_SQL = f"""
SELECT aid, CASE WHEN a.rfv IS NULL THEN 'insert' WHEN b.rfv IS NULL THEN 'delete' ELSE 'update' END AS action,
    a."group" AS old_group, b.r, b.f, b.v, b.rfv, b."group"
FROM ({sql.CURRENT_RULES} SELECT * FROM first_segments) a
FULL JOIN ({AFTER_FEED_RULES} SELECT * FROM first_segments) b USING (aid)
WHERE (a.r, a.f, a.v, a.rfv) IS DISTINCT FROM (b.r, b.f, b.v, b.rfv)
"""


def all_sources_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily close on the ledger, feed and exports, and return a row reconciliation per source."""
    with scratch_database(spark) as database:
        return close_day(
            DaySources.of(Wallet(spark, data_dir)), database, AFTER_FEED_CONFIG
        )


def deleted_accounts_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the ledger, accounts and segment history, erase deleted accounts, and count erased and retained rows."""
    wallet = Wallet(spark, data_dir)
    history = (
        build_wallet_snapshots(spark, data_dir)
        .members()
        .select("snapshot_date", *SEGMENT_COLUMNS)
    )
    stores = {
        "ledger": ErasableStore(wallet.transactions, "tdate"),
        "accounts": ErasableStore(wallet.accounts, "adate"),
        "history": ErasableStore(history, "snapshot_date"),
    }
    deleted_accounts = get_deleted_accounts(wallet.table("account_changes"))
    for store in stores.values():
        store.erase(deleted_accounts)
    reports = (
        store.report().select(F.lit(name).alias("store"), "*")
        for name, store in stores.items()
    )
    return reduce(DataFrame.union, reports)


DELETED_ACCOUNTS_ERASURE_SQL = f"""
SELECT store, date_trunc('month', moment)::DATE AS month,
    count(*) FILTER (erased) AS erased_rows, count(DISTINCT aid) FILTER (erased) AS erased_accounts,
    count(*) FILTER (erased IS NOT TRUE) AS kept_rows, count(DISTINCT aid) FILTER (erased IS NOT TRUE) AS kept_accounts
FROM (
    SELECT 'ledger' AS store, aid, tdate AS moment FROM wallet_transactions
    UNION ALL SELECT 'accounts', aid, adate FROM wallet_accounts
    UNION ALL ({sql.SNAPSHOT_RULES} SELECT 'history', aid, as_of FROM segments JOIN runs USING (run)))
LEFT JOIN (SELECT aid, arg_max(op, change_id) = 'delete' AS erased FROM account_changes GROUP BY aid) USING (aid)
GROUP BY ALL
"""
