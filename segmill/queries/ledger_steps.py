"""Step-by-step segmentation queries, part one: from the input tables to cohorts and features.

Each query returns the output of one pipeline step, so that an analyst can inspect the intermediate result.
"""

from pyspark.sql import DataFrame, SparkSession

from segmill.operators import cohorts, features, ledger, totals
from segmill.queries import rules_sql as sql
from segmill.queries.daily import LOAD_RAW_ACCOUNTS_SQL
from segmill.queries.extract import ANALYSIS_CONFIG, EXTRACTED_AT, load_wallet_ledger
from segmill.sources import raw_accounts, schemas
from segmill.sources.tables import Wallet


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.prepare_accounts(Wallet(spark, folder).accounts)


def load_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load active customer accounts more than a day old from the operational table."""
    wallet = Wallet(spark, folder)
    return raw_accounts.load_active_accounts(
        wallet.table("raw_accounts"), EXTRACTED_AT, wallet.table("house_accounts")
    )


LOAD_ACTIVE_ACCOUNTS_SQL = (
    f"SELECT aid, adate FROM ({LOAD_RAW_ACCOUNTS_SQL}) WHERE status"
)


def load_blocked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load blocked customer accounts from the operational table."""
    wallet = Wallet(spark, folder)
    return raw_accounts.load_blocked_accounts(
        wallet.table("raw_accounts"), wallet.table("house_accounts")
    )


LOAD_BLOCKED_ACCOUNTS_SQL = (
    f"SELECT aid FROM ({LOAD_RAW_ACCOUNTS_SQL}) WHERE NOT status"
)


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the transaction schema and return the rows unchanged."""
    return schemas.validate_transactions(Wallet(spark, folder).transactions)


VALIDATE_TRANSACTIONS_SQL = "SELECT * FROM wallet_transactions"


def absolute_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with absolute amounts, since the source signs are unreliable."""
    return ledger.to_ledger_rows(validate_transactions(spark, folder))


ABSOLUTE_AMOUNTS_SQL = (
    "SELECT aid, tdate, abs(value) AS amount, ttype FROM wallet_transactions"
)


def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active accounts, which are eligible for scoring."""
    return cohorts.get_active_accounts(_accounts(spark, folder))


ACTIVE_ACCOUNTS_SQL = "SELECT aid, adate FROM wallet_accounts WHERE status"


def blocked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the blocked cohort."""
    return cohorts.get_blocked_accounts(_accounts(spark, folder))


BLOCKED_ACCOUNTS_SQL = "SELECT aid FROM wallet_accounts WHERE NOT status"


def hibernated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hibernated cohort, distinguishing accounts with no transactions from other IDs matching the rule."""
    return cohorts.get_hibernated_accounts(
        _accounts(spark, folder), load_wallet_ledger(spark, folder)
    )


HIBERNATED_ACCOUNTS_SQL = f"""{sql.CURRENT_RULES}
SELECT sleepers.aid,
    CASE WHEN owners.aid IS NULL THEN 'unknown' WHEN status THEN 'no transactions' WHEN NOT status THEN 'blocked'
        ELSE 'no status' END AS reason,
    adate
FROM sleepers LEFT JOIN owners ON sleepers.aid = owners.aid
"""


def non_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions that are not withdrawals."""
    return ledger.non_withdrawals(
        load_wallet_ledger(spark, folder), ANALYSIS_CONFIG.withdrawal_types
    )


NON_WITHDRAWALS_SQL = f"{ABSOLUTE_AMOUNTS_SQL} WHERE NOT {sql.IS_WITHDRAWAL}"


def sole_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger rows of accounts with exactly one transaction."""
    return ledger.sole_transactions(load_wallet_ledger(spark, folder))


SOLE_TRANSACTIONS_SQL = (
    f"{ABSOLUTE_AMOUNTS_SQL} QUALIFY count(aid) OVER (PARTITION BY aid) = 1"
)


def bonus_hunters(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts that only cashed out their sign-up bonus, each with that withdrawal."""
    return ledger.bonus_hunters(load_wallet_ledger(spark, folder), ANALYSIS_CONFIG)


BONUS_HUNTERS_SQL = f"{SOLE_TRANSACTIONS_SQL} AND {sql.IS_WITHDRAWAL} AND amount <= 20"


def unrepeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger rows that occur exactly once, dropping every copy of a duplicate."""
    return ledger.drop_all_duplicates(load_wallet_ledger(spark, folder))


UNREPEATED_ROWS_SQL = f"{ABSOLUTE_AMOUNTS_SQL} QUALIFY count(*) OVER (PARTITION BY aid, tdate, amount, ttype) = 1"


def scoring_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned ledger used for scoring, excluding bonus withdrawals and duplicates."""
    return ledger.scoring_transactions(
        load_wallet_ledger(spark, folder), ANALYSIS_CONFIG
    )


SCORING_TRANSACTIONS_SQL = f"{sql.CURRENT_RULES} SELECT * EXCLUDE (run) FROM counted"


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the full ledger into each account's activity, withdrawal mix and most frequent transaction type."""
    return totals.summarise_account_activity(
        load_wallet_ledger(spark, folder), ANALYSIS_CONFIG.withdrawal_types
    )


ACCOUNT_ACTIVITY_SQL = f"""
SELECT aid, min(tdate) AS min_tdate, max(tdate) AS max_tdate, count(*) AS frequency,
    sum(abs(value)::DOUBLE) AS sum_value, count(*) FILTER (NOT {sql.IS_WITHDRAWAL}) AS non_withdrawals,
    non_withdrawals / frequency AS notPixFrac, first(ttype ORDER BY uses DESC, ttype) AS main_ttype
FROM (SELECT *, count(ttype) OVER (PARTITION BY aid, ttype) AS uses FROM wallet_transactions)
WHERE aid IS NOT NULL GROUP BY aid
"""


def attach_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Join each active account's scoring activity to its activation timestamp."""
    account_totals = totals.compute_account_totals(
        load_wallet_ledger(spark, folder), ANALYSIS_CONFIG
    )
    activity = account_totals.filter(~cohorts.cohort_flags()["bonus_hunter"])
    activity = activity.select("aid", "max_tdate", "frequency", "sum_value")
    return features.attach_activation(activity, active_accounts(spark, folder))


ATTACH_ACTIVATION_SQL = f"""{sql.CURRENT_RULES}
SELECT aid, max(tdate) AS max_tdate, count(*) AS frequency, sum(amount::DOUBLE) AS sum_value, adate
FROM counted JOIN wallet_accounts USING (aid) WHERE status AND adate IS NOT NULL
GROUP BY aid, adate HAVING count(tdate) > 0 AND count(amount) > 0
"""


def _get_scorable_activity(spark: SparkSession, folder: str) -> DataFrame:
    return attach_activation(spark, folder).filter(features.has_features(EXTRACTED_AT))


def recency_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days since the last transaction for each scorable account."""
    return features.recency_days(
        _get_scorable_activity(spark, folder), EXTRACTED_AT
    ).select("aid", "recency")


RECENCY_DAYS_SQL = f"{sql.CURRENT_RULES} SELECT aid, recency FROM features"


def daily_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transactions per day of tenure for each scorable account."""
    return features.daily_frequency(
        _get_scorable_activity(spark, folder), EXTRACTED_AT
    ).select("aid", "mfrequency")


DAILY_FREQUENCY_SQL = f"{sql.CURRENT_RULES} SELECT aid, mfrequency FROM features"


def daily_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume per day of tenure for each scorable account."""
    return features.daily_value(
        _get_scorable_activity(spark, folder), EXTRACTED_AT
    ).select("aid", "mvalue")


DAILY_VALUE_SQL = f"{sql.CURRENT_RULES} SELECT aid, mvalue FROM features"
