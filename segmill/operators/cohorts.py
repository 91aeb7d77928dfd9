"""The three cohorts that are assigned by rule instead of by score.

* blocked: the account's status is false.
* hibernated: the id occurs exactly once in the union of active accounts and transactions. This matches
  active accounts with no transactions, but also any other id with exactly one.
* bonus hunter: the id's only transaction is a small withdrawal.

An id that is not an active account can therefore be in all three. Set ``exclusive`` to prevent this overlap.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true, coalesce_zero
from segmill.functions.scores import COHORT_RFV, SCORES
from segmill.operators.ledger import drop_null_account_ids


def is_active() -> Column:
    """Return whether ``status`` is true. An account with a null status is neither active nor blocked."""
    return is_true(F.col("status"))


def cohort_flags(exclusive: bool = False) -> dict[str, Column]:
    """Return one boolean column per cohort, derived from ``status``, ``TPN`` and ``cash_outs``."""
    is_eligible = is_active() if exclusive else F.lit(True)
    return {
        "blocked": is_true(~F.col("status")),
        "hibernated": is_eligible
        & (is_active().cast("long") + coalesce_zero("TPN") == 1),
        "bonus_hunter": is_eligible
        & (coalesce_zero("TPN") == 1)
        & (coalesce_zero("cash_outs") == 1),
    }


def get_active_accounts(accounts: DataFrame) -> DataFrame:
    """Return ``aid`` and ``adate`` for the accounts eligible for scoring."""
    return accounts.filter(is_active()).select("aid", "adate")


def get_blocked_accounts(accounts: DataFrame) -> DataFrame:
    """Return the account ids in the blocked cohort."""
    return accounts.filter(~F.col("status")).select("aid")


def outer_join_accounts(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Full outer join accounts and totals on ``aid``. ``known`` is true for ids in ``accounts``, otherwise null."""
    return accounts.withColumn("known", F.lit(True)).join(totals, "aid", "full")


def get_hibernated_accounts(
    accounts: DataFrame, ledger: DataFrame, exclusive: bool = False
) -> DataFrame:
    """Return the hibernated cohort, with the ``reason`` each id matches the rule."""
    counts = drop_null_account_ids(ledger).groupBy("aid").agg(F.count("*").alias("TPN"))
    reason = (
        F.when(F.col("known").isNull(), "unknown")
        .when(F.col("status").isNull(), "no status")
        .when(F.col("status"), "no transactions")
        .otherwise("blocked")
    )
    cohort = outer_join_accounts(accounts, counts).filter(
        cohort_flags(exclusive)["hibernated"]
    )
    return cohort.select("aid", reason.alias("reason"), "adate")


def union_cohorts(
    scored: DataFrame,
    blocked: DataFrame,
    hibernated: DataFrame,
    bonus_hunters: DataFrame,
) -> DataFrame:
    """Union the scored rows with the three cohorts, which get zero scores, their cohort's ``rfv`` and null features."""
    zero_scores = [F.lit(0).cast("long").alias(score) for score in SCORES]
    cohorts = [
        ids.select("aid", *zero_scores, F.lit(rfv).cast("long").alias("rfv"))
        for ids, rfv in zip((blocked, hibernated, bonus_hunters), COHORT_RFV.values())
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), cohorts, scored
    )
