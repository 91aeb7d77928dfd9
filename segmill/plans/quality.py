"""Data quality checks for the inputs and for records that the segmentation excludes or double-counts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import total
from segmill.functions.scores import COHORT_RFV, NO_SEGMENT, SEGMENT_ORDER
from segmill.functions.times import days_since, instant, month_start
from segmill.operators.ledger import (
    LEDGER_COLUMNS,
    to_ledger_rows,
    drop_null_account_ids,
    prepare_ledger,
)
from segmill.operators.segments import is_scored, is_segmented
from segmill.operators.spread import AccountSpread, count_row_occurrences
from segmill.operators.totals import compute_account_volumes
from segmill.plans.segmentation import Segmentation
from segmill.sources.raw_accounts import STANDARD_LAYOUT, RawAccountLayout
from segmill.sources.schemas import prepare_accounts, validate_transactions


def build_quality_report(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    expected_types: Sequence[str],
) -> DataFrame:
    """Count ledger rows per month for each quality issue that distorts scores. A row can have multiple issues."""
    aid, tdate, amount, ttype = map(F.col, LEDGER_COLUMNS)
    known_accounts = prepare_accounts(accounts).select(
        "aid", "adate", F.lit(True).alias("known")
    )
    ledger = prepare_ledger(transactions)
    salting = AccountSpread.probe(ledger)
    checks = {
        "null_aid": aid.isNull(),
        "null_value": amount.isNull(),
        "null_ttype": ttype.isNull(),
        "unknown_aid": aid.isNotNull() & F.col("known").isNull(),
        "zero_value": amount == 0,
        "odd_ttype": ttype.isNotNull() & ~ttype.isin(*expected_types),
        "future_dated": tdate > instant(as_of),
        "before_activation": tdate < F.col("adate"),
        "repeated": F.col("copies") > 1,
    }
    return (
        salting.count_copies(ledger)
        .join(salting.to_every_part(known_accounts), ["aid", "part"], "left")
        .groupBy(month_start(tdate).alias("month"))
        .agg(
            total("copies").alias("row_count"),
            *(
                total(F.when(condition, F.col("copies"))).alias(name)
                for name, condition in checks.items()
            ),
        )
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return the duplicate groups excluded from scoring. A ``reversal`` has both positive and negative values."""
    sign_flags = {"negatives": F.col("value") < 0, "positives": F.col("value") > 0}
    kind = F.when(
        (F.col("negatives") > 0) & (F.col("positives") > 0), "reversal"
    ).otherwise("repeat")
    ledger = drop_null_account_ids(
        to_ledger_rows(validate_transactions(transactions), keep=["value"])
    )
    return (
        count_row_occurrences(
            ledger.withColumns(sign_flags).drop("value"), flags=list(sign_flags)
        )
        .filter(F.col("copies") > 1)
        .select(*LEDGER_COLUMNS, "copies", "negatives", kind.alias("kind"))
    )


def find_unsegmented_accounts(segmentation: Segmentation) -> DataFrame:
    """Return unsegmented ids with the first matching reason and their transaction count and volume."""
    reason = (
        F.when(F.col("known").isNull(), "unknown")
        .when(F.col("status").isNull(), "no status")
        .when(F.col("adate").isNull(), "no activation")
        .when(days_since(F.col("adate"), segmentation.config.as_of) < 1, "too new")
        .when(F.col("frequency") == 0, "only repeats")
        .when(F.col("max_tdate").isNull(), "no time")
        .otherwise("no amount")
    )
    return (
        segmentation.primary()
        .filter(~is_segmented())
        .select("aid", reason.alias("reason"), "TPN", "TPV")
    )


def reconcile_summary(segmentation: Segmentation, transactions: DataFrame) -> DataFrame:
    """Reconcile ledger totals with reported totals for each combination of segment memberships.

    The report counts a transaction once per segment its id belongs to, so between zero and three times.
    """
    cohorts = [
        F.when(F.col(flag), SEGMENT_ORDER[rfv]) for flag, rfv in COHORT_RFV.items()
    ]
    groups = [*cohorts, F.when(is_scored(), F.col("group"))]
    account_totals = segmentation.primary().select(
        "aid",
        "TPN",
        "TPV",
        F.concat_ws("+", *groups).alias("groups"),
        sum(group.isNotNull().cast("int") for group in groups).alias("group_count"),
    )
    null_id_totals = compute_account_volumes(
        prepare_ledger(transactions).filter(F.col("aid").isNull())
    )
    group_count = F.col("group_count")
    return (
        account_totals.unionByName(
            null_id_totals.withColumn("group_count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy(
            F.when(group_count > 0, F.col("groups"))
            .otherwise(NO_SEGMENT)
            .alias("membership"),
            group_count,
        )
        .agg(
            F.count("aid").alias("accounts"),
            F.sum("TPN").alias("TPN"),
            F.sum("TPV").alias("TPV"),
        )
        .withColumns(
            {
                "reported_TPN": F.col("TPN") * group_count,
                "reported_TPV": F.col("TPV") * group_count,
            }
        )
    )


def find_source_mismatches(
    accounts: DataFrame, raw: DataFrame, layout: RawAccountLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return ids whose account table and operational table records differ, with the first matching ``issue``."""
    wallet = prepare_accounts(accounts).withColumn("in_wallet", F.lit(True))
    operational = (
        layout.read(raw)
        .withColumnRenamed("status", "raw_status")
        .withColumn("in_raw", F.lit(True))
    )
    same_day = (
        F.col("adate").cast("date").eqNullSafe(F.col("activated_at").cast("date"))
    )
    issue = (
        F.when(F.col("in_raw").isNull(), "only wallet")
        .when(F.col("in_wallet").isNull(), "only raw")
        .when(~F.col("status").eqNullSafe(F.col("raw_status")), "status")
        .when(~same_day, "activation")
    )
    comparison = wallet.join(operational, "aid", "full").select(
        "aid", issue.alias("issue"), "status", "raw_status", "adate", "activated_at"
    )
    return comparison.filter(F.col("issue").isNotNull())
