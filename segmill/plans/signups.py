"""Sign-up cohort analysis, grouping accounts by activation month."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmill.functions.scores import group_or_default
from segmill.functions.times import instant, month_start
from segmill.operators.ledger import prepare_ledger
from segmill.operators.totals import compute_account_volumes
from segmill.plans.segmentation import Segmentation
from segmill.sources.schemas import prepare_accounts


def count_segments_by_signup_month(segmentation: Segmentation) -> DataFrame:
    """Count accounts by sign-up month and segment. ``lift`` is the ratio of cohort share to overall share."""
    accounts = segmentation.primary().filter(F.col("known"))
    counts = accounts.groupBy(
        month_start(F.col("adate")).alias("activation_month"),
        group_or_default().alias("group"),
    ).agg(F.count("*").alias("accounts"))
    cohort_share = F.col("accounts") / F.sum("accounts").over(
        Window.partitionBy("activation_month")
    )
    overall_share = (
        F.sum("accounts").over(Window.partitionBy("group"))
        / accounts.agg(F.count("*")).scalar()
    )
    return counts.withColumns(
        {"share": cohort_share, "lift": cohort_share / overall_share}
    )


def compute_signup_retention(
    accounts: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the share of each cohort that transacts in each month since sign-up, excluding the ``as_of`` month."""
    end = instant(datetime(as_of.year, as_of.month, 1))
    cohorts = prepare_accounts(accounts).filter(F.col("adate") < end)
    cohorts = cohorts.select(
        "aid", month_start(F.col("adate")).alias("activation_month")
    )
    cohort_sizes = cohorts.groupBy("activation_month").agg(
        F.count("*").alias("cohort_size")
    )
    ledger = prepare_ledger(transactions).filter(F.col("tdate") < end)
    month = F.col("month")
    cohort_month = F.col("activation_month")
    age_months = (
        (F.year(month) - F.year(cohort_month)) * 12
        + F.month(month)
        - F.month(cohort_month)
    )
    cohort_activity = (
        compute_account_volumes(ledger, [month_start(F.col("tdate")).alias("month")])
        .join(cohorts, "aid")
        .filter(month >= cohort_month)
        .groupBy(cohort_month, age_months.alias("age_months"))
        .agg(F.count("*").alias("customers"), F.sum("TPV").alias("TPV"))
    )
    retention = (F.col("customers") / F.col("cohort_size")).alias("retention")
    return cohort_activity.join(cohort_sizes, "activation_month").select(
        "activation_month", "age_months", "cohort_size", "customers", retention, "TPV"
    )
