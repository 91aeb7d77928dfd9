"""Acquisition, churn and reactivation. Both analyses first aggregate the ledger to one row per account and period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true
from segmill.functions.times import month_start
from segmill.operators.ledger import drop_null_account_ids, prepare_ledger
from segmill.operators.totals import compute_account_volumes

# Minimum number of active days for an account to count as established.
ESTABLISHED_DAYS = 10


def _filter_ledger_before(transactions: DataFrame, end: date) -> DataFrame:
    return drop_null_account_ids(prepare_ledger(transactions)).filter(
        F.col("tdate") < F.lit(end).cast("timestamp_ntz")
    )


def compute_volume_bridge(transactions: DataFrame, today: date) -> DataFrame:
    """Break down the month-over-month volume change for each complete month before ``today``.

    Returns, per month and ``movement`` (new, returned, retained or lapsed), the number of ``accounts`` and the volume
    ``gained`` and ``lost`` versus the previous month. Gains minus losses equal the month's change in total volume.
    """
    end = today.replace(day=1)
    month, volume = F.col("month"), F.col("TPV")
    window = Window.partitionBy("aid").orderBy(month)
    previous_active_month = F.lag(month).over(window)
    next_month = F.add_months(month, 1)
    is_retained = previous_active_month == F.add_months(month, -1)

    def build_entry(period: Column, movement: Column, change: Column) -> Column:
        return F.struct(
            period.alias("month"), movement.alias("movement"), change.alias("change")
        )

    category = (
        F.when(is_retained, "retained")
        .when(previous_active_month.isNull(), "new")
        .otherwise("returned")
    )
    active_entry = build_entry(
        month,
        category,
        volume - F.when(is_retained, F.lag(volume).over(window)).otherwise(0),
    )
    lapses = ~is_true(F.lead(month).over(window) == next_month) & (next_month < end)
    entries = F.array_compact(
        F.array(
            active_entry,
            F.when(lapses, build_entry(next_month, F.lit("lapsed"), -volume)),
        )
    )
    return (
        compute_account_volumes(
            _filter_ledger_before(transactions, end),
            [month_start(F.col("tdate")).alias("month")],
        )
        .select(entries.alias("steps"))
        .select(F.inline("steps"))
        .groupBy("month", "movement")
        .agg(
            F.count("*").alias("accounts"),
            F.sum(F.greatest("change", F.lit(0))).alias("gained"),
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("lost"),
        )
    )


def compute_inactivity_survival_curves(
    transactions: DataFrame, today: date
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for days of inactivity, to help choose a churn threshold.

    Each active day before ``today`` starts an inactivity period, with a ``stage`` of first, early or established.
    Ongoing periods are right-censored: they count as ``at_risk`` for their observed duration. Returns one row
    per stage and duration with at least one return to activity.
    """
    day = F.col("day")
    account_window = Window.partitionBy("aid").orderBy("day")
    rank = F.row_number().over(account_window)
    next_active_day = F.lead(day).over(account_window)
    active_days = (
        _filter_ledger_before(transactions, today)
        .select("aid", F.col("tdate").cast("date").alias("day"))
        .distinct()
    )
    inactivity_periods = active_days.select(
        F.when(rank == 1, "first")
        .when(rank < ESTABLISHED_DAYS, "early")
        .otherwise("established")
        .alias("stage"),
        F.datediff(F.coalesce(next_active_day, F.lit(today - timedelta(days=1))), day)
        .cast("long")
        .alias("days"),
        next_active_day.isNotNull().alias("ended"),
    )
    by_stage = Window.partitionBy("stage")
    return (
        inactivity_periods.groupBy("stage", "days")
        .agg(F.count("*").alias("at_risk"), F.count_if("ended").alias("returned"))
        .withColumn("at_risk", F.sum("at_risk").over(by_stage.orderBy(F.desc("days"))))
        .filter(F.col("returned") > 0)
        .withColumn(
            "still_silent",
            F.product(1 - F.col("returned") / F.col("at_risk")).over(
                by_stage.orderBy("days")
            ),
        )
    )
