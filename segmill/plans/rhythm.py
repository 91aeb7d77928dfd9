"""Per-account statistics on the time gaps between consecutive transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmill.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    elapsed,
    instant,
    interval_to_micros,
)
from segmill.operators.joins import lookup_join
from segmill.operators.ledger import drop_null_account_ids, prepare_ledger
from segmill.operators.ranking import quantile_of_ranks, value_ranks, with_previous
from segmill.sources.scratch import materialize

MAX_ROWS_PER_WINDOW = 100_000
_MICROS_PER_HOUR = MICROS_PER_SECOND * SECONDS_PER_HOUR


def compute_transaction_gaps(
    transactions: DataFrame,
    as_of: datetime,
    overdue_factor: float = 3.0,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Compute the median gap, maximum gap and overdue flag for each account with at least two gaps.

    Transactions with the same timestamp count once. Most accounts use a window function. Skewed accounts with more
    than ``max_rows_per_window`` rows are distributed across tasks instead, with the same exact result.
    """
    ledger = drop_null_account_ids(prepare_ledger(transactions)).filter(
        F.col("tdate") <= instant(as_of)
    )
    event_times = ledger.select(
        "aid", interval_to_micros(elapsed(as_of, F.col("tdate"))).alias("moment")
    )
    hot_keys = materialize(
        event_times.groupBy("aid")
        .count()
        .filter(F.col("count") > max_rows_per_window)
        .select("aid")
    )
    if hot_keys.isEmpty():
        gaps = _compute_gaps_windowed(event_times)
    else:
        gaps = _compute_gaps_windowed(
            lookup_join(event_times, hot_keys, ["aid"], "left_anti")
        ).unionByName(
            _compute_gaps_distributed(
                lookup_join(event_times, hot_keys, ["aid"], "left_semi")
            )
        )

    inactivity = -F.col("latest")
    durations = {
        "median_gap": F.col("median_gap"),
        "max_gap": F.col("max_gap"),
        "silence": inactivity,
    }
    hour_columns = [
        (duration / _MICROS_PER_HOUR).alias(f"{name}_hours")
        for name, duration in durations.items()
    ]
    is_overdue = (inactivity > F.col("median_gap") * overdue_factor).alias("overdue")
    return gaps.filter(F.col("gaps") >= 2).select(
        "aid", "gaps", *hour_columns, is_overdue
    )


def _compute_gaps_windowed(event_times: DataFrame) -> DataFrame:
    gap = F.col("moment") - F.lag("moment").over(
        Window.partitionBy("aid").orderBy("moment")
    )
    return (
        event_times.withColumn("gap", gap)
        .filter(F.col("gap") > 0)
        .groupBy("aid")
        .agg(
            F.count("*").alias("gaps"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("moment").alias("latest"),
        )
    )


def _compute_gaps_distributed(event_times: DataFrame) -> DataFrame:
    lagged = with_previous(event_times.distinct(), ["aid"], "moment")
    ranks = value_ranks(
        lagged.withColumn("gap", F.col("moment") - F.col("previous")), ["aid"], "gap"
    )
    gaps = ranks.groupBy("aid").agg(
        F.sum("ties").alias("gaps"),
        quantile_of_ranks("gap", 0.5).alias("median_gap"),
        F.max("gap").alias("max_gap"),
    )
    return gaps.join(lagged.groupBy("aid").agg(F.max("moment").alias("latest")), "aid")
