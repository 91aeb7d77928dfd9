"""Approximate reports built on sketches: fixed-size, mergeable summaries with a small, bounded error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.functions.times import month_start
from segmill.operators.joins import lookup_join
from segmill.operators.ledger import drop_null_account_ids, prepare_ledger
from segmill.operators.quantiles import sketched_quantiles
from segmill.operators.totals import compute_account_volumes
from segmill.plans.segmentation import Segmentation
from segmill.sources.scratch import materialize

# 2**14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8%.
HLL_PRECISION = 14
GRAINS = ("month", "quarter", "year")


def _account_sketch() -> Column:
    return F.hll_sketch_agg("aid", HLL_PRECISION).alias("sketch")


def _estimate_distinct_accounts(sketch: Column | str = "sketch") -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def save_customer_sketches(
    segmentation: Segmentation, transactions: DataFrame, folder: str
) -> None:
    """Overwrite ``<folder>/customer_sketches`` with ``TPN`` and a customer HLL sketch per segment and month."""
    dated_ledger = prepare_ledger(transactions).filter(F.col("tdate").isNotNull())
    sketches = (
        compute_account_volumes(
            dated_ledger, [month_start(F.col("tdate")).alias("month")]
        )
        .join(segmentation.members().select("aid", "group").dropna(), "aid")
        .groupBy("group", "month")
        .agg(F.sum("TPN").alias("TPN"), _account_sketch())
    )
    sketches.write.mode("overwrite").parquet(f"{folder}/customer_sketches")


def estimate_customers_per_period(
    spark: SparkSession, folder: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return transaction counts and estimated customers per segment and period, using only the saved sketches."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        spark.read.parquet(f"{folder}/customer_sketches")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("group", "grain", "period_start")
        .agg(
            F.sum("TPN").alias("TPN"), _estimate_distinct_accounts().alias("customers")
        )
    )


def estimate_rolling_active_accounts(
    transactions: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct accounts over the trailing windows ending on each day with transactions.

    The ledger is aggregated to one sketch per day. Only the sketches are exploded across the window days.
    """
    daily_sketches = (
        prepare_ledger(transactions)
        .dropna(subset=["aid", "tdate"])
        .groupBy(F.col("tdate").cast("date").alias("day"))
        .agg(F.count("*").alias("TPN"), _account_sketch())
    )
    age = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("activity_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("TPN"))).alias("TPN"),
            *(
                _estimate_distinct_accounts(F.when(age < days, F.col("sketch"))).alias(
                    f"active_{days}"
                )
                for days in windows
            ),
        )
        .filter(F.col("TPN").isNotNull())
    )


def estimate_amount_percentiles(
    segmentation: Segmentation,
    transactions: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Return approximate amount percentiles per segment and type, with the exact count and maximum."""
    amounts = prepare_ledger(transactions).select("aid", "ttype", "amount").dropna()
    groups = segmentation.members().select("aid", "group").dropna()
    amount = F.col("amount").cast("double")
    estimates = sketched_quantiles(
        amount, [percent / 100 for percent in percents], rank_error
    )
    return (
        lookup_join(amounts, groups, ["aid"])
        .groupBy("group", "ttype")
        .agg(
            F.count("*").alias("tickets"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
            F.max(amount).alias("max_amount"),
        )
    )


def find_heavy_hitters(
    transactions: DataFrame, house_accounts: DataFrame, share: float = 0.002
) -> DataFrame:
    """Find the most frequent accounts in the ledger and flag those listed in ``house_accounts``.

    Every account with at least ``share`` of the rows is returned, and none with less than half of that. Each
    input partition computes its own approximate top-k, so the ledger is never shuffled. A partition undercounts
    an account by less than ``share / 4`` of its rows, regardless of row order.
    """
    top_k = F.lit(math.ceil(8 / share))
    max_items_tracked = F.lit(math.ceil(64 / share))
    partition_stats = materialize(
        drop_null_account_ids(prepare_ledger(transactions))
        .groupBy(F.spark_partition_id().alias("part"))
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k", "aid", top_k, max_items_tracked).alias(
                "top"
            ),
        )
    )
    heavy_hitters = (
        partition_stats.select(F.inline("top").alias("aid", "TPN"))
        .groupBy("aid")
        .agg(F.sum("TPN").alias("TPN"))
        .withColumn("ledger_rows", partition_stats.agg(F.sum("rows")).scalar())
        .filter(F.col("TPN") >= 0.75 * share * F.col("ledger_rows"))
    )
    house_flags = house_accounts.select("aid", F.lit(True).alias("listed")).distinct()
    return heavy_hitters.join(house_flags, "aid", "left").select(
        *heavy_hitters.columns, F.col("listed").isNotNull().alias("is_house")
    )
