"""Predict from an account's early activity whether it will reach the top value score."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true, is_withdrawal, coalesce_zero
from segmill.functions.scores import MAX_SCORE
from segmill.functions.times import instant, time_bucket, whole_days_between
from segmill.learning.predictors import fit_classifier, predict_probability
from segmill.operators.cohorts import is_active
from segmill.operators.joins import lookup_join, prefilter_by_keys
from segmill.operators.ledger import prepare_ledger
from segmill.operators.totals import named
from segmill.plans.segmentation import Segmentation
from segmill.sources.scratch import materialize


def predict_early_high_value(
    segmentation: Segmentation,
    transactions: DataFrame,
    start: datetime,
    end: datetime,
    model_dir: str,
    early_days: int = 14,
) -> DataFrame:
    """Predict the probability (``chance``) of scoring v = 4 for active accounts activated in ``[start, end)``.

    Features cover only each account's first ``early_days``. The model is trained on accounts activated before
    ``start`` and saved under ``model_dir``. ``top_value`` is the true label, included for backtesting.
    """
    accounts = segmentation.standing.filter(
        is_active() & (F.col("adate") < instant(end))
    ).select("aid", "adate", is_true(F.col("v") == MAX_SCORE).alias("top_value"))
    day, amount = F.col("day"), F.col("amount")
    in_second_half = day >= early_days / 2
    agg_exprs = {
        "early_volume": F.sum(amount),
        "early_count": F.count("*"),
        "second_half_volume": F.sum(F.when(in_second_half, amount)),
        "second_half_count": F.count_if(in_second_half),
        "withdrawals": F.count_if(is_withdrawal(segmentation.config.withdrawal_types)),
        "largest_amount": F.max(amount),
        "last_day": F.max(day),
    }
    ledger = prepare_ledger(transactions).filter(
        F.col("tdate") < instant(end + timedelta(days=early_days))
    )
    early_metrics = (
        _filter_early_transactions(ledger, accounts, early_days)
        .groupBy("aid")
        .agg(*named(agg_exprs))
    )
    feature_cols = {f"log_{name}": F.log1p(name) for name in agg_exprs}
    df = accounts.join(early_metrics, "aid", "left").withColumns(
        {name: coalesce_zero(name) for name in agg_exprs}
    )
    df = materialize(df).withColumns(feature_cols)
    is_train = F.col("adate") < instant(start)
    fit_classifier(df.filter(is_train), list(feature_cols), "top_value", model_dir)
    return predict_probability(df.filter(~is_train), model_dir, "chance").select(
        "aid", "early_volume", "top_value", "chance"
    )


def _filter_early_transactions(
    ledger: DataFrame, accounts: DataFrame, early_days: int
) -> DataFrame:
    """Return the transactions in each account's first ``early_days``, with a zero-based ``day`` column.

    The period spans at most two time buckets, so rows in other buckets are filtered out before the join.
    """
    bucket_size = timedelta(days=early_days)
    join_keys = ["aid", "slot"]
    first_bucket = time_bucket(F.col("adate"), bucket_size)
    windows = accounts.select(
        "aid", "adate", F.explode(F.array(first_bucket, first_bucket + 1)).alias("slot")
    )
    filtered = prefilter_by_keys(
        ledger.withColumn("slot", time_bucket(F.col("tdate"), bucket_size)),
        windows,
        join_keys,
    )
    df = lookup_join(filtered, windows, join_keys).withColumn(
        "day", whole_days_between(F.col("adate"), F.col("tdate"))
    )
    return df.filter(F.col("day").between(0, early_days - 1))
