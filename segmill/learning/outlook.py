"""Account-level forecasts of churn risk and future transaction volume.

Both models are trained on a snapshot taken one horizon before the cutoff, with labels fully observed by the
cutoff. They then predict from the cutoff, so no later data leaks into training or features.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import total
from segmill.functions.times import instant, whole_days_between, in_time_range
from segmill.learning.predictors import (
    fit_classifier,
    fit_volume,
    predict_probability,
    predict_volume,
)
from segmill.operators.cohorts import get_active_accounts
from segmill.operators.ledger import prepare_ledger
from segmill.operators.totals import named
from segmill.sources.schemas import prepare_accounts
from segmill.sources.scratch import materialize

HORIZON = timedelta(days=90)

# Lengths of the feature lookback windows, as multiples of the horizon.
_LOOKBACK_FACTORS = {"latest": 1 / 9, "recent": 1 / 3, "past": 1, "long": 2}
_WINDOW_NAMES = (*_LOOKBACK_FACTORS, "ever")


def churn_risk(
    accounts: DataFrame,
    transactions: DataFrame,
    cut: datetime,
    folder: str,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Predict churn for accounts that transacted in the horizon before the cutoff.

    ``risk`` is the probability of no transactions in the next horizon, and ``churned`` is the observed
    outcome, for backtesting. The model is saved under ``folder``.
    """
    train_df, current_df = (
        snapshot_df.filter(F.col("past_count") > 0).withColumn(
            "churned", F.col("actual_count") == 0
        )
        for snapshot_df in _build_history_snapshots(
            accounts, transactions, cut, horizon
        )
    )
    fit_classifier(train_df, list(_feature_columns()), "churned", folder)
    return predict_probability(current_df, folder, "risk").select(
        "aid", "recency", "churned", "risk"
    )


def future_value(
    accounts: DataFrame,
    transactions: DataFrame,
    cut: datetime,
    folder: str,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Return the next horizon's ``predicted_volume`` for accounts that transacted by the cutoff.

    ``past_volume`` and ``actual_volume`` cover the horizons before and after the cutoff, for
    backtesting. The model is saved under ``folder``.
    """
    train_df, current_df = _build_history_snapshots(
        accounts, transactions, cut, horizon
    )
    fit_volume(train_df, list(_feature_columns()), "actual_volume", folder)
    forecast_df = predict_volume(current_df, folder, "predicted_volume")
    return forecast_df.select("aid", "past_volume", "actual_volume", "predicted_volume")


def _build_history_snapshots(
    accounts: DataFrame, transactions: DataFrame, cut: datetime, horizon: timedelta
) -> list[DataFrame]:
    """Return snapshots of the active accounts at ``cut - horizon`` and at ``cut``, scanning the ledger once."""
    snapshot_aggs = {
        "training": _aggregate_at_cutoff(cut - horizon, horizon),
        "current": _aggregate_at_cutoff(cut, horizon),
    }
    ledger_df = prepare_ledger(transactions).filter(
        F.col("tdate") <= instant(cut + horizon)
    )
    active_df = get_active_accounts(prepare_accounts(accounts))
    snapshots_df = materialize(
        ledger_df.groupBy("aid")
        .agg(*named(snapshot_aggs))
        .join(active_df, "aid")
        .drop("adate")
    )
    return [
        snapshots_df.select("aid", f"{name}.*")
        .filter(F.col("ever_count") > 0)
        .withColumns(_feature_columns())
        for name in snapshot_aggs
    ]


def _aggregate_at_cutoff(cut: datetime, horizon: timedelta) -> Column:
    """Aggregate an account's history up to the cutoff and its ``actual`` activity in the next horizon."""
    tdate = F.col("tdate")
    window_filters = {
        name: in_time_range(tdate, cut - horizon * factor, cut)
        for name, factor in _LOOKBACK_FACTORS.items()
    }
    window_filters |= {
        "ever": tdate <= instant(cut),
        "actual": in_time_range(tdate, cut, cut + horizon),
    }
    past_tdate = F.when(window_filters["ever"], tdate)
    return F.struct(
        whole_days_between(F.max(past_tdate), cut).alias("recency"),
        whole_days_between(F.min(past_tdate), cut).alias("age"),
        *(
            F.count_if(in_window).alias(f"{name}_count")
            for name, in_window in window_filters.items()
        ),
        *(
            total(F.when(in_window, F.col("amount"))).alias(f"{name}_volume")
            for name, in_window in window_filters.items()
        ),
    )


def _feature_columns() -> dict[str, Column]:
    recency, age = F.col("recency"), F.col("age")
    numeric_cols = [
        "recency",
        "age",
        *(
            f"{window}_{measure}"
            for window in _WINDOW_NAMES
            for measure in ("count", "volume")
        ),
    ]
    # Log of the expected number of transactions since the last one, at the account's historical rate.
    log_missed = F.log1p(F.col("ever_count") / (age - recency + 1) * recency)
    return {
        **{f"log_{name}": F.log1p(name) for name in numeric_cols},
        "log_missed": log_missed,
        "silent_share": recency / (age + 1),
        "volume_at_risk": log_missed * F.log1p("past_volume"),
    }
