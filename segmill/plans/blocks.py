"""Report transaction activity during periods when accounts were blocked."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import is_true, is_withdrawal, total
from segmill.functions.times import instant
from segmill.operators.joins import prefilter_by_keys
from segmill.operators.ledger import drop_null_account_ids, prepare_ledger
from segmill.operators.ranking import with_running_max
from segmill.sources.schemas import prepare_status_history
from segmill.sources.scratch import materialize


def get_status_changes(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each change in an account's ``blocked`` status, with its effective time (``since``) and ``reason``."""
    latest_entry = F.max_by(
        F.struct(is_true(~F.col("status")).alias("blocked"), "reason"), "entry_id"
    )
    was_blocked = F.lag("blocked", default=False).over(
        Window.partitionBy("aid").orderBy("since")
    )
    return (
        prepare_status_history(history)
        .filter(F.col("effective_at") <= instant(as_of))
        .groupBy("aid", F.col("effective_at").alias("since"))
        .agg(latest_entry.alias("entry"))
        .select("aid", "since", "entry.*")
        .withColumn("turns", F.col("blocked") != was_blocked)
        .filter("turns")
        .drop("turns")
    )


def summarise_blocked_activity(
    history: DataFrame, transactions: DataFrame, config: RFVConfig
) -> DataFrame:
    """Return each account's blocked periods up to ``as_of``, with the transaction totals for each period.

    A period includes ``blocked_at`` and excludes ``ended_at``, which is null for open periods. ``returned_at`` is the
    time of the first transaction after the period. Transactions are assigned to periods by a running maximum over
    evenly sized time slices, which avoids join fan-out and task skew for high-volume, frequently blocked accounts.
    """
    status_changes = materialize(get_status_changes(history, config.as_of))
    ledger = drop_null_account_ids(prepare_ledger(transactions)).filter(
        F.col("tdate") <= instant(config.as_of)
    )
    withdrawal_amount = F.when(is_withdrawal(config.withdrawal_types), F.col("amount"))
    events = (
        prefilter_by_keys(ledger, status_changes, ["aid"])
        .unionByName(
            status_changes.select("aid", F.col("since").alias("tdate"), "since"),
            allowMissingColumns=True,
        )
        .groupBy("aid", "tdate")
        .agg(
            F.count_if(F.col("since").isNull()).alias("TPN"),
            total("amount").alias("TPV"),
            total(withdrawal_amount).alias("withdrawn"),
            F.max("since").alias("since"),
        )
    )
    metrics = ("TPN", "TPV", "withdrawn")
    first_tdate = F.min(F.when(F.col("TPN") > 0, F.col("tdate"))).alias("first")
    period_events = with_running_max(events, ["aid"], "tdate", "since")
    activity = period_events.groupBy("aid", "since").agg(
        first_tdate, *(F.sum(name).alias(name) for name in metrics)
    )
    desc_window = Window.partitionBy("aid").orderBy(F.desc("since"))
    periods = status_changes.join(activity, ["aid", "since"]).select(
        "aid",
        F.col("since").alias("blocked_at"),
        F.lag("since").over(desc_window).alias("ended_at"),
        "reason",
        *metrics,
        F.min("first")
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("returned_at"),
        "blocked",
    )
    return periods.filter("blocked").drop("blocked")
