"""Aggregate the ledger to account level.

This is the only segmentation step that processes individual transactions. Its totals can be stored at a finer
grain (by type, by month) and merged later, because duplicates of a transaction always fall in the same group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import is_cash_out, is_withdrawal, total
from segmill.operators.ledger import (
    LEDGER_COLUMNS,
    deduplicate_transactions,
    drop_null_account_ids,
)

TOTALS_SCHEMA = (
    "TPN bigint, TPV double, non_withdrawals bigint, cash_outs bigint, "
    "frequency bigint, sum_value double, max_tdate timestamp_ntz"
)
ADDITIVE_TOTALS = ("TPN", "TPV", "non_withdrawals", "cash_outs", "frequency")


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def count_ledger_copies(ledger: DataFrame) -> DataFrame:
    """Return the distinct transactions with a non-null ``aid``, and their occurrence counts in ``copies``."""
    return deduplicate_transactions(
        drop_null_account_ids(ledger).select(*LEDGER_COLUMNS)
    )


def total_aggregates(
    config: RFVConfig, copies_column: str = "copies"
) -> dict[str, Column]:
    """Return the aggregate expressions that compute totals from ``count_ledger_copies`` output.

    ``TPN`` (count), ``TPV`` (volume), ``non_withdrawals`` and ``cash_outs`` cover every row, and are used for
    cohorts and reports. ``frequency``, ``sum_value`` and ``max_tdate`` cover only the rows used for scoring.
    """
    copies = F.col(copies_column)
    amount = F.col("amount").cast("double")
    scoring_weight = {
        "drop_all": F.when(copies == 1, 1),
        "keep_one": F.when(copies > 0, 1),
        "keep_all": F.when(copies > 0, copies),
    }[config.repeats]
    return {
        "TPN": total(copies),
        "TPV": total(amount * copies),
        "non_withdrawals": total(
            F.when(~is_withdrawal(config.withdrawal_types), copies)
        ),
        "cash_outs": total(
            F.when(is_cash_out(config.bonus_max_value, config.withdrawal_types), copies)
        ),
        "frequency": total(scoring_weight),
        "sum_value": F.sum(amount * scoring_weight),
        "max_tdate": F.max(F.when(scoring_weight.isNotNull(), F.col("tdate"))),
    }


def type_volume(ttype: str) -> Column:
    """Return an aggregate over ``count_ledger_copies`` output that computes the ``TPV`` of one transaction type."""
    return F.sum(
        F.when(
            F.col("ttype") == ttype, F.col("amount").cast("double") * F.col("copies")
        )
    )


def rollup_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    sums = {name: F.sum(name) for name in (*ADDITIVE_TOTALS, "sum_value")}
    return {**sums, "max_tdate": F.max("max_tdate")}


def compute_account_totals(
    ledger: DataFrame,
    config: RFVConfig,
    by: Sequence[Column | str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``total_aggregates`` and any ``extra`` aggregates, grouped by account and the ``by`` expressions."""
    return (
        count_ledger_copies(ledger)
        .groupBy("aid", *by)
        .agg(*named({**total_aggregates(config), **(extra or {})}))
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Roll finer-grained totals up to one row per account."""
    return totals.groupBy("aid").agg(*named(rollup_aggregates()))


def compute_account_volumes(
    ledger: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``TPN`` and ``TPV`` per ``aid``, including null. They need no deduplication, so one shuffle is enough."""
    return ledger.groupBy("aid", *by).agg(
        F.count("*").alias("TPN"), total("amount").alias("TPV")
    )


def summarise_account_activity(
    ledger: DataFrame, withdrawal_types: Sequence[str]
) -> DataFrame:
    """Compute each account's date range, totals, non-withdrawal fraction and most frequent type over all input rows."""
    by_type = (
        drop_null_account_ids(ledger)
        .groupBy("aid", "ttype")
        .agg(
            F.min("tdate").alias("min_tdate"),
            F.max("tdate").alias("max_tdate"),
            F.count("*").alias("rows"),
            F.sum("amount").alias("sum_value"),
        )
    )
    type_sort_key = F.when(
        F.col("ttype").isNotNull(), F.struct(-F.col("rows"), "ttype")
    )
    non_withdrawals = total(F.when(~is_withdrawal(withdrawal_types), F.col("rows")))
    return by_type.groupBy("aid").agg(
        F.min("min_tdate").alias("min_tdate"),
        F.max("max_tdate").alias("max_tdate"),
        F.sum("rows").alias("frequency"),
        F.sum("sum_value").alias("sum_value"),
        non_withdrawals.alias("non_withdrawals"),
        (non_withdrawals / F.sum("rows")).alias("notPixFrac"),
        F.min_by("ttype", type_sort_key).alias("main_ttype"),
    )
