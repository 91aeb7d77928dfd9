"""Transaction-level operators.

*Transactions* are raw rows with a signed ``value``. A *ledger* holds the same rows normalised for
analysis: ``aid``, ``tdate``, an unsigned ``amount`` and ``ttype``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import abs_amount, is_cash_out, is_withdrawal
from segmill.functions.times import utc_column
from segmill.operators.joins import lookup_join, get_shuffle_partitions
from segmill.operators.spread import (
    AccountSpread,
    has_enough_partitions,
    count_row_occurrences,
)
from segmill.sources.schemas import validate_transactions
from segmill.sources.scratch import materialize

LEDGER_COLUMNS = ("aid", "tdate", "amount", "ttype")

# Up to this many partitions, partial aggregation per account is effective, and skew sampling costs more than it saves.
_FEW_PARTITIONS = 8


def to_ledger_rows(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert transactions to ledger rows, passing through the columns in ``keep``."""
    return transactions.select(
        F.col("aid").cast("long"),
        utc_column(transactions, "tdate").alias("tdate"),
        abs_amount(F.col("value")).alias("amount"),
        "ttype",
        *keep,
    )


def prepare_ledger(transactions: DataFrame) -> DataFrame:
    """Validate the transaction schema and convert the rows to a ledger."""
    return to_ledger_rows(validate_transactions(transactions))


def drop_null_account_ids(ledger: DataFrame) -> DataFrame:
    """Drop rows with a null ``aid``."""
    return ledger.filter(F.col("aid").isNotNull())


def non_withdrawals(ledger: DataFrame, withdrawal_types: Sequence[str]) -> DataFrame:
    """Return transactions whose type is null or not in ``withdrawal_types``."""
    return ledger.filter(~is_withdrawal(withdrawal_types))


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def deduplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Deduplicate a ledger like ``count_copies``, partitioned to minimise the shuffle in per-account aggregations."""
    if get_shuffle_partitions(ledger) <= _FEW_PARTITIONS and has_enough_partitions(
        ledger
    ):
        return count_copies(ledger)
    return AccountSpread.probe(ledger).count_copies(ledger).drop("part")


def drop_all_duplicates(df: DataFrame) -> DataFrame:
    """Return rows that occur exactly once. Unlike ``distinct``, this drops every occurrence of a duplicate."""
    return count_row_occurrences(df).filter(F.col("copies") == 1).drop("copies")


def sole_transactions(ledger: DataFrame) -> DataFrame:
    """Return the rows of accounts with exactly one transaction."""
    return lookup_join(
        ledger,
        materialize(_drop_duplicates_single_scan(ledger.select("aid"))),
        ["aid"],
        "left_semi",
    )


def _drop_duplicates_single_scan(ledger: DataFrame) -> DataFrame:
    """Compute ``sole_transactions`` in one scan. Avoid string columns, which force a sort-based aggregation."""
    value_aggs = [
        F.any_value(name).alias(name) for name in ledger.columns if name != "aid"
    ]
    per_account = (
        drop_null_account_ids(ledger)
        .groupBy("aid")
        .agg(F.count("*").alias("TPN"), *value_aggs)
    )
    return per_account.filter(F.col("TPN") == 1).drop("TPN")


def bonus_hunters(ledger: DataFrame, config: RFVConfig) -> DataFrame:
    """Return the rows of accounts whose only transaction is a sign-up bonus cash-out."""
    types = F.lit(list(config.withdrawal_types)).cast("array<string>")
    encoded = ledger.withColumn(
        "ttype", F.array_position(types, F.col("ttype")).cast("int")
    )
    single_txns = _drop_duplicates_single_scan(encoded).withColumn(
        "ttype", F.get(types, F.col("ttype") - 1)
    )
    return single_txns.filter(
        is_cash_out(config.bonus_max_value, config.withdrawal_types)
    )


def scoring_transactions(ledger: DataFrame, config: RFVConfig) -> DataFrame:
    """Return the rows used for scoring, excluding bonus hunters and handling duplicates per ``config.repeats``."""
    valid_ledger = drop_null_account_ids(ledger)
    copies = F.col("copies")
    spread = AccountSpread.probe(valid_ledger)
    is_only_txn = ~spread.is_cut() & (
        F.sum(copies).over(Window.partitionBy("aid", "part")) == 1
    )
    is_bonus_hunter = is_only_txn & is_cash_out(
        config.bonus_max_value, config.withdrawal_types
    )
    df = (
        spread.count_copies(valid_ledger)
        .withColumn("hunts_bonus", is_bonus_hunter)
        .filter(~F.col("hunts_bonus"))
    )
    if config.repeats == "drop_all":
        df = df.filter(copies == 1)
    elif config.repeats == "keep_all":
        df = df.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    return df.select(*ledger.columns)


def label_transactions(
    ledger: DataFrame, segments: DataFrame, row_counts: DataFrame | None = None
) -> DataFrame:
    """Left join transactions to their account's segments: one row per segment, or a null ``group`` if unmatched.

    Pass ``row_counts``, a table of row counts per ``aid``, to skip the scan that detects hot keys.
    """
    return lookup_join(
        ledger, segments.select("aid", "group"), ["aid"], "left", row_counts
    )
