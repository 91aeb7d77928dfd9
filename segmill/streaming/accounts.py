"""Account-level streaming jobs: scoring totals and bonus-hunter flags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import is_cash_out, coalesce_zero
from segmill.operators.ledger import (
    to_ledger_rows,
    drop_null_account_ids,
    prepare_ledger,
)
from segmill.plans.incremental import LedgerState
from segmill.sources.batches import KeyedTable
from segmill.sources.settings import pin_settings
from segmill.streaming.base import StreamingTable


class StreamingAccountActivity(StreamingTable):
    """Per-account scoring totals over the feed. A transaction is retracted when a repeat of it arrives."""

    def __init__(self, spark: SparkSession, folder: str, config: RFVConfig) -> None:
        super().__init__(spark, folder)
        self._ledger = LedgerState(spark, folder, config)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.apply(batch_df)

    def read(self) -> DataFrame:
        totals = self._ledger.totals().withColumnRenamed("TPN", "messages")
        return totals.select("aid", "messages", "frequency", "sum_value", "max_tdate")


class BonusHunterMonitor(StreamingTable):
    """Flags accounts whose first transaction cashes out the bonus, and clears the flag on their second.

    The state per account is its ledger row count, its two lowest message ids, and the amount of its first
    transaction if that was a cash-out. Updates to this state are idempotent, so the job doesn't need to
    track processed messages.
    """

    def __init__(self, spark: SparkSession, folder: str, config: RFVConfig) -> None:
        super().__init__(spark, folder)
        pin_settings(spark, folder, **config.bonus_rule)
        self._cash_out = F.when(
            is_cash_out(config.bonus_max_value, config.withdrawal_types),
            F.col("amount"),
        )
        self._history = KeyedTable(
            spark,
            f"{folder}/history",
            "aid bigint, ledger_rows bigint, ledger_cash_out float",
            key=["aid"],
        )
        self._flags = KeyedTable(
            spark,
            f"{folder}/flags",
            "aid bigint, origin string, amount float, cleared_by bigint, first_id bigint, second_id bigint",
            key=["aid"],
        )

    def seed(self, transactions: DataFrame) -> None:
        """Bootstrap the bonus-hunter flags from the existing ledger. No-op if the job was started before."""
        per_account = drop_null_account_ids(prepare_ledger(transactions)).groupBy("aid")
        self._history.seed(
            per_account.agg(
                F.count("*").alias("ledger_rows"),
                F.max(self._cash_out).alias("ledger_cash_out"),
            )
        )
        null_id = F.lit(None).cast("long")
        null_amount = F.lit(None).cast("float")
        state = self._history.read().withColumns(
            {"first_id": null_id, "second_id": null_id, "cash_out": null_amount}
        )
        self._flags.seed(self._flag(state).filter(F.col("amount").isNotNull()))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = drop_null_account_ids(to_ledger_rows(batch_df, keep=["message_id"]))
        affected_accounts = messages.select("aid").distinct()
        stored_messages = self._flags.read(affected_accounts).select(
            "aid",
            F.explode(F.array("first_id", "second_id")).alias("message_id"),
            F.col("amount").alias("cash_out"),
        )
        candidates = (
            messages.select("aid", "message_id", self._cash_out.alias("cash_out"))
            .unionByName(stored_messages.filter(F.col("message_id").isNotNull()))
            .dropDuplicates(["aid", "message_id"])
        )
        # Each task emits only its two lowest ids per account, regardless of the account's message count.
        row_number = F.row_number().over(
            Window.partitionBy("aid").orderBy("message_id")
        )
        first_messages = (
            candidates.withColumn("place", row_number)
            .filter(F.col("place") <= 2)
            .groupBy("aid")
            .agg(
                F.min("message_id").alias("first_id"),
                F.max(F.when(F.col("place") == 2, F.col("message_id"))).alias(
                    "second_id"
                ),
                F.min_by("cash_out", "message_id").alias("cash_out"),
            )
        )
        self._flags.upsert(
            self._flag(
                first_messages.join(
                    self._history.read(affected_accounts), "aid", "left"
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the flagged accounts. A null ``cleared_by`` means the flag is still active."""
        return (
            self._flags.read()
            .filter(F.col("amount").isNotNull())
            .drop("first_id", "second_id")
        )

    @staticmethod
    def _flag(accounts: DataFrame) -> DataFrame:
        from_ledger = coalesce_zero("ledger_rows") == 1
        return accounts.filter(coalesce_zero("ledger_rows") <= 1).withColumns(
            {
                "origin": F.when(from_ledger, "ledger").otherwise("feed"),
                "amount": F.when(from_ledger, F.col("ledger_cash_out")).otherwise(
                    F.col("cash_out")
                ),
                "cleared_by": F.when(from_ledger, F.col("first_id")).otherwise(
                    F.col("second_id")
                ),
            }
        )
