"""Streaming jobs based on inactivity gaps between an account's transactions.

Both jobs bucket time into slots as long as their gap threshold. A qualifying gap cannot fit inside a slot,
so only each slot's first and last transactions are needed. An account has one row per slot regardless of
its transaction volume, and a late message updates only its own slot.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true, total
from segmill.functions.times import elapsed, time_bucket, whole_days_between
from segmill.operators.ledger import to_ledger_rows, prepare_ledger
from segmill.plans.incremental import deduplicate_messages
from segmill.sources.batches import KeyedTable
from segmill.sources.schemas import prepare_accounts
from segmill.sources.settings import pin_settings
from segmill.streaming.base import StreamingTable

_SLOT_KEY = ["aid", "slot"]
_SLOT_SCHEMA = (
    "aid bigint, slot bigint, first_tdate timestamp_ntz, last_tdate timestamp_ntz"
)


class ActivitySessions(StreamingTable):
    """Sessionizes each account's messages, starting a new session after a gap longer than ``max_gap``."""

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=72)
    ) -> None:
        super().__init__(spark, folder)
        pin_settings(spark, folder, max_gap_seconds=max_gap.total_seconds())
        self._max_gap = max_gap
        self._slots = KeyedTable(
            spark,
            f"{folder}/slots",
            f"{_SLOT_SCHEMA}, TPN bigint, TPV double",
            _SLOT_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        ledger = to_ledger_rows(
            deduplicate_messages(stream.dropna(subset=["aid", "tdate"]))
        )
        return ledger.groupBy(
            "aid", time_bucket(F.col("tdate"), self._max_gap).alias("slot")
        ).agg(
            F.min("tdate").alias("first_tdate"),
            F.max("tdate").alias("last_tdate"),
            F.count("*").alias("TPN"),
            total("amount").alias("TPV"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._slots.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        account_window = Window.partitionBy("aid").orderBy("slot")
        gap = elapsed(F.lag("last_tdate").over(account_window), F.col("first_tdate"))
        return (
            self._slots.read()
            .withColumn("breaks", is_true(gap > self._max_gap))
            .withColumn("spell", F.count_if("breaks").over(account_window))
            .groupBy("aid", "spell")
            .agg(
                F.min("first_tdate").alias("first_tdate"),
                F.max("last_tdate").alias("last_tdate"),
                F.sum("TPN").alias("TPN"),
                F.sum("TPV").alias("TPV"),
            )
            .drop("spell")
        )


class Reactivations(StreamingTable):
    """Detects messages that follow at least ``min_days`` of inactivity.

    Inactivity is measured from the account's previous transaction, in the ledger or the feed. If there is
    none, the message is flagged as ``first_use`` and inactivity is measured from account activation.
    """

    def __init__(self, spark: SparkSession, folder: str, min_days: int = 60) -> None:
        super().__init__(spark, folder)
        pin_settings(spark, folder, min_days=min_days)
        self._min_days = min_days
        self._activations = KeyedTable(
            spark, f"{folder}/activations", "aid bigint, adate timestamp_ntz", ["aid"]
        )
        self._slots = KeyedTable(
            spark,
            f"{folder}/slots",
            f"{_SLOT_SCHEMA}, first_live timestamp_ntz",
            _SLOT_KEY,
        )
        self._reported = KeyedTable(
            spark,
            f"{folder}/reactivations",
            "aid bigint, slot bigint, tdate timestamp_ntz, silent_since timestamp_ntz, "
            "silent_days bigint, first_use boolean",
            _SLOT_KEY,
        )

    def seed(self, accounts: DataFrame, transactions: DataFrame) -> None:
        """Bootstrap the state from historical data. No-op if the job was started before."""
        self._slots.seed(
            self._merge(self._as_slots(prepare_ledger(transactions), live=False))
        )
        self._activations.seed(prepare_accounts(accounts))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_slots = self._as_slots(batch_df, live=True)
        stored_slots = self._slots.read(incoming_slots.select(*_SLOT_KEY).distinct())
        self._slots.upsert(self._merge(incoming_slots.unionByName(stored_slots)))

        affected_accounts = incoming_slots.select("aid").distinct()
        previous_tdate = F.lag("last_tdate").over(
            Window.partitionBy("aid").orderBy("slot")
        )
        tdate = F.col("first_live")
        is_reactivation = (tdate == F.col("first_tdate")) & (
            F.col("silent_days") >= self._min_days
        )
        self._reported.upsert(
            self._slots.read(affected_accounts)
            .join(self._activations.read(affected_accounts), "aid", "left")
            .withColumns(
                {
                    "silent_since": F.coalesce(previous_tdate, "adate"),
                    "first_use": previous_tdate.isNull(),
                }
            )
            .filter(tdate.isNotNull())
            .withColumns(
                {
                    "tdate": tdate,
                    "silent_days": whole_days_between(F.col("silent_since"), tdate),
                }
            )
            .withColumn("deleted", ~is_true(is_reactivation))
        )

    def read(self) -> DataFrame:
        return self._reported.read().drop("slot")

    def _as_slots(self, df: DataFrame, live: bool) -> DataFrame:
        tdate = F.col("tdate")
        return df.dropna(subset=["aid", "tdate"]).select(
            "aid",
            time_bucket(tdate, timedelta(days=self._min_days)).alias("slot"),
            tdate.alias("first_tdate"),
            tdate.alias("last_tdate"),
            F.when(F.lit(live), tdate).alias("first_live"),
        )

    @staticmethod
    def _merge(slots: DataFrame) -> DataFrame:
        """Aggregate to one row per account and slot. Min and max are idempotent, so redeliveries are safe."""
        return slots.groupBy(*_SLOT_KEY).agg(
            F.min("first_tdate").alias("first_tdate"),
            F.max("last_tdate").alias("last_tdate"),
            F.min("first_live").alias("first_live"),
        )
