"""Segment-level streaming jobs."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import is_withdrawal, total
from segmill.functions.scores import group_or_default
from segmill.functions.times import hour_start
from segmill.operators.joins import prefilter_by_keys
from segmill.operators.ledger import to_ledger_rows
from segmill.plans.incremental import (
    AccountTable,
    LedgerState,
    SegmentTable,
    deduplicate_messages,
)
from segmill.plans.segmentation import segment_from_totals
from segmill.sources.batches import KeyedTable
from segmill.sources.scratch import scratch_scope
from segmill.sources.settings import pin_settings
from segmill.streaming.base import StreamingTable


def union_wallet_events(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Union both streams so they share one checkpoint. Each row has a ``message_id`` or a ``change_id``."""
    return feed.unionByName(changes, allowMissingColumns=True)


class StreamingSegments(StreamingTable):
    """Maintains the segment table from a ``union_wallet_events`` stream.

    Each batch updates the affected totals and accounts. Bin edges depend on the whole population, so all
    accounts are then rescored from their stored totals, and only changed rows are written.

    With ``follow_clock``, each batch is scored as of its processing time instead of ``config.as_of``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: RFVConfig,
        follow_clock: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        self._config = config
        self._follow_clock = follow_clock
        self._ledger = LedgerState(spark, f"{folder}/ledger", config)
        self._accounts = AccountTable(spark, f"{folder}/accounts")
        self._segments = SegmentTable(spark, f"{folder}/segments", key=["aid", "rfv"])

    def seed(self, accounts: DataFrame, transactions: DataFrame) -> None:
        """Bootstrap the state from historical data, unless already seeded, and publish the segments."""
        self._ledger.seed(transactions)
        self._accounts.seed(accounts)
        self._publish()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.apply(batch_df.filter(F.col("message_id").isNotNull()))
        self._accounts.merge(batch_df.filter(F.col("change_id").isNotNull()))
        self._publish()

    def read(self) -> DataFrame:
        return self._segments.read()

    def _publish(self) -> None:
        config = (
            replace(self._config, as_of=datetime.now(UTC))
            if self._follow_clock
            else self._config
        )
        with scratch_scope():
            segmentation = segment_from_totals(
                self._accounts.read(), self._ledger.totals(), config
            )
            self._segments.merge(self._segments.changes_to(segmentation.members()))


class HourlyVolume(StreamingTable):
    """Transaction count, volume and withdrawal mix per clock hour and segment.

    ``segments`` is the latest published table. A message counts toward every segment its account belongs to.
    """

    _KEY = ("hour_start", "group")
    _SUMS = ("TPN", "TPV", "non_withdrawals")

    def __init__(
        self, spark: SparkSession, folder: str, segments: DataFrame, config: RFVConfig
    ) -> None:
        super().__init__(spark, folder)
        pin_settings(
            spark, folder, withdrawal_types=sorted(set(config.withdrawal_types))
        )
        schema = "hour_start timestamp_ntz, group string, TPN bigint, TPV double, non_withdrawals bigint"
        self._groups = segments.select("aid", "group")
        self._withdrawal = is_withdrawal(config.withdrawal_types)
        self._hours = KeyedTable(spark, f"{folder}/hours", schema, self._KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return to_ledger_rows(
            deduplicate_messages(stream.filter(F.col("tdate").isNotNull()))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per account and hour to avoid hot keys in the join.
        per_account = batch_df.groupBy(
            "aid", hour_start(F.col("tdate")).alias("hour_start")
        ).agg(
            F.count("*").alias("TPN"),
            total("amount").alias("TPV"),
            F.count_if(~self._withdrawal).alias("non_withdrawals"),
        )
        groups = prefilter_by_keys(self._groups, batch_df, ["aid"])
        deltas = (
            per_account.join(groups, "aid", "left")
            .withColumn("group", group_or_default())
            .drop("aid")
        )
        stored = self._hours.read(per_account.select("hour_start").distinct())
        totals = (
            deltas.unionByName(stored)
            .groupBy(*self._KEY)
            .agg(*(F.sum(name).alias(name) for name in self._SUMS))
        )
        self._hours.upsert(totals, batch_id)

    def read(self) -> DataFrame:
        non_withdrawal_fraction = (F.col("non_withdrawals") / F.col("TPN")).alias(
            "notPixFrac"
        )
        return self._hours.read().select(
            *self._KEY, "TPN", "TPV", non_withdrawal_fraction
        )
