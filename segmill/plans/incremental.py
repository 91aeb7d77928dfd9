"""Persistent state that ingests new transactions and account changes without a full recompute.

All updates are idempotent: replaying a batch, or retrying after an interruption, gives the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmill.config import RFVConfig
from segmill.functions.amounts import is_true, coalesce_zero
from segmill.functions.scores import SCORES
from segmill.functions.times import utc_column
from segmill.operators.joins import prefilter_by_keys
from segmill.operators.ledger import (
    LEDGER_COLUMNS,
    to_ledger_rows,
    count_copies,
    drop_null_account_ids,
    prepare_ledger,
)
from segmill.operators.segments import SEGMENT_COLUMNS
from segmill.operators.totals import (
    ADDITIVE_TOTALS,
    TOTALS_SCHEMA,
    compute_account_totals,
    rollup_aggregates,
    named,
    total_aggregates,
)
from segmill.plans.segmentation import Segmentation
from segmill.sources.batches import MERGE_EVERY, BatchTable, KeyedTable
from segmill.sources.pruning import build_pushdown_filter
from segmill.sources.schemas import ACCOUNTS_SCHEMA, SEGMENTS_SCHEMA, prepare_accounts
from segmill.sources.scratch import materialize, scratch_scope
from segmill.sources.settings import pin_settings

_MONTH_KEY = ["aid", "month"]


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Streams use no watermark, since a redelivery can arrive arbitrarily late."""
    return feed.dropDuplicates(["message_id"])


def append_feed(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Append the deduplicated feed messages to the transactions."""
    return transactions.unionByName(
        deduplicate_messages(feed).select(*transactions.columns)
    )


class LedgerState:
    """Incrementally maintained ledger totals per account.

    Totals are not purely additive: a new transaction may duplicate one of any age, which excludes both from
    scoring. The rows are therefore stored too, partitioned by month and sorted by day and account, along with
    monthly totals per account. A batch reads only the stored rows for the days it covers, which contain any
    redeliveries or duplicates of its messages, and applies the delta to those months' totals. All other month
    partitions are pruned.

    The bonus limit, withdrawal types and duplicate policy are pinned per folder; different settings are rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, config: RFVConfig) -> None:
        pin_settings(spark, folder, **config.bonus_rule, repeats=config.repeats)
        row_ddl = "aid bigint, tdate timestamp_ntz, amount float, ttype string, message_id bigint, day int, month int"
        account_ddl = f"aid bigint, {TOTALS_SCHEMA}, months array<struct<month int, {TOTALS_SCHEMA}>>"
        self._config = config
        self._rows = BatchTable(
            spark, f"{folder}/rows", row_ddl, ["month"], ["day", "aid"], MERGE_EVERY
        )
        self._totals = KeyedTable(spark, f"{folder}/totals", account_ddl, key=["aid"])

    def seed(self, transactions: DataFrame) -> None:
        """Initialize the state from an existing ledger. No-op if already initialized."""
        self._rows.append(
            _add_date_keys(
                prepare_ledger(transactions).withColumn(
                    "message_id", F.lit(None).cast("long")
                )
            ),
            0,
        )
        if self._totals.last_batch() < 0:
            self._totals.seed(
                _aggregate_by_account(
                    compute_account_totals(
                        self._rows.read([0]), self._config, by=[_month_key()]
                    )
                )
            )

    def apply(self, messages: DataFrame) -> None:
        """Ingest a batch of feed transactions, counting each ``message_id`` exactly once."""
        incoming = _add_date_keys(to_ledger_rows(messages, keep=["message_id"]))
        stored_ids = (
            self._rows_of_days(incoming)
            .select("message_id")
            .filter(F.col("message_id").isNotNull())
        )
        batch_id = self._rows.last_batch() + 1
        candidate_ids = prefilter_by_keys(stored_ids, incoming, ["message_id"])
        self._rows.append(
            deduplicate_messages(incoming).join(
                candidate_ids, "message_id", "left_anti"
            ),
            batch_id,
        )

        # Include batches that an interrupted run wrote but did not aggregate.
        pending_batches = range(self._totals.last_batch() + 1, batch_id + 1)
        with scratch_scope():
            adjusted = materialize(self._adjusted_months(pending_batches))
            monthly_totals, to_recompute = adjusted.filter(~F.col("unsure")).drop(
                "unsure"
            ), adjusted.filter("unsure")
            if not to_recompute.isEmpty():
                monthly_totals = monthly_totals.unionByName(
                    self._recounted(to_recompute.select(*_MONTH_KEY))
                )
            self._totals.upsert(_aggregate_by_account(monthly_totals), batch_id)

    def totals(self) -> DataFrame:
        """Return one row of totals per account."""
        return self._totals.read().drop("months")

    def _rows_of_days(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the days present in ``df``."""
        return self._rows.read().filter(build_pushdown_filter(df, "month", "day"))

    def _recounted(self, months: DataFrame) -> DataFrame:
        pruned = self._rows.read().filter(
            build_pushdown_filter(months, "month")
            & build_pushdown_filter(months, "aid")
        )
        row_counts = count_copies(
            prefilter_by_keys(pruned, months, _MONTH_KEY).select(
                *LEDGER_COLUMNS, "month"
            )
        )
        totals = row_counts.groupBy(*_MONTH_KEY).agg(
            *named(total_aggregates(self._config))
        )
        return totals.join(months, _MONTH_KEY, "left_semi")

    def _effects(self, pending_batches: range) -> DataFrame:
        """Aggregate affected duplicate groups by account and month, ``before`` and ``after`` the pending batches."""
        pending_rows = self._rows.read(pending_batches)
        return (
            prefilter_by_keys(
                self._rows_of_days(pending_rows), pending_rows, ["aid", "tdate"]
            )
            .groupBy(*LEDGER_COLUMNS, "month")
            .agg(
                F.count_if(F.col("batch") < pending_batches.start).alias("before"),
                F.count("*").alias("after"),
            )
            .filter(F.col("after") > F.col("before"))
            .groupBy(*_MONTH_KEY)
            .agg(
                *(
                    F.struct(*named(total_aggregates(self._config, name))).alias(name)
                    for name in ("before", "after")
                )
            )
        )

    def _adjusted_months(self, pending_batches: range) -> DataFrame:
        """Return updated monthly totals for the accounts with pending rows.

        A month is flagged ``unsure`` if a delta can't determine its totals: its latest scoring row was removed,
        or so much scoring volume was removed that floating-point error could dominate the remainder.
        """
        before, after = F.col("before"), F.col("after")

        def apply_delta(name: str) -> Column:
            return (
                coalesce_zero(name)
                - coalesce_zero(before[name])
                + coalesce_zero(after[name])
            )

        latest = F.col("max_tdate")
        volume = F.col("sum_value")
        latest_removed = (before["max_tdate"] == latest) & ~is_true(
            after["max_tdate"] >= latest
        )
        # If the affected groups contain all of the month's scoring rows, their new totals replace the stored ones.
        fully_replaced = is_true(before["frequency"] == F.col("frequency"))
        adjusted_volume = F.when(
            F.coalesce(volume, after["sum_value"]).isNotNull(), apply_delta("sum_value")
        )
        totals = {
            **{name: apply_delta(name) for name in ADDITIVE_TOTALS},
            "sum_value": F.when(fully_replaced, after["sum_value"]).otherwise(
                adjusted_volume
            ),
            "max_tdate": F.greatest(
                F.when(~fully_replaced, latest), after["max_tdate"]
            ),
            "unsure": ~fully_replaced
            & is_true(latest_removed | (before["sum_value"] * 2 >= volume)),
        }
        affected_accounts = self._totals.read(
            only=self._rows.read(pending_batches).select("aid").distinct()
        )
        stored = affected_accounts.select("aid", F.inline("months"))
        return (
            self._effects(pending_batches)
            .join(stored, _MONTH_KEY, "full")
            .select(*_MONTH_KEY, *named(totals))
        )


def _month_key() -> Column:
    return coalesce_zero(F.year("tdate") * 100 + F.month("tdate")).alias("month")


def _add_date_keys(ledger: DataFrame) -> DataFrame:
    """Drop rows with a null account id and add integer ``month`` and ``day`` keys (0 for a null timestamp)."""
    return drop_null_account_ids(ledger).select(
        "*",
        _month_key(),
        coalesce_zero(F.unix_date(F.col("tdate").cast("date"))).alias("day"),
    )


def _aggregate_by_account(months: DataFrame) -> DataFrame:
    monthly_totals = F.collect_list(
        F.struct("month", *StructType.fromDDL(TOTALS_SCHEMA).names)
    )
    return months.groupBy("aid").agg(
        *named(rollup_aggregates()), monthly_totals.alias("months")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each account."""
    fields = {
        "adate": utc_column(changes, "adate"),
        "status": "status",
        "removed": F.col("op") == "delete",
    }
    return changes.groupBy("aid").agg(
        *(F.max_by(field, "change_id").alias(name) for name, field in fields.items()),
        F.max("change_id").alias("last_change_id"),
    )


def apply_account_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log's upserts and deletes to the accounts."""
    latest = get_latest_changes(changes)
    unchanged = prepare_accounts(accounts).join(latest, "aid", "left_anti")
    return unchanged.unionByName(
        latest.filter(~F.col("removed")).select(*unchanged.columns)
    )


class AccountTable:
    """Account table maintained from a change log that may arrive out of order.

    A deleted account leaves a tombstone with its ``last_change_id``, so that a late-arriving older change
    can't restore it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{ACCOUNTS_SCHEMA}, last_change_id bigint, removed boolean"
        self._table = KeyedTable(spark, folder, schema, key=["aid"])

    def seed(self, accounts: DataFrame) -> None:
        """Write the initial accounts. No-op if the table is already initialized."""
        cdc_defaults = {
            "last_change_id": F.lit(None).cast("long"),
            "removed": F.lit(False),
        }
        self._table.seed(prepare_accounts(accounts).withColumns(cdc_defaults))

    def merge(self, changes: DataFrame) -> None:
        """Upsert each account's latest change if it is newer than the last one applied."""
        applied = self._table.read(changes.select("aid").distinct())
        applied = applied.select("aid", F.col("last_change_id").alias("applied"))
        is_newer = F.col("applied").isNull() | (
            F.col("last_change_id") > F.col("applied")
        )
        self._table.upsert(
            get_latest_changes(changes).join(applied, "aid", "left").filter(is_newer)
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(~F.col("removed")).drop("removed")


def deduplicate_segments(segmentation: Segmentation) -> DataFrame:
    """Return one segment row per account, keeping the lowest ``rfv`` where cohorts overlap."""
    return segmentation.segmented().select(*SEGMENT_COLUMNS)


def diff_segments(
    old: DataFrame, new: DataFrame, key: Sequence[str] = ("aid",)
) -> DataFrame:
    """Compute the change set from the ``old`` segment rows to the ``new`` ones.

    Returns one row per changed key, with its ``action`` (insert, update or delete), ``old_group`` and new values.
    """
    fields = [name for name in (*SCORES, "rfv", "group") if name not in key]
    before, after = F.col("before"), F.col("after")
    joined = old.select(*key, F.struct(*fields).alias("before")).join(
        new.select(*key, F.struct(*fields).alias("after")), list(key), "full"
    )
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *key, action.alias("action"), before["group"].alias("old_group"), "after.*"
    )


class SegmentTable:
    """Published segment table, updated by writing only the changed rows."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str] = ("aid",)
    ) -> None:
        self._table = KeyedTable(spark, folder, SEGMENTS_SCHEMA, key)

    def seed(self, segments: DataFrame) -> None:
        """Write the initial rows. No-op if the table is already initialized."""
        self._table.seed(segments)

    def changes_to(self, segments: DataFrame) -> DataFrame:
        """Return the change set from the stored rows to ``segments``."""
        return diff_segments(self.read(), segments, self._table.key)

    def merge(self, changes: DataFrame) -> None:
        self._table.upsert(changes.withColumn("deleted", F.col("action") == "delete"))

    def read(self) -> DataFrame:
        return self._table.read()
