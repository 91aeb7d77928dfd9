"""End-of-day close: consolidate all sources and reconcile their row counts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import abs_amount, total
from segmill.functions.scores import group_or_default
from segmill.functions.times import utc_column
from segmill.model import RFVSegmenter
from segmill.operators.joins import lookup_join
from segmill.plans.incremental import apply_account_changes
from segmill.sources.catalog import write_table
from segmill.sources.exports import ACCEPTED, validate_export_lines
from segmill.sources.schemas import validate_transactions
from segmill.sources.scratch import materialize
from segmill.sources.tables import Wallet

TRANSACTIONS_TABLE = "consolidated_transactions"
ACCOUNTS_TABLE = "current_accounts"
QUARANTINE_TABLE = "quarantined_rows"

_TRANSACTION = ("aid", "tdate", "value", "ttype")


class ReconciliationError(RuntimeError):
    """A source's row count does not match the sum of its outcome counts."""


@dataclass(frozen=True)
class DaySources:
    """The ``ledger`` and ``accounts`` snapshots, all data received since, and the ``house`` account ids (``aid``)."""

    ledger: DataFrame
    feed: DataFrame
    exports: DataFrame
    accounts: DataFrame
    changes: DataFrame
    house: DataFrame

    @classmethod
    def of(cls, wallet: Wallet) -> "DaySources":
        feed = wallet.table("transaction_feed")
        exports = wallet.table("transaction_exports")
        changes = wallet.table("account_changes")
        house_accounts = wallet.table("house_accounts")
        return cls(
            wallet.transactions, feed, exports, wallet.accounts, changes, house_accounts
        )


def close_day(sources: DaySources, database: str, config: RFVConfig) -> DataFrame:
    """Write the consolidated transactions, accounts and quarantine tables, and publish all customers' segments.

    Returns each source's row count, customers and volume by ``outcome``: redelivered, quarantined, house, or the
    account's primary segment. Every write overwrites its table, so the close is safe to rerun, even if interrupted.

    Raises:
        ReconciliationError: Row counts do not reconcile. No segment table has been modified.
    """
    consolidated = materialize(_consolidate_sources(sources))
    valid = consolidated.filter(F.col("reason").isNull())
    quarantined = consolidated.filter(F.col("reason").isNotNull())
    house_ids = sources.house.select("aid").distinct()
    transactions = write_table(
        valid.select("source", *_TRANSACTION), TRANSACTIONS_TABLE, database
    )
    accounts = write_table(
        apply_account_changes(sources.accounts, sources.changes),
        ACCOUNTS_TABLE,
        database,
    )
    write_table(quarantined.drop("deliveries"), QUARANTINE_TABLE, database)

    model = RFVSegmenter(config).fit(
        accounts.join(house_ids, "aid", "left_anti"),
        lookup_join(transactions.drop("source"), house_ids, ["aid"], "left_anti"),
    )
    groups = (
        model.primary()
        .select("aid", "group")
        .union(house_ids.withColumn("group", F.lit("house")))
    )
    outcomes = materialize(_outcomes(consolidated, groups))
    outcome_counts = dict(outcomes.groupBy("source").agg(F.sum("row_count")).collect())
    for name, table in (
        ("ledger", sources.ledger),
        ("feed", sources.feed),
        ("export", sources.exports),
    ):
        if (row_count := table.count()) != outcome_counts.get(name, 0):
            raise ReconciliationError(
                f"the {name} has {row_count} rows, but {outcome_counts.get(name, 0)} have an outcome"
            )
    model.persist(database)
    return outcomes


def _consolidate_sources(sources: DaySources) -> DataFrame:
    """Return one row per transaction or line, with its ``source``, ``deliveries`` and any quarantine ``reason``."""
    messages = sources.feed.groupBy("message_id", *_TRANSACTION).agg(
        F.count("*").alias("deliveries")
    )
    is_rejected = F.col("verdict") != ACCEPTED
    lines = validate_export_lines(sources.exports.select("line_id", "line")).withColumn(
        "line", F.when(is_rejected, F.col("line"))
    )
    tables = {
        "ledger": validate_transactions(sources.ledger),
        "feed": messages,
        "export": lines,
    }
    tagged = (
        df.withColumns({"source": F.lit(name), "tdate": utc_column(df, "tdate")})
        for name, df in tables.items()
    )
    reason = F.when(is_rejected, F.col("verdict")).when(
        F.col("aid").isNull(), "no account"
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
        .withColumns(
            {"deliveries": F.coalesce("deliveries", F.lit(1)), "reason": reason}
        )
        .drop("verdict")
    )


def _outcomes(rows: DataFrame, groups: DataFrame) -> DataFrame:
    status_counts = F.create_map(
        *(
            F.when(F.col("reason").isNull(), "booked").otherwise("quarantined"),
            F.lit(1),
        ),
        *(F.lit("redelivered"), F.col("deliveries") - 1),
    )
    per_account = materialize(
        rows.select(
            "source", "aid", "value", F.explode(status_counts).alias("fate", "copies")
        )
        .filter(F.col("copies") > 0)
        .groupBy("source", "fate", "aid")
        .agg(
            F.sum("copies").alias("row_count"),
            total(abs_amount(F.col("value")).cast("double") * F.col("copies")).alias(
                "TPV"
            ),
        )
    )
    outcome = F.when(F.col("fate") == "booked", group_or_default()).otherwise(
        F.col("fate")
    )
    return (
        per_account.join(groups, "aid", "left")
        .groupBy("source", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("aid").alias("customers"),
            F.sum("TPV").alias("TPV"),
        )
    )
