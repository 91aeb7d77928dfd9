"""Load accounts directly from the operational table, which stores status as a text label."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions.times import instant, utc_column

MIN_ACCOUNT_AGE = timedelta(days=1)

# Account IDs to exclude, such as the wallet's internal accounts: a short list or a DataFrame with an ``aid`` column.
Exclusions = DataFrame | Iterable[int]


@dataclass(frozen=True)
class RawAccountLayout:
    """Column names and state labels of the operational table. Labels must match exactly."""

    id_column: str = "account_id"
    activation_column: str = "activated_at"
    state_column: str = "state"
    active_label: str = "Apta"
    blocked_label: str = "Não Apta"

    def read(self, source: DataFrame) -> DataFrame:
        """Select ``aid``, ``activated_at`` and ``status`` (true if active, false if blocked, otherwise null)."""
        state = F.col(self.state_column)
        return source.select(
            F.col(self.id_column).cast("long").alias("aid"),
            utc_column(source, self.activation_column).alias("activated_at"),
            F.when(state == self.active_label, True)
            .when(state == self.blocked_label, False)
            .alias("status"),
        )


STANDARD_LAYOUT = RawAccountLayout()


def _exclude_accounts(accounts: DataFrame, excluded: Exclusions) -> DataFrame:
    if isinstance(excluded, DataFrame):
        return accounts.join(excluded.select("aid"), "aid", "left_anti")
    return accounts.filter(~F.col("aid").isin(*excluded))


def load_accounts(
    source: DataFrame,
    as_of: datetime,
    excluded: Exclusions = (),
    layout: RawAccountLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return ``aid``, ``adate`` and ``status`` for active and blocked accounts, ordered by ``aid``.

    Active accounts must be more than a day old, and their ``adate`` is truncated to midnight. Blocked accounts
    are included regardless of age and have a null ``adate``.
    """
    status = F.col("status")
    activated_at = F.col("activated_at")
    eligible_df = layout.read(source).filter(
        ~status | (status & (activated_at < instant(as_of - MIN_ACCOUNT_AGE)))
    )
    activation_day = F.when(status, activated_at.cast("date").cast("timestamp_ntz"))
    return (
        _exclude_accounts(eligible_df, excluded)
        .select("aid", activation_day.alias("adate"), "status")
        .orderBy("aid")
    )


def load_active_accounts(
    source: DataFrame,
    as_of: datetime,
    excluded: Exclusions = (),
    layout: RawAccountLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return ``aid`` and ``adate`` for the active accounts from ``load_accounts``."""
    return (
        load_accounts(source, as_of, excluded, layout).filter("status").drop("status")
    )


def load_blocked_accounts(
    source: DataFrame,
    excluded: Exclusions = (),
    layout: RawAccountLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the IDs of blocked accounts."""
    return _exclude_accounts(
        layout.read(source).filter(~F.col("status")), excluded
    ).select("aid")
