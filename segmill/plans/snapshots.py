"""Point-in-time segmentations for multiple timestamps, computed in a single pass over the ledger.

A snapshot includes the accounts activated and the transactions dated up to its timestamp. Duplicate transactions
share a timestamp, so duplicate detection doesn't depend on the snapshot. The ledger is therefore aggregated
once per account and period, and a cumulative sum over each account's few periods yields all snapshots.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import coalesce_zero
from segmill.functions.scores import COHORT_RFV, FEATURES
from segmill.functions.times import instant, naive_utc
from segmill.operators.ledger import prepare_ledger
from segmill.operators.scoring import Edges, fit_quantile_edges_by, score_features_by
from segmill.operators.segments import SEGMENT_COLUMNS
from segmill.operators.totals import (
    compute_account_totals,
    merge_totals,
    rollup_aggregates,
    named,
)
from segmill.plans.segmentation import (
    ScoredAccounts,
    Segmentation,
    add_cohorts_and_features,
    segment_from_totals,
)
from segmill.sources.schemas import prepare_accounts, prepare_status_history
from segmill.sources.scratch import materialize


@dataclass(frozen=True)
class Snapshots(ScoredAccounts):
    """Scored accounts as of each timestamp in ``times``.

    Instead of account columns and totals, each row has its ``snapshot`` (an index into ``times``), its
    ``snapshot_date``, the ``status`` used, and the account's ``period_TPN`` and ``period_TPV`` since the previous
    snapshot. The first period is one month long. An account present in one snapshot is present in all later ones.
    """

    times: tuple[datetime, ...]
    edges: Mapping[int, Edges]

    def segments(self) -> DataFrame:
        """Return ``snapshot_date`` and the six segment columns."""
        return self.members().select("snapshot_date", *SEGMENT_COLUMNS)

    def paired(self) -> "Snapshots":
        """Add a ``previous`` struct with the account's cohort flags and features from the previous snapshot, if any.

        This requires a full shuffle unless the snapshots were built with ``paired=True``.
        """
        return (
            self
            if "previous" in self.standing.columns
            else replace(self, standing=_add_previous_snapshot(self.standing))
        )


def generate_monthly_timestamps(end: datetime, count: int) -> list[datetime]:
    """Return ``count`` timestamps one calendar month apart, ending at ``end``."""
    return [end - relativedelta(months=offset) for offset in reversed(range(count))]


def get_latest_month_start(as_of: datetime) -> datetime:
    """Return the latest month start (noon on the first day) at or before ``as_of``."""
    month_start = datetime(as_of.year, as_of.month, 1, 12)
    return (
        month_start if month_start <= as_of else month_start - relativedelta(months=1)
    )


def build_snapshots(
    accounts: DataFrame,
    transactions: DataFrame,
    times: Iterable[datetime],
    config: RFVConfig,
    status_history: DataFrame | None = None,
    paired: bool = False,
) -> Snapshots:
    """Segment the accounts as of each timestamp, computing cohorts, features and edges per snapshot.

    An account takes the ``status`` of its latest ``status_history`` entry as of the snapshot, even if that is null.
    Without such an entry, it falls back to its current status. Set ``paired`` to track accounts across snapshots:
    the previous snapshot's values are then added while the data is still partitioned by account ID.
    """
    times = _sort_snapshot_times(times)
    ledger = prepare_ledger(transactions).filter(F.col("tdate") <= instant(times[-1]))
    period_updates = compute_account_totals(
        ledger, config, by=[_snapshot_index("tdate", times)]
    )
    if status_history is not None:
        status_entries = prepare_status_history(status_history).filter(
            F.col("effective_at") <= instant(times[-1])
        )
        latest_entry = F.max(F.struct("effective_at", "entry_id", "status")).alias(
            "entry"
        )
        period_updates = period_updates.unionByName(
            status_entries.groupBy("aid", _snapshot_index("effective_at", times)).agg(
                latest_entry
            ),
            True,
        )
    return _score_snapshots(accounts, period_updates, times, config, paired)


def build_snapshots_and_segmentation(
    accounts: DataFrame,
    transactions: DataFrame,
    times: Iterable[datetime],
    config: RFVConfig,
) -> tuple[Snapshots, Segmentation]:
    """Compute the results of ``build_snapshots`` and ``segment_accounts`` in a single pass over the ledger."""
    times = _sort_snapshot_times(times)
    totals = materialize(
        compute_account_totals(
            prepare_ledger(transactions), config, by=[_snapshot_index("tdate", times)]
        )
    )
    snapshots = _score_snapshots(
        accounts, totals.filter(F.col("period").isNotNull()), times, config
    )
    return snapshots, segment_from_totals(accounts, merge_totals(totals), config)


def _sort_snapshot_times(times: Iterable[datetime]) -> tuple[datetime, ...]:
    sorted_times = tuple(sorted({naive_utc(time) for time in times}))
    if not sorted_times:
        raise ValueError("at least one snapshot time is needed")
    return sorted_times


def _score_snapshots(
    accounts: DataFrame,
    totals: DataFrame,
    times: tuple[datetime, ...],
    config: RFVConfig,
    paired: bool = False,
) -> Snapshots:
    activated_accounts = prepare_accounts(accounts).filter(
        F.col("adate") <= instant(times[-1])
    )
    activations = activated_accounts.select(
        "*", F.lit(True).alias("known"), _snapshot_index("adate", times)
    )
    period_updates = totals.unionByName(activations, allowMissingColumns=True)
    as_of = F.array(*map(instant, times))[F.col("snapshot")]
    account_states = _accumulate_periods(period_updates, len(times)).withColumn(
        "snapshot_date", as_of.cast("date")
    )
    if "entry" in account_states.columns:
        has_status_override = F.col("known") & F.col("entry").isNotNull()
        account_states = account_states.withColumn(
            "status",
            F.when(has_status_override, F.col("entry.status")).otherwise(
                F.col("status")
            ),
        )
    output_columns = [
        "aid",
        "snapshot",
        "snapshot_date",
        "status",
        "period_TPN",
        "period_TPV",
        *COHORT_RFV,
        *FEATURES,
    ]
    features = add_cohorts_and_features(account_states, as_of, config.exclusive).select(
        *output_columns
    )
    features = materialize(_add_previous_snapshot(features) if paired else features)
    configs = {index: replace(config, as_of=time) for index, time in enumerate(times)}
    edges = fit_quantile_edges_by(features, "snapshot", configs)
    return Snapshots(
        score_features_by(features, "snapshot", edges), config, times, edges
    )


def _add_previous_snapshot(features: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("aid").orderBy("snapshot")
    return features.withColumn(
        "previous", F.lag(F.struct(*COHORT_RFV, *FEATURES)).over(account_window)
    )


def _snapshot_index(column: str, times: Sequence[datetime]) -> Column:
    """Return the index of the first snapshot to include a row: -1 before the first period, null if none includes it."""
    period = F.when(F.col(column) <= instant(times[0] - relativedelta(months=1)), -1)
    for index, time in enumerate(times):
        period = period.when(F.col(column) <= instant(time), index)
    return period.alias("period")


def _accumulate_periods(period_updates: DataFrame, num_snapshots: int) -> DataFrame:
    """Accumulate per-period updates into one row per account and snapshot, forward-filling gaps."""
    cumulative_window = Window.partitionBy("aid").orderBy("period")
    attribute_columns = [
        name
        for name in ("adate", "status", "known", "entry")
        if name in period_updates.columns
    ]
    aggregates = {
        **{name: F.max(name) for name in attribute_columns},
        **rollup_aggregates(),
    }
    period = F.col("period")
    snapshot = F.col("snapshot")
    snapshot_ranges = period_updates.select(
        "aid",
        "period",
        *named(
            {
                name: aggregate.over(cumulative_window)
                for name, aggregate in aggregates.items()
            }
        ),
        *(
            F.sum(name)
            .over(cumulative_window.rangeBetween(0, 0))
            .alias(f"period_{name}")
            for name in ("TPN", "TPV")
        ),
        F.greatest(period, F.lit(0)).alias("first"),
        (F.lead(period, default=num_snapshots).over(cumulative_window) - 1).alias(
            "last"
        ),
    )
    period_totals = {
        name: coalesce_zero(F.when(snapshot == period, F.col(name)))
        for name in ("period_TPN", "period_TPV")
    }
    return (
        snapshot_ranges.filter(F.col("first") <= F.col("last"))
        .withColumn("snapshot", F.explode(F.sequence("first", "last")))
        .withColumns(period_totals)
        .drop("period", "first", "last")
    )
