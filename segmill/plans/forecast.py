"""Markov chain forecasts of segment sizes and lifetime volume.

Spark aggregates the transitions of all accounts. The driver only handles a matrix with one row per segment.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.plans.movement import get_segment_transitions
from segmill.plans.snapshots import Snapshots
from segmill.sources.scratch import create_local_relation


@dataclass(frozen=True)
class SegmentMarkovChain:
    """Transition counts between ``groups``, including self-transitions, and transaction volume by origin group."""

    groups: tuple[str, ...]
    moves: np.ndarray
    volume: np.ndarray

    @property
    def departures(self) -> np.ndarray:
        return self.moves.sum(axis=1)

    @property
    def transitions(self) -> np.ndarray:
        """Transition probability matrix, one row per origin group. Groups with no transitions are absorbing."""
        return self.moves / np.maximum(self.departures, 1)[:, None] + np.diag(
            self.departures == 0
        )


def fit_markov_chain(snapshots: Snapshots) -> SegmentMarkovChain:
    """Fit a Markov chain from accounts that are in a configured segment in two consecutive snapshots."""
    groups = tuple(snapshots.config.segment_order)
    counts = (
        get_segment_transitions(snapshots)
        .groupBy("from_group", "to_group")
        .agg(F.count("*").alias("moves"), F.sum("period_TPV").alias("volume"))
    )
    count_matrix = np.zeros((len(groups), len(groups)), dtype=np.int64)
    volume = np.zeros(len(groups))
    for row in sorted(
        row
        for row in counts.collect()
        if row.from_group in groups and row.to_group in groups
    ):
        from_index = groups.index(row.from_group)
        count_matrix[from_index, groups.index(row.to_group)] = row.moves
        volume[from_index] += row.volume
    return SegmentMarkovChain(groups, count_matrix, volume)


def forecast_segment_sizes(snapshots: Snapshots, months: int) -> DataFrame:
    """Forecast segment sizes for ``months`` after the latest snapshot, assuming no accounts join or leave."""
    chain = fit_markov_chain(snapshots)
    latest = snapshots.segmented().filter(F.col("snapshot") == len(snapshots.times) - 1)
    sizes = dict(latest.groupBy("group").count().collect())
    expected = np.array([sizes.get(group, 0) for group in chain.groups], dtype=float)
    rows = []
    for months_ahead in range(months + 1):
        rows += [
            (months_ahead, group, size)
            for group, size in zip(chain.groups, expected.tolist())
        ]
        expected = expected @ chain.transitions
    return create_local_relation(
        latest.sparkSession,
        rows,
        "months_ahead int, group string, expected_accounts double",
    )


def estimate_lifetime_value(snapshots: Snapshots, discount: float) -> DataFrame:
    """Estimate lifetime volume per account in each segment, using ``discount`` as the monthly discount factor."""
    if not 0 <= discount < 1:
        raise ValueError(f"discount must be at least 0 and below 1: {discount}")
    chain = fit_markov_chain(snapshots)
    monthly_volume = chain.volume / np.maximum(chain.departures, 1)
    lifetime_volume = np.linalg.solve(
        np.eye(len(chain.groups)) - discount * chain.transitions, monthly_volume
    )
    return create_local_relation(
        snapshots.standing.sparkSession,
        zip(
            chain.groups,
            chain.departures.tolist(),
            monthly_volume.tolist(),
            lifetime_volume.tolist(),
        ),
        "group string, moves bigint, monthly_volume double, lifetime_volume double",
    )
