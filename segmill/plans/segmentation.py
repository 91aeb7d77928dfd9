"""The segmentation itself, on which every other job builds.

The ledger is read once and rolled up to accounts. One join with the account table then gives each id's
*standing*: a single row from which its cohorts and features follow. The standing is stored, the bin edges
are fitted to it, and scores and segment names are plain expressions on top.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import coalesce_zero
from segmill.functions.scores import FEATURES, SCORES
from segmill.functions.times import instant
from segmill.operators.cohorts import outer_join_accounts, cohort_flags, is_active
from segmill.operators.features import has_features, with_features
from segmill.operators.ledger import prepare_ledger
from segmill.operators.scoring import Edges, fit_quantile_edges, score_features
from segmill.operators.segments import (
    explode_memberships,
    select_first_membership,
    is_scored,
    is_segmented,
    add_segment_names,
    order_accounts,
    build_segment_lookup,
)
from segmill.operators.summary import aggregate_score_cells
from segmill.operators.totals import ADDITIVE_TOTALS, compute_account_totals
from segmill.sources.schemas import prepare_accounts
from segmill.sources.scratch import materialize


@dataclass(frozen=True)
class ScoredAccounts:
    """Views of scored standings.

    Attributes:
        standing: Per id, its account row (``known``, ``adate``, ``status``), totals, cohort flags, features
            and scores. Features and scores are null unless the account is scored.
    """

    standing: DataFrame
    config: RFVConfig

    def members(self, lookup: DataFrame | None = None) -> DataFrame:
        """The standing once for each segment that an id is in, with ``rfv`` and ``group``."""
        return add_segment_names(
            explode_memberships(self.standing), self._lookup(lookup)
        )

    def primary(self) -> DataFrame:
        """The standing with each id's first segment, that of the lowest ``rfv``; null if it has none."""
        return add_segment_names(
            select_first_membership(self.standing), self._lookup(None)
        )

    def segmented(self) -> DataFrame:
        """The rows of ``primary`` that are in a segment."""
        return self.primary().filter(is_segmented())

    def scored(self) -> DataFrame:
        """The rows of ``primary`` that are scored."""
        return self.primary().filter(is_scored())

    def _lookup(self, given: DataFrame | None) -> DataFrame | None:
        if given is None and self.config.mapping is not None:
            return build_segment_lookup(self.standing.sparkSession, self.config.mapping)
        return given


@dataclass(frozen=True)
class Segmentation(ScoredAccounts):
    """All accounts at one moment, scored against ``edges``."""

    edges: Edges

    def features(self) -> DataFrame:
        """``aid`` and the three features of each scored account."""
        return select_features(self.standing)

    def scores(self) -> DataFrame:
        """``aid``, the three features and the three scores of each scored account."""
        return self.standing.filter(is_scored()).select("aid", *FEATURES, *SCORES)

    def segments(self, lookup: DataFrame | None = None) -> DataFrame:
        """The segment table, ordered by account. ``lookup`` (``code``, ``group``) renames the segments."""
        return order_accounts(self.members(lookup))

    def cells(self, lookup: DataFrame | None = None) -> DataFrame:
        """The accounts added up by their scores, once for each segment that they are in: the report's input."""
        return add_segment_names(
            aggregate_score_cells(self.standing), self._lookup(lookup)
        )


def add_cohorts_and_features(
    ids: DataFrame, as_of: datetime | Column, exclusive: bool
) -> DataFrame:
    """Adds cohort flags and features to rows that hold an id's account columns and its totals."""
    flagged = ids.withColumns(
        {
            **{name: coalesce_zero(name) for name in ADDITIVE_TOTALS},
            **cohort_flags(exclusive),
        }
    )
    scorable = is_active() & ~F.col("bonus_hunter") & has_features(as_of)
    return with_features(flagged, as_of).withColumns(
        {name: F.when(scorable, F.col(name)) for name in FEATURES}
    )


def build_account_state(
    accounts: DataFrame, totals: DataFrame, config: RFVConfig
) -> DataFrame:
    """The standing of every id that has an account row or totals."""
    return add_cohorts_and_features(
        outer_join_accounts(prepare_accounts(accounts), totals),
        config.as_of,
        config.exclusive,
    )


def select_features(standing: DataFrame) -> DataFrame:
    """``aid`` and the three features of the accounts that can be scored."""
    # Being scored implies the other two. Spelled out, they turn the standing's outer join into an inner one.
    return standing.filter(
        is_scored() & F.col("status") & F.col("max_tdate").isNotNull()
    ).select("aid", *FEATURES)


def compute_account_features(
    accounts: DataFrame, transactions: DataFrame, config: RFVConfig
) -> DataFrame:
    """The features alone. They need no edges, so nothing is stored."""
    totals = compute_account_totals(prepare_ledger(transactions), config)
    return select_features(build_account_state(accounts, totals, config))


def segment_from_totals(
    accounts: DataFrame, totals: DataFrame, config: RFVConfig
) -> Segmentation:
    """Segments the accounts, given a ledger that is already rolled up to one row of totals per id."""
    standing = materialize(build_account_state(accounts, totals, config))
    edges = fit_quantile_edges(standing, config)
    return Segmentation(score_features(standing, edges), config, edges)


def segment_accounts(
    accounts: DataFrame, transactions: DataFrame, config: RFVConfig
) -> Segmentation:
    """Segments the accounts on all their transactions, those dated after ``as_of`` included."""
    return segment_from_totals(
        accounts, compute_account_totals(prepare_ledger(transactions), config), config
    )


def segment_point_in_time(
    accounts: DataFrame, transactions: DataFrame, config: RFVConfig
) -> Segmentation:
    """Segments the accounts on what had happened by ``as_of``. Rows without a time are left out."""
    as_of = instant(config.as_of)
    totals = compute_account_totals(
        prepare_ledger(transactions).filter(F.col("tdate") <= as_of), config
    )
    return segment_from_totals(
        prepare_accounts(accounts).filter(F.col("adate") <= as_of), totals, config
    )
