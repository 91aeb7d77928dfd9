"""Public API: fit a model once, then retrieve the segments and report or save them as tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from segmill.config import RFVConfig
from segmill.operators import summary
from segmill.operators.ledger import label_transactions, prepare_ledger
from segmill.operators.segments import SEGMENT_COLUMNS
from segmill.operators.totals import (
    compute_account_totals,
    compute_account_volumes,
    merge_totals,
    type_volume,
)
from segmill.plans.breakdowns import compute_type_breakdown
from segmill.plans.segmentation import Segmentation, segment_from_totals
from segmill.sources.catalog import DEFAULT_DATABASE, publish
from segmill.sources.indexed import Frame, is_pandas_on_spark, to_spark_dataframe
from segmill.sources.schemas import prepare_accounts
from segmill.sources.scratch import materialize


@dataclass(frozen=True)
class RFVModel(Segmentation):
    """A fitted segmentation of a ``ledger``. It is immutable, so its methods can be called in any order.

    The optional ``lookup`` argument is a table of ``code`` and ``group`` that supplies custom
    segment names.

    Attributes:
        type_totals: Materialized totals per account and type, or None if the config lists the types to report.
            In that case, their volumes are included in ``standing``.
        indexed: Whether the model was fitted to pandas-on-Spark frames.
    """

    ledger: DataFrame
    type_totals: DataFrame | None
    indexed: bool

    def summary(self, lookup: DataFrame | None = None) -> DataFrame:
        """Build the report: customers, volume, ticket size, transaction mix and mean features per segment.

        Raises:
            SettingsError: No types are configured and there are too many to pivot into columns. See ``type_shares``.
        """
        metrics = summary.compute_segment_metrics(self.cells(lookup))
        if self.type_totals is not None:
            labelled = label_transactions(
                self.type_totals.select("aid", "ttype", "TPV"), self.members(lookup)
            )
            volumes = summary.pivot_type_volumes(
                labelled, summary.collect_distinct_types(self.type_totals)
            )
            metrics = summary.join_segment_metrics(metrics, volumes)
        return summary.build_segment_summary(metrics, self.config.segment_order)

    def type_shares(self, lookup: DataFrame | None = None) -> DataFrame:
        """Return the transaction mix in long format: one row per segment and type, for any number of types."""
        precomputed = self.type_totals
        by_type = (
            materialize(compute_account_volumes(self.ledger, ["ttype"]))
            if precomputed is None
            else precomputed
        )
        return compute_type_breakdown(
            self.members(lookup), by_type.select("aid", "ttype", "TPN", "TPV")
        )

    def transform(self, lookup: Frame | None = None) -> tuple[Frame, Frame]:
        """Return the segment table and the report, as pandas-on-Spark frames if the model was fitted to one."""
        lookup = to_spark_dataframe(lookup)
        segments = self.segments(lookup)
        report = self.summary(lookup)
        return (
            (segments.pandas_api(), report.pandas_api())
            if self.indexed
            else (segments, report)
        )

    def persist(
        self,
        database: str = DEFAULT_DATABASE,
        lookup: Frame | None = None,
        long_shares: bool = False,
    ) -> None:
        """Save the segments and report as current tables and as snapshots dated by ``as_of``.

        If ``long_shares`` is set, also save ``type_shares`` and limit the report's type columns to configured types.
        """
        lookup = to_spark_dataframe(lookup)
        unsorted_segments = self.members(lookup).select(*SEGMENT_COLUMNS)
        report = (replace(self, type_totals=None) if long_shares else self).summary(
            lookup
        )
        shares = self.type_shares(lookup) if long_shares else None
        publish(unsorted_segments, report, self.config.as_of, database, shares)


@dataclass(frozen=True)
class RFVSegmenter:
    """Estimator for ``RFVModel``. Without a ``config``, each fit uses the default settings and the current time."""

    config: RFVConfig | None = None

    def fit(self, accounts: Frame, transactions: Frame) -> RFVModel:
        """Aggregate the transactions and fit the bin edges on the scorable accounts.

        Either input may be a pandas-on-Spark frame, whose index is ignored.

        Args:
            accounts: ``aid`` (the key), ``adate`` (activation time) and ``status`` (true if active).
            transactions: Exactly ``aid``, ``tdate``, ``value`` and ``ttype``.

        Raises:
            SchemaError: An input has missing, extra or mistyped columns.
            TiedEdgesError: There are duplicate bin edges and the config doesn't allow them.
        """
        config = self.config or RFVConfig()
        use_pandas_api = is_pandas_on_spark(accounts) or is_pandas_on_spark(
            transactions
        )
        ledger = prepare_ledger(to_spark_dataframe(transactions))
        accounts = prepare_accounts(to_spark_dataframe(accounts))
        if config.types is None:
            type_totals = materialize(
                compute_account_totals(ledger, config, by=["ttype"])
            )
            totals = merge_totals(type_totals)
        else:
            volumes = {
                name: type_volume(ttype)
                for ttype, name in summary.volume_column_names(config.types).items()
            }
            type_totals = None
            totals = compute_account_totals(ledger, config, extra=volumes)
        fitted = segment_from_totals(accounts, totals, config)
        return RFVModel(
            fitted.standing, config, fitted.edges, ledger, type_totals, use_pandas_api
        )
