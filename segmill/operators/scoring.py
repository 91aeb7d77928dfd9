"""Fit bin edges to the features and use them to score each feature from 1 to 4."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from segmill.config import RFVConfig
from segmill.functions.scores import (
    FEATURE_BY_SCORE,
    SCORES,
    MAX_SCORE,
    count_edges_below,
)
from segmill.operators.quantiles import estimated_quantiles, exact_quantiles
from segmill.sources.scratch import create_local_relation

InnerEdges = Sequence[float | Column | None]
EDGES_SCHEMA = "metric string, position int, q double, accounts bigint, edge double"


class TiedEdgesError(ValueError):
    """Raised when a feature has duplicate bin edges, so its four scores can't be distinguished."""


@dataclass(frozen=True)
class Bins:
    """One feature's bins, fitted on ``accounts`` accounts: five ``edges`` at five ``quantiles`` from 0 to 1."""

    accounts: int
    quantiles: tuple[float, ...]
    edges: tuple[float, ...]

    @property
    def inner(self) -> tuple[float, ...]:
        """The three edges that separate the scores."""
        return self.edges[1:-1]

    @property
    def tied(self) -> bool:
        return len(set(self.edges)) < len(self.edges)


# The bins of ``r``, ``f`` and ``v``. Empty if there were no accounts to fit on.
Edges = Mapping[str, Bins]


def stack_features(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot features to long format: the ``keys``, ``metric`` (r, f or v) and ``value``."""
    value_columns = [
        F.col(feature).cast("double").alias(score)
        for score, feature in FEATURE_BY_SCORE.items()
    ]
    return features.select(*keys, *value_columns).unpivot(
        list(keys), None, "metric", "value"
    )


def fit_quantile_edges(features: DataFrame, config: RFVConfig) -> Edges:
    """Fit the edges of all three scores. ``features`` is scanned several times, so materialize it first."""
    return _fit_edges(features, [], {(): config}).get((), {})


def fit_quantile_edges_by(
    features: DataFrame, key: str, configs: Mapping[Hashable, RFVConfig]
) -> dict[Hashable, Edges]:
    """Fit separate edges for each value of ``key`` listed in ``configs``, sharing scans across groups."""
    fitted = _fit_edges(
        features, [key], {(value,): config for value, config in configs.items()}
    )
    return {value: edges for (value,), edges in fitted.items()}


def _fit_edges(
    features: DataFrame, keys: list[str], configs: Mapping[tuple, RFVConfig]
) -> dict[tuple, Edges]:
    cuts = {
        cut
        for config in configs.values()
        for score_cuts in config.cuts.values()
        for cut in score_cuts
    }
    groups = {**dict(zip(keys, zip(*configs))), "metric": SCORES}
    args = (stack_features(features, keys), groups, "value", [0.0, *sorted(cuts), 1.0])
    rank_error = min(config.rank_error for config in configs.values())
    quantiles_by_group = (
        estimated_quantiles(*args, rank_error) if rank_error else exact_quantiles(*args)
    )

    fitted: dict[tuple, dict[str, Bins]] = {}
    for group_key, config in configs.items():
        for score, score_cuts in config.cuts.items():
            if quantiles := quantiles_by_group.get((*group_key, score)):
                probabilities = (0.0, *score_cuts, 1.0)
                bins = Bins(
                    quantiles.count,
                    probabilities,
                    tuple(quantiles.at[q] for q in probabilities),
                )
                fitted.setdefault(group_key, {})[score] = bins
        if config.on_tied_edges == "raise":
            _raise_on_tied_edges(fitted.get(group_key, {}))
    return fitted


def _raise_on_tied_edges(edges: Edges) -> None:
    if tied := [
        f"{FEATURE_BY_SCORE[score]} {bins.edges}"
        for score, bins in edges.items()
        if bins.tied
    ]:
        raise TiedEdgesError(
            f"equal bin edges for {', '.join(tied)}; on_tied_edges='keep' allows them"
        )


def edges_to_dataframe(spark: SparkSession, edges: Edges) -> DataFrame:
    """Convert the edges to a DataFrame with five rows per score."""
    rows = [
        (score, position, q, bins.accounts, edge)
        for score, bins in edges.items()
        for position, (q, edge) in enumerate(zip(bins.quantiles, bins.edges))
    ]
    return create_local_relation(spark, rows, EDGES_SCHEMA)


def score_recency(features: DataFrame, edges: InnerEdges) -> DataFrame:
    """Add ``r``, from 4 for the most recently active accounts down to 1."""
    return features.withColumn(
        "r", MAX_SCORE - count_edges_below(F.col("recency"), edges)
    )


def score_frequency(features: DataFrame, edges: InnerEdges) -> DataFrame:
    """Add ``f``, from 1 up to 4 for the most frequently active accounts."""
    return features.withColumn("f", 1 + count_edges_below(F.col("mfrequency"), edges))


def score_value(features: DataFrame, edges: InnerEdges) -> DataFrame:
    """Add ``v``, from 1 up to 4 for the most valuable accounts."""
    return features.withColumn("v", 1 + count_edges_below(F.col("mvalue"), edges))


def score_with_inner_edges(
    features: DataFrame, inner_edges: Mapping[str, InnerEdges]
) -> DataFrame:
    """Add all three scores, given each score's inner edges as numbers or columns."""
    return score_value(
        score_frequency(score_recency(features, inner_edges["r"]), inner_edges["f"]),
        inner_edges["v"],
    )


def get_inner_edges(edges: Edges, score: str) -> InnerEdges:
    """Return a score's inner edges, or ``[None]`` if no edges were fitted."""
    return edges[score].inner if edges else [None]


def score_features(features: DataFrame, edges: Edges) -> DataFrame:
    """Add ``r``, ``f`` and ``v``. They are null for rows without features, or if there are no edges."""
    return score_with_inner_edges(
        features, {score: get_inner_edges(edges, score) for score in SCORES}
    )


def score_features_by(
    features: DataFrame, key: str, edges: Mapping[Hashable, Edges]
) -> DataFrame:
    """Score each row against the edges fitted for its ``key`` value."""
    columns = {score: f"{score}_edges" for score in SCORES}
    fields = [StructField(name, ArrayType(DoubleType())) for name in columns.values()]
    lookup = create_local_relation(
        features.sparkSession,
        [
            (value, *(group_edges[score].inner for score in SCORES))
            for value, group_edges in edges.items()
        ],
        StructType([features.schema[key], *fields]),
    )
    inner_edges = {
        score: [F.col(name)[i] for i in range(MAX_SCORE - 1)]
        for score, name in columns.items()
    }
    return score_with_inner_edges(
        features.join(F.broadcast(lookup), key, "left"), inner_edges
    ).drop(*columns.values())


def add_total_score(scored: DataFrame) -> DataFrame:
    """Add ``rfv``, the sum of the three scores (3 to 12)."""
    return scored.withColumn("rfv", F.col("r") + F.col("f") + F.col("v"))
