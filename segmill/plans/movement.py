"""Segment migration, segment trends and bin edge drift between consecutive snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.functions.amounts import safe_divide
from segmill.functions.scores import FEATURES, SCORES, MAX_SCORE, group_or_default
from segmill.operators.scoring import score_features_by
from segmill.operators.segments import is_scored
from segmill.plans.segmentation import ScoredAccounts
from segmill.plans.snapshots import Snapshots
from segmill.sources.scratch import create_local_relation

# Added to every bin's count, so that an empty bin doesn't make the stability index infinite.
_PSI_SMOOTHING = 0.5


def get_segment_transitions(snapshots: Snapshots) -> DataFrame:
    """Return ``from_group`` and ``to_group`` (null if unsegmented) for each id and snapshot after the first."""
    base_columns = ("snapshot", "snapshot_date", "period_TPV")
    current = snapshots.paired().primary().filter(F.col("snapshot") > 0)
    previous = _score_with_previous_edges(
        current.select(*base_columns, F.col("group").alias("to_group"), "previous.*"),
        snapshots,
    )
    previous_segments = ScoredAccounts(previous, snapshots.config).primary()
    return previous_segments.select(
        *base_columns, F.col("group").alias("from_group"), "to_group"
    )


def compute_migration_matrix(snapshots: Snapshots) -> DataFrame:
    """Count ids by source and destination group for each pair of consecutive snapshots."""
    # The count skips ids where both groups are null. A filter would make Spark evaluate both group names twice.
    counts = (
        get_segment_transitions(snapshots)
        .groupBy(
            F.col("snapshot_date").alias("to_date"),
            group_or_default("from_group").alias("from_group"),
            group_or_default("to_group").alias("to_group"),
        )
        .agg(F.count(F.coalesce("from_group", "to_group")).alias("accounts"))
        .filter(F.col("accounts") > 0)
    )
    source_window = Window.partitionBy("to_date", "from_group")
    return counts.withColumn(
        "share", F.col("accounts") / F.sum("accounts").over(source_window)
    )


def compute_segment_trend(snapshots: Snapshots) -> DataFrame:
    """Compute each segment's size per snapshot and its transaction metrics for the preceding period."""
    return (
        snapshots.members()
        .groupBy("snapshot_date", "group")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("period_TPN") > 0).alias("customers"),
            F.sum("period_TPN").alias("TPN"),
            F.sum("period_TPV").alias("TPV"),
        )
        .withColumn("ATP", safe_divide("TPV", "TPN"))
    )


def compute_edge_drift(snapshots: Snapshots) -> DataFrame:
    """Return each snapshot's inner bin edges and population stability index (``psi``) versus the previous snapshot.

    The index compares both snapshots' account distributions over the earlier snapshot's bins. As a rule of thumb,
    scores stay comparable below 0.1 and have shifted above 0.25.
    """
    edges = create_local_relation(
        snapshots.standing.sparkSession,
        [
            (index, snapshots.times[index].date(), score, bins.accounts, *bins.inner)
            for index, snapshot_edges in snapshots.edges.items()
            for score, bins in snapshot_edges.items()
        ],
        "snapshot int, snapshot_date date, metric string, accounts bigint, "
        "edge1 double, edge2 double, edge3 double",
    )
    scored = snapshots.standing.filter(is_scored())
    current = _score_with_previous_edges(
        scored.select("snapshot", *FEATURES), snapshots
    )
    current = current.select("snapshot", F.lit(True).alias("now"), *SCORES)
    previous = scored.select(
        (F.col("snapshot") + 1).alias("snapshot"), F.lit(False).alias("now"), *SCORES
    )
    stability = (
        current.unionByName(previous)
        .unpivot(["snapshot", "now"], list(SCORES), "metric", "score")
        .filter(F.col("score").isNotNull())
        .groupBy("snapshot", "metric")
        .agg(_population_stability_index().alias("psi"))
    )
    return edges.join(stability, ["snapshot", "metric"], "left").select(
        *edges.columns[1:], "psi"
    )


def attribute_score_changes(snapshots: Snapshots) -> DataFrame:
    """Count score changes between snapshots and how many are due to bin edge drift.

    Scores are relative, so an account's score can change because other accounts shifted the edges. Returns, per
    snapshot and score, the number of ``accounts`` also scored in the previous snapshot and how many ``rose`` or
    ``fell``. ``by_edges`` counts the changes that would not have occurred under the previous edges.
    """
    scores = F.array(*SCORES)
    counterfactual = _score_with_previous_edges(
        snapshots.paired().standing.withColumn("after", scores), snapshots
    )
    previous = counterfactual.select(
        "snapshot", "snapshot_date", "after", scores.alias("unmoved"), "previous.*"
    )
    rescored = _score_with_previous_edges(previous, snapshots)
    by_score = F.arrays_zip(
        F.lit(list(SCORES)).alias("metric"), scores.alias("before"), "after", "unmoved"
    )
    before, after = F.col("before"), F.col("after")
    return (
        rescored.select("snapshot_date", F.inline(by_score))
        .dropna(subset=["before", "after"])
        .groupBy("snapshot_date", "metric")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(after > before).alias("rose"),
            F.count_if(after < before).alias("fell"),
            F.count_if((after != before) & (F.col("unmoved") == before)).alias(
                "by_edges"
            ),
        )
    )


def _score_with_previous_edges(features: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Score each row using the previous snapshot's bin edges."""
    return score_features_by(
        features,
        "snapshot",
        {index + 1: edges for index, edges in snapshots.edges.items()},
    )


def _population_stability_index() -> Column:
    def bin_share(in_population: Column, score: int) -> Column:
        bin_count = F.count_if(in_population & (F.col("score") == score))
        return (bin_count + _PSI_SMOOTHING) / (
            F.count_if(in_population) + MAX_SCORE * _PSI_SMOOTHING
        )

    shares = [
        (bin_share(F.col("now"), score), bin_share(~F.col("now"), score))
        for score in range(1, MAX_SCORE + 1)
    ]
    return sum(
        (current - previous) * F.ln(current / previous) for current, previous in shares
    )
