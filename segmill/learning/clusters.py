"""Data-driven binning and clustering, as alternatives to fixed quantile cuts and rule-based segments."""

from dataclasses import astuple, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.functions.scores import FEATURE_BY_SCORE, SCORES, MAX_SCORE
from segmill.operators.quantiles import exact_quantiles
from segmill.sources.scratch import materialize, create_local_relation

LOG_FEATURES = tuple(f"x_{score}" for score in SCORES)
_DAYS_PER_MONTH = 30


def log_features() -> dict[str, Column]:
    """Log-transform recency in days and the monthly frequency and value, so that distances are meaningful."""
    feature_cols = (
        F.greatest("recency", F.lit(0)),
        _DAYS_PER_MONTH * F.col("mfrequency"),
        _DAYS_PER_MONTH * F.col("mvalue"),
    )
    return {name: F.ln(1 + column) for name, column in zip(LOG_FEATURES, feature_cols)}


def fit_clusters(
    features: DataFrame, model_dir: str, k: int = 7, seed: int = 0
) -> None:
    """Fit k-means to the standardised ``log_features`` and save the pipeline model under ``model_dir``."""
    stages = [
        VectorAssembler(inputCols=list(LOG_FEATURES), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="scaled"),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            featuresCol="scaled",
            predictionCol="cluster",
            k=k,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
        ),
    ]
    Pipeline(stages=stages).fit(
        features.withColumns(log_features())
    ).write().overwrite().save(f"{model_dir}/clusters")


def assign_clusters(features: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``log_features`` and the ``cluster`` predicted by the model saved under ``model_dir``."""
    model = PipelineModel.load(f"{model_dir}/clusters")
    return model.transform(features.withColumns(log_features())).drop("point", "scaled")


@dataclass(frozen=True)
class _Bin:
    centre: float
    accounts: int = 0
    low: float | None = None
    high: float | None = None


def fit_natural_breaks(features: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Fit four bins per log-transformed feature with Lloyd's algorithm, initialised at evenly spaced quantiles.

    Each iteration is one aggregation over the distinct values of all three features. ``low`` and ``high``
    are in the feature's original units.
    """
    log_cols = log_features()
    metric_structs = [
        F.struct(
            F.lit(index).alias("metric"),
            F.col(feature).cast("double").alias("value"),
            log_cols[name].alias("x"),
        )
        for index, (feature, name) in enumerate(
            zip(FEATURE_BY_SCORE.values(), LOG_FEATURES)
        )
    ]
    unpivoted = features.select(F.inline(F.array(*metric_structs)))
    probabilities = [(index + 0.5) / MAX_SCORE for index in range(MAX_SCORE)]
    quantiles = exact_quantiles(
        unpivoted, {"metric": range(len(metric_structs))}, "x", probabilities
    )
    all_bins = [
        [_Bin(result.at[p]) for p in probabilities]
        for _, result in sorted(quantiles.items())
    ]

    points = materialize(
        unpivoted.groupBy("metric", "value", "x").agg(F.count("*").alias("accounts"))
    )
    for _ in range(max_iterations if all_bins else 0):
        all_bins, previous_bins = _refine_bins(points, all_bins), all_bins
        if all_bins == previous_bins:
            break
    rows = [
        (score, i, *astuple(bin_))
        for score, bins in zip(SCORES, all_bins)
        for i, bin_ in enumerate(bins, 1)
    ]
    schema = "metric string, bin int, centre double, accounts bigint, low double, high double"
    return create_local_relation(features.sparkSession, rows, schema)


def _refine_bins(points: DataFrame, all_bins: list[list[_Bin]]) -> list[list[_Bin]]:
    """Run one Lloyd iteration: assign each point to the nearest bin (lowest on ties) and recompute the centroids."""
    x, weight = F.col("x"), F.col("accounts")
    centroids = F.lit([[bin_.centre for bin_ in bins] for bins in all_bins])[
        F.col("metric")
    ]
    distances = F.array(*(F.abs(x - centroids[index]) for index in range(MAX_SCORE)))
    nearest_bin = F.array_position(distances, F.array_min(distances)) - 1
    # Clamp to [min, max] so that floating-point error cannot shift the mean of identical values.
    mean = F.least(F.greatest(F.sum(x * weight) / F.sum(weight), F.min(x)), F.max(x))
    bin_stats = points.groupBy("metric", nearest_bin).agg(
        mean, F.sum(weight), F.min("value"), F.max("value")
    )
    updated_bins = {row[:2]: _Bin(*row[2:]) for row in bin_stats.collect()}
    return [
        [
            updated_bins.get((metric, index), _Bin(bin_.centre))
            for index, bin_ in enumerate(bins)
        ]
        for metric, bins in enumerate(all_bins)
    ]
