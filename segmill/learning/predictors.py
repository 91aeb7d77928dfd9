"""Linear models that are saved after fitting and reloaded for each scoring call."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.sources.scratch import materialize, create_local_relation

_L2_PENALTY = 1e-3
_PRIOR_WEIGHT = 0.5
_MAX_LOG_VOLUME = 700.0


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, folder: str
) -> None:
    """Fit a logistic regression on the boolean ``label_col`` and save it under ``folder``."""
    # With so few features, iteratively reweighted least squares needs a tenth of the passes of a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-4, weightCol="weight"
    )
    _fit_pipeline(
        train_df,
        feature_cols,
        F.col(label_col).cast("double"),
        estimator,
        folder,
        prior_labels=(0.0, 1.0),
    )


def predict_probability(df: DataFrame, folder: str, output_col: str) -> DataFrame:
    """Add the probability predicted by the model saved by ``fit_classifier``."""
    return _apply_saved_model(df, folder).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def fit_volume(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, folder: str
) -> None:
    """Fit a linear regression on ln(1 + ``label_col``) and save it under ``folder``."""
    estimator = LinearRegression(
        solver="normal", regParam=_L2_PENALTY, weightCol="weight"
    )
    _fit_pipeline(
        train_df,
        feature_cols,
        F.log1p(label_col),
        estimator,
        folder,
        prior_labels=(0.0,),
    )


def predict_volume(df: DataFrame, folder: str, output_col: str) -> DataFrame:
    """Add the volume predicted by the model saved by ``fit_volume``, clipped to be finite and non-negative."""
    log_volume = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_VOLUME))
    return _apply_saved_model(df, folder).select(
        *df.columns, F.expm1(log_volume).alias(output_col)
    )


def _fit_pipeline(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    estimator: Estimator,
    folder: str,
    prior_labels: Sequence[float],
) -> None:
    """Fit and save the pipeline, adding one low-weight pseudo-observation per prior label.

    The prior gives a neutral model for a wallet that has no history yet.
    """
    observed_df = train_df.select(
        *(F.col(name).cast("double") for name in feature_cols),
        label.alias("label"),
        F.lit(1.0).alias("weight"),
    )
    prior_rows = [
        (*[0.0] * len(feature_cols), prior_label, _PRIOR_WEIGHT)
        for prior_label in prior_labels
    ]
    augmented_df = materialize(observed_df).union(
        create_local_relation(
            train_df.sparkSession, prior_rows, observed_df.schema
        ).coalesce(1)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        estimator,
    ]
    Pipeline(stages=stages).fit(augmented_df).write().overwrite().save(
        f"{folder}/model"
    )


def _apply_saved_model(df: DataFrame, folder: str) -> DataFrame:
    return PipelineModel.load(f"{folder}/model").transform(df)
