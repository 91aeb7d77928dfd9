"""Learn a lookup table that groups segment codes into tiers by their subsequent transaction volume."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.operators.segments import add_segment_code
from segmill.plans.campaigns import with_future_totals
from segmill.plans.segmentation import Segmentation
from segmill.sources.scratch import create_local_relation


def fit_tiers(
    segmentation: Segmentation,
    transactions: DataFrame,
    until: datetime,
    n_tiers: int = 7,
) -> DataFrame:
    """Return the account count, mean ln(1 + future volume) and ``tier`` for each code of a past segmentation.

    The squared error of a grouping depends only on each code's count and mean. Spark aggregates the accounts
    into at most 64 such pairs, and the optimal grouping is computed exactly on the driver.
    """
    coded_df = add_segment_code(segmentation.scored()).select("aid", "code", "group")
    code_stats_df = (
        with_future_totals(coded_df, transactions, segmentation.config.as_of, until)
        .groupBy("code", "group")
        .agg(
            F.count("*").alias("accounts"),
            F.avg(F.log1p("later_TPV")).alias("mean_outcome"),
        )
    )
    code_stats = code_stats_df.collect()
    means, mean_indices = np.unique(
        [row.mean_outcome for row in code_stats], return_inverse=True
    )
    tier_labels = find_optimal_classes(
        means, np.bincount(mean_indices, [row.accounts for row in code_stats]), n_tiers
    )
    return create_local_relation(
        coded_df.sparkSession,
        [
            (*row, tier_labels[mean_index])
            for row, mean_index in zip(code_stats, mean_indices)
        ],
        "code bigint, group string, accounts bigint, mean_outcome double, tier int",
    )


def find_optimal_classes(
    values: Sequence[float], weights: Sequence[float], max_classes: int
) -> list[int]:
    """Label ascending values with classes from 1 to at most ``max_classes``, minimising weighted squared error.

    Optimal classes are contiguous ranges (Fisher 1958), so they can be found by dynamic programming.
    """
    values, weights = np.asarray(values), np.asarray(weights)

    @cache
    def squared_error(start: int, end: int) -> float:
        class_values = values[start:end]
        class_weights = weights[start:end]
        return float(
            class_weights
            @ (class_values - np.average(class_values, weights=class_weights)) ** 2
        )

    @cache
    def solve_prefix(end: int, n_classes: int) -> tuple[float, tuple[int, ...]]:
        if n_classes == 1:
            return squared_error(0, end), (1,) * end
        prefixes = (
            (start, *solve_prefix(start, n_classes - 1))
            for start in range(n_classes - 1, end)
        )
        return min(
            (loss + squared_error(start, end), labels + (n_classes,) * (end - start))
            for start, loss, labels in prefixes
        )

    return (
        list(solve_prefix(len(values), min(max_classes, len(values)))[1])
        if len(values)
        else []
    )


def save_tiers(tiers_df: DataFrame, folder: str, scheme: str = "learned") -> None:
    """Overwrite ``<folder>/segment_map`` with a tier lookup table of ``scheme``, ``code`` and ``label``."""
    label = F.format_string("tier %d", "tier").alias("label")
    lookup_df = tiers_df.select(F.lit(scheme).alias("scheme"), "code", label)
    lookup_df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/segment_map")
