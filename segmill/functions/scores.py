"""Scores, lookup codes and the default segment names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten standard segment names, in report order. They are output values, so the spelling is fixed.
SEGMENT_ORDER = (
    "stucked",
    "hibernated",
    "bonus hunter",
    "sleepy, unengaged",
    "sleepy, median",
    "sleepy, high",
    "awaken, unengaged",
    "awaken, median",
    "awaken, high",
    "Hero!",
)
NO_SEGMENT = "none"

# Maps each rule-based cohort's flag column to its sentinel rfv value.
COHORT_RFV = {"blocked": 0, "hibernated": 1, "bonus_hunter": 2}

# Maps each score to the feature it ranks.
FEATURE_BY_SCORE = {"r": "recency", "f": "mfrequency", "v": "mvalue"}
SCORES = tuple(FEATURE_BY_SCORE)
FEATURES = tuple(FEATURE_BY_SCORE.values())
MAX_SCORE = 4


def count_edges_below(value: Column, edges: Sequence[float | Column]) -> Column:
    """Count the bin edges strictly below the value, so a value on an edge falls in the lower bin."""
    return sum((value > edge).cast("long") for edge in edges)


def lookup_code() -> Column:
    """Concatenate the digits of ``r``, ``f``, ``v`` and ``rfv``, e.g. (4, 2, 4, 10) becomes 42410."""
    r, f, v, rfv = (F.col(name) for name in (*SCORES, "rfv"))
    return (r * 100 + f * 10 + v) * F.when(rfv >= 10, 100).otherwise(10) + rfv


def segment_name() -> Column:
    """Return the default segment name for ``r``, ``f``, ``v`` and ``rfv``, or null if the row has no ``rfv``."""
    r, f, v, rfv = (F.col(name) for name in (*SCORES, "rfv"))

    def build_engagement_label(prefix: str) -> Column:
        label = F.when(v == MAX_SCORE, f"{prefix}, high").when(
            (f <= 2) & (v <= 2), f"{prefix}, unengaged"
        )
        return label.otherwise(f"{prefix}, median")

    cohort_names = F.lit(
        [SEGMENT_ORDER[cohort_rfv] for cohort_rfv in COHORT_RFV.values()]
    )
    return (
        F.when(r == 0, F.get(cohort_names, rfv.cast("int")))
        .when(r < MAX_SCORE, build_engagement_label("sleepy"))
        .when(f + v < 2 * MAX_SCORE, build_engagement_label("awaken"))
        .when(r == MAX_SCORE, "Hero!")
    )


def group_or_default(group: Column | str = "group") -> Column:
    """Return the segment name, or ``NO_SEGMENT`` if it is null."""
    return F.coalesce(group, F.lit(NO_SEGMENT))
