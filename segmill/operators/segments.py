"""Map scores and cohort flags to named segments."""

import operator
from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.functions.amounts import coalesce_zero
from segmill.functions.scores import (
    COHORT_RFV,
    SCORES,
    MAX_SCORE,
    lookup_code,
    segment_name,
)
from segmill.operators.joins import lookup_join
from segmill.operators.scoring import add_total_score
from segmill.sources.scratch import create_local_relation

SEGMENT_COLUMNS = ("aid", *SCORES, "rfv", "group")


def build_score_grid(spark: SparkSession) -> DataFrame:
    """Build all 67 combinations of ``r``, ``f``, ``v`` and ``rfv``, with their ``code`` and default ``group``."""
    cohort_rows = [(0, 0, 0, rfv) for rfv in COHORT_RFV.values()]
    score_rows = [
        (*scores, sum(scores))
        for scores in product(range(1, MAX_SCORE + 1), repeat=len(SCORES))
    ]
    grid = create_local_relation(
        spark, cohort_rows + score_rows, "r bigint, f bigint, v bigint, rfv bigint"
    )
    return grid.select(
        lookup_code().alias("code"), *grid.columns, segment_name().alias("group")
    )


def build_segment_lookup(
    spark: SparkSession, mapping: Mapping[int, str] | None = None
) -> DataFrame:
    """Build a ``code`` to ``group`` lookup table from ``mapping``, or from the default names if it is None."""
    if mapping is None:
        return build_score_grid(spark).select("code", "group")
    return create_local_relation(spark, mapping.items(), "code bigint, group string")


def get_scheme_lookup(segment_maps: DataFrame, scheme: str) -> DataFrame:
    """Select one scheme's lookup from a table of ``scheme``, ``code`` and ``label``."""
    return segment_maps.filter(F.col("scheme") == scheme).select(
        "code", F.col("label").alias("group")
    )


def add_segment_code(scored: DataFrame) -> DataFrame:
    """Add ``code``, the join key for segment lookups, derived from the row's scores."""
    return scored.withColumn("code", lookup_code())


def assign_segments(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace ``code`` with the lookup's ``group``: one row per match, or a null ``group`` if unmatched."""
    typed_lookup = lookup.withColumn("code", F.col("code").try_cast("long"))
    return lookup_join(df, typed_lookup, ["code"], "left").drop("code")


def add_segment_names(df: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Add ``group``. The default names are rule-based, so only a custom lookup needs a join."""
    if lookup is None:
        return df.withColumn("group", segment_name())
    return assign_segments(add_segment_code(df), lookup)


def is_scored() -> Column:
    """Check whether an account has features and can therefore be scored."""
    return F.col("recency").isNotNull()


def is_segmented() -> Column:
    """Check whether an account is in any segment. Filtering on ``group`` would make Spark compute the name twice."""
    return reduce(operator.or_, map(F.col, COHORT_RFV), is_scored())


def _memberships() -> list[Column]:
    """Return the ``rfv`` of each candidate segment, lowest first; null where the account is not a member."""
    return [
        *(
            F.when(F.col(flag), F.lit(rfv).cast("long"))
            for flag, rfv in COHORT_RFV.items()
        ),
        F.col("rfv"),
    ]


def _zero_cohort_scores(df: DataFrame) -> DataFrame:
    """Fill null scores with 0. Scored accounts and cohorts are disjoint, so unscored members belong to a cohort."""
    return df.withColumns({score: coalesce_zero(score) for score in SCORES})


def explode_memberships(scored: DataFrame) -> DataFrame:
    """Explode each account's scores and cohort flags into one row per segment membership."""
    exploded = add_total_score(scored).withColumn(
        "rfv", F.explode(F.array(*_memberships()))
    )
    return _zero_cohort_scores(exploded.filter(F.col("rfv").isNotNull()))


def select_first_membership(scored: DataFrame) -> DataFrame:
    """Return one row per account with its lowest ``rfv``, which is null if it has no segment."""
    return _zero_cohort_scores(
        add_total_score(scored).withColumn("rfv", F.coalesce(*_memberships()))
    )


def order_accounts(segments: DataFrame) -> DataFrame:
    """Select the six output columns, ordered by ``aid`` and then ``rfv``."""
    return segments.select(*SEGMENT_COLUMNS).orderBy("aid", "rfv")
