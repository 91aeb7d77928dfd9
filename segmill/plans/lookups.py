"""Score grid and segmentation under multiple user-supplied lookup schemes.

``segment_maps`` is a table of ``scheme``, ``code`` and ``label``. It is maintained manually, so codes may be
missing, invalid or duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import coalesce_zero, safe_divide
from segmill.operators.joins import lookup_join
from segmill.operators.segments import (
    SEGMENT_COLUMNS,
    explode_memberships,
    build_score_grid,
    add_segment_code,
)
from segmill.operators.summary import (
    BUSINESS_COLUMNS,
    aggregate_score_cells,
    compute_segment_metrics,
)
from segmill.plans.segmentation import Segmentation


def _get_memberships_with_codes(segmentation: Segmentation) -> DataFrame:
    return add_segment_code(explode_memberships(segmentation.standing))


def _count_accounts_by_code(segmentation: Segmentation) -> DataFrame:
    return (
        _get_memberships_with_codes(segmentation)
        .groupBy("code")
        .agg(F.count("*").alias("accounts"))
    )


def _entries(segment_maps: DataFrame) -> DataFrame:
    return segment_maps.select("scheme", "code", F.col("label").alias("group"))


def _build_required_entries(segment_maps: DataFrame) -> DataFrame:
    """Pair each scheme with all 67 valid codes."""
    valid_codes = [
        row.code for row in build_score_grid(segment_maps.sparkSession).collect()
    ]
    return (
        segment_maps.select("scheme")
        .distinct()
        .withColumn("code", F.explode(F.lit(valid_codes).cast("array<long>")))
    )


def build_code_grid(segmentation: Segmentation) -> DataFrame:
    """Return heat map data: the count and share of segment rows for all 67 cells of the standard lookup."""
    counts = _count_accounts_by_code(segmentation)
    cells = build_score_grid(counts.sparkSession).join(counts, "code", "left")
    total_count = counts.agg(F.sum("accounts")).scalar()
    return cells.withColumns(
        {
            "accounts": coalesce_zero("accounts"),
            "share": safe_divide("accounts", total_count),
        }
    )


def assign_segments_by_scheme(
    segmentation: Segmentation, segment_maps: DataFrame
) -> DataFrame:
    """Label each segment row under every scheme: one row per matching entry, or one with a null group if unmatched."""
    lookup = _build_required_entries(segment_maps).join(
        _entries(segment_maps), ["scheme", "code"], "left"
    )
    memberships = _get_memberships_with_codes(segmentation).select(
        *SEGMENT_COLUMNS[:-1], "code"
    )
    return lookup_join(memberships, lookup, ["code"]).select("scheme", *SEGMENT_COLUMNS)


def summarize_by_scheme(
    segmentation: Segmentation, segment_maps: DataFrame
) -> DataFrame:
    """Compute report totals and ratios per scheme and label, including unused labels."""
    entries = _entries(segment_maps).filter(F.col("group").isNotNull())
    # Safe to broadcast: there are at most 76 cell rows, regardless of the number of accounts.
    cells = add_segment_code(aggregate_score_cells(segmentation.standing))
    metrics = compute_segment_metrics(
        entries.join(F.broadcast(cells), "code"), by=["scheme"]
    )
    labels = entries.select("scheme", "group").distinct()
    zero_filled_columns = [coalesce_zero(name).alias(name) for name in BUSINESS_COLUMNS]
    return labels.join(metrics, ["scheme", "group"], "left").select(
        "scheme", "group", *zero_filled_columns
    )


def audit_lookups(segmentation: Segmentation, segment_maps: DataFrame) -> DataFrame:
    """Return each scheme's misconfigured codes, with the first matching ``problem`` and affected segment row count."""
    required = _build_required_entries(segment_maps).withColumn("required", F.lit(True))
    provided = _entries(segment_maps).withColumn("required", F.lit(False))
    entry_count = F.count_if(~F.col("required"))
    label_count = F.count("group")
    problem = (
        F.when(~F.bool_or("required"), "impossible")
        .when(entry_count == 0, "missing")
        .when(
            (F.min("group") != F.max("group"))
            | label_count.between(1, entry_count - 1),
            "conflict",
        )
        .when(entry_count > 1, "repeated")
        .when((label_count == 0) | (F.max("group") == ""), "no label")
    )
    issues = (
        provided.unionByName(required, allowMissingColumns=True)
        .groupBy("scheme", "code")
        .agg(problem.alias("problem"), entry_count.alias("entries"))
        .filter(F.col("problem").isNotNull())
    )
    issues_with_counts = issues.join(
        _count_accounts_by_code(segmentation), "code", "left"
    )
    return issues_with_counts.select(
        *issues.columns, coalesce_zero("accounts").alias("accounts")
    )
