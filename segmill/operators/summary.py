"""Build the segment summary report.

Accounts with the same scores and cohort flags always map to the same segments, regardless of the lookup. They are
therefore pre-aggregated into a few dozen *cells*, and later steps operate on labelled cells (cells
with a ``group``). Rows with a null group are excluded.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from segmill.config import SettingsError
from segmill.functions.amounts import coalesce_zero, safe_divide
from segmill.functions.scores import COHORT_RFV, FEATURES, SCORES
from segmill.operators.segments import explode_memberships
from segmill.sources.scratch import create_local_relation

VOLUME_SUFFIX = "Volume"
SHARE_SUFFIX = "TPVshare"
MEAN_COLUMNS = tuple(f"avg_{feature}" for feature in FEATURES)
BUSINESS_COLUMNS = (
    "customers",
    "TPN",
    "TPV",
    "ATP",
    "TPNperCustomer",
    "TPVperCustomer",
    "notPixFrac",
)

_CELL_KEY = (*COHORT_RFV, *SCORES)


def _quoted_column(name: str) -> Column:
    """Return a quoted column reference, since names derived from data may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _volume_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith(VOLUME_SUFFIX)]


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(_quoted_column(name)).alias(name) for name in names]


def volume_column_names(types: Sequence[str]) -> dict[str, str]:
    """Map each transaction type to its ``<ttype>Volume`` column name.

    Spark column names are case-insensitive, so later types that differ only in case get a numeric suffix.
    """
    reserved = {ttype.lower() for ttype in types}
    seen: Counter[str] = Counter()
    names = {}
    for ttype in dict.fromkeys(types):
        lower_type = ttype.lower()
        seen[lower_type] += 1
        while seen[lower_type] > 1 and f"{lower_type}_{seen[lower_type]}" in reserved:
            seen[lower_type] += 1
        names[ttype] = (
            ttype if seen[lower_type] == 1 else f"{ttype}_{seen[lower_type]}"
        ) + VOLUME_SUFFIX
    return names


def aggregate_score_cells(scored_accounts: DataFrame) -> DataFrame:
    """Aggregate scored accounts into cells, then explode each cell to one row per ``rfv`` membership."""
    cells = scored_accounts.groupBy(*_CELL_KEY).agg(
        F.count_if(F.col("TPN") > 0).alias("customers"),
        F.count("recency").alias("scored"),
        *_sum_columns(
            [
                "TPN",
                "TPV",
                "non_withdrawals",
                *FEATURES,
                *_volume_columns(scored_accounts),
            ]
        ),
    )
    return explode_memberships(cells)


def _group_by_segment(cells: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group by segment. If a lookup maps a cell to one group twice, transactions count twice but customers once."""
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*by, "group", *_CELL_KEY).orderBy("rfv"))
        > 1
    )
    labelled = cells.filter(F.col("group").isNotNull()).repartition(*by, "group")
    return labelled.withColumn(
        "customers", F.when(is_duplicate, 0).otherwise(F.col("customers"))
    ).groupBy(*by, "group")


def _totals() -> list[Column]:
    return _sum_columns(["customers", "TPN", "TPV"])


def _non_withdrawal_fraction() -> Column:
    return safe_divide(F.sum("non_withdrawals"), F.sum("TPN")).alias("notPixFrac")


def _feature_means() -> list[Column]:
    return [
        F.try_divide(F.sum(name), F.sum("scored")).alias(alias)
        for name, alias in zip(FEATURES, MEAN_COLUMNS)
    ]


def segment_totals(cells: DataFrame) -> DataFrame:
    """Compute ``customers`` (distinct accounts with a transaction), ``TPN`` and ``TPV`` per segment."""
    return _group_by_segment(cells).agg(*_totals())


def non_withdrawal_fraction(cells: DataFrame) -> DataFrame:
    """Compute ``notPixFrac``, the fraction of transactions not of any withdrawal type, per segment."""
    return _group_by_segment(cells).agg(_non_withdrawal_fraction())


def segment_feature_means(cells: DataFrame) -> DataFrame:
    """Average the features of each segment's scored accounts. The means are null for cohorts."""
    return _group_by_segment(cells).agg(*_feature_means())


def add_segment_ratios(totals: DataFrame) -> DataFrame:
    """Add the average transaction amount (``ATP``), and transaction count and volume per customer."""
    return totals.withColumns(
        {
            "ATP": safe_divide("TPV", "TPN"),
            "TPNperCustomer": safe_divide("TPN", "customers"),
            "TPVperCustomer": safe_divide("TPV", "customers"),
        }
    )


def compute_segment_metrics(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute totals, ratios, non-withdrawal fraction, feature means and any per-type volumes in one aggregation."""
    aggregates = [
        *_totals(),
        _non_withdrawal_fraction(),
        *_feature_means(),
        *_sum_columns(_volume_columns(cells)),
    ]
    return add_segment_ratios(_group_by_segment(cells, by).agg(*aggregates))


def collect_distinct_types(df: DataFrame) -> list[str]:
    """The non-null types in order. Each becomes a column, so ``spark.sql.pivotMaxValues`` bounds them."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    type_rows = df.select("ttype").dropna().distinct().take(limit + 1)
    if len(type_rows) > limit:
        raise SettingsError(
            f"over {limit} transaction types don't fit one report; list them, or ask for the long form"
        )
    return sorted(row.ttype for row in type_rows)


def pivot_type_volumes(
    labelled: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Pivot ``TPV`` by ``group`` into one volume column per ``ttype``. Defaults to all types in the data."""
    names = volume_column_names(
        collect_distinct_types(labelled) if types is None else types
    )
    segmented = labelled.filter(F.col("group").isNotNull())
    if not names:
        return segmented.select("group").distinct()
    return (
        segmented.groupBy("group")
        .pivot("ttype", list(names))
        .sum("TPV")
        .toDF("group", *names.values())
    )


def join_segment_metrics(totals: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left join metric tables, each with one row per segment, to ``totals`` on ``group``."""
    return reduce(lambda acc, df: acc.join(df, "group", "left"), metrics, totals)


def compute_type_shares(metrics: DataFrame) -> DataFrame:
    """Replace each volume column with ``<ttype>TPVshare``, that type's fraction of the segment's ``TPV``."""
    volumes = _volume_columns(metrics)
    shares = [
        safe_divide(_quoted_column(name), "TPV").alias(
            name.removesuffix(VOLUME_SUFFIX) + SHARE_SUFFIX
        )
        for name in volumes
    ]
    return metrics.select(
        *(name for name in metrics.columns if name not in volumes), *shares
    )


def order_segments(summary: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return exactly the listed segments, in order. Missing segments are zero-filled, except for the means."""
    order_df = create_local_relation(
        summary.sparkSession, enumerate(order), "position int, group string"
    )
    filled_columns = [
        (
            name
            if name in ("group", *MEAN_COLUMNS)
            else coalesce_zero(_quoted_column(name)).alias(name)
        )
        for name in summary.columns
    ]
    return (
        order_df.join(summary, "group", "left")
        .orderBy("position")
        .select(*filled_columns)
    )


def build_segment_summary(metrics: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build the report from ``compute_segment_metrics`` output that includes volume columns."""
    report = compute_type_shares(metrics)
    shares = [
        _quoted_column(name) for name in report.columns if name.endswith(SHARE_SUFFIX)
    ]
    return order_segments(
        report.select("group", *BUSINESS_COLUMNS, *shares, *MEAN_COLUMNS), order
    )
