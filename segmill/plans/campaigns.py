"""Campaign audience selection and outcome measurement."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import coalesce_zero
from segmill.functions.scores import (
    NO_SEGMENT,
    SCORES,
    SEGMENT_ORDER,
    MAX_SCORE,
    group_or_default,
)
from segmill.functions.times import days_since, in_time_range
from segmill.operators.ledger import prepare_ledger
from segmill.operators.quantiles import exact_quantiles
from segmill.operators.scoring import get_inner_edges
from segmill.operators.totals import compute_account_volumes
from segmill.plans.segmentation import Segmentation
from segmill.plans.snapshots import Snapshots
from segmill.sources.scratch import materialize, create_local_relation

TOP_GROUPS = ("Hero!", "awaken, high")

_HEX_DIGITS_IN_A_DOUBLE = 13


def build_winback_audience(
    current: Segmentation, past: Snapshots, excluded: DataFrame, min_recency: int = 30
) -> DataFrame:
    """Return former top-segment accounts that are now sleepy and inactive for at least ``min_recency`` days."""
    dormant = current.scored().filter(
        F.col("group").startswith("sleepy") & (F.col("recency") >= min_recency)
    )
    former_top_accounts = (
        past.members()
        .filter(F.col("group").isin(*TOP_GROUPS))
        .groupBy("aid")
        .agg(
            F.max("snapshot_date").alias("last_top_date"),
            F.count("*").alias("top_snapshots"),
        )
    )
    audience = dormant.select("aid", "group", "recency", "mvalue").join(
        former_top_accounts, "aid"
    )
    return audience.join(excluded.select("aid"), "aid", "left_anti")


def export_audience(audience: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``<folder>/audience`` with CSV files partitioned by group, and read them back."""
    path = f"{folder}/audience"
    writer = audience.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("group").csv(path, header=True)
    return audience.sparkSession.read.csv(
        path, schema=audience.schema, header=True
    ).select(*audience.columns)


def assign_holdout(
    segmentation: Segmentation, campaign: str, share: float = 0.1
) -> DataFrame:
    """Assign ``share`` of each segment to the ``control`` group used to measure campaign lift.

    Each account id is hashed with the campaign name, and accounts whose hash is below the segment's ``share``
    quantile are held out. The split is deterministic, and each segment's holdout is accurate to one account.
    """
    digest = F.md5(F.concat(F.lit(f"{campaign}:"), F.col("aid").cast("string")))
    hash_value = F.conv(F.substring(digest, 1, _HEX_DIGITS_IN_A_DOUBLE), 16, 10).cast(
        "double"
    )
    hashed = materialize(
        segmentation.segmented().select(
            "aid", group_or_default().alias("group"), hash_value.alias("lot")
        )
    )
    is_control = (F.col("lot") < F.col("cut")).alias("control")
    thresholds = _quantile_by_group(hashed, segmentation.config, "lot", share, "cut")
    return hashed.join(thresholds, "group").select("aid", "group", is_control)


def compute_score_headroom(segmentation: Segmentation) -> DataFrame:
    """Compute each scored account's distance to its next scores, so campaigns can target those near a bin edge.

    Using the current edges and tenure, returns the days of inactivity (``days_to_lower_r``), the additional
    transactions (``transactions_to_higher_f``) and the additional volume to exceed (``volume_to_higher_v``).
    Each is null when the score is already at the end of its scale.
    """

    def get_next_edge(score: str, edge_index: Column) -> Column:
        edges = F.lit(list(get_inner_edges(segmentation.edges, score))).cast(
            "array<double>"
        )
        return F.get(edges, edge_index.cast("int"))

    r, f, v = map(F.col, SCORES)
    tenure = days_since(F.col("adate"), segmentation.config.as_of)
    # Check the count nearest the edge with the same division that scoring uses, so the two always agree.
    nearest_count = F.rint(get_next_edge("f", f - 1) * tenure).cast("long")
    required_count = nearest_count + (
        nearest_count / tenure <= get_next_edge("f", f - 1)
    ).cast("long")
    return segmentation.scored().select(
        "aid",
        "group",
        *SCORES,
        (F.floor(get_next_edge("r", MAX_SCORE - r)) + 1 - F.col("recency")).alias(
            "days_to_lower_r"
        ),
        (required_count - F.col("frequency")).alias("transactions_to_higher_f"),
        ((get_next_edge("v", v - 1) - F.col("mvalue")) * tenure).alias(
            "volume_to_higher_v"
        ),
    )


def with_future_totals(
    df: DataFrame, transactions: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    """Add each account's ``later_TPN`` and ``later_TPV`` for a time range, using 0 if it has no transactions."""
    future_totals = compute_account_volumes(
        prepare_ledger(transactions).filter(in_time_range(F.col("tdate"), after, until))
    )
    columns = ("later_TPN", "later_TPV")
    return df.join(future_totals.toDF("aid", *columns), "aid", "left").withColumns(
        {name: coalesce_zero(name) for name in columns}
    )


def backtest_segments(
    past: Segmentation, transactions: DataFrame, until: datetime
) -> DataFrame:
    """Backtest a past segmentation by aggregating each segment's subsequent activity up to ``until``."""
    members = past.members().select("aid", "group").dropna()
    outcomes = materialize(
        with_future_totals(members, transactions, past.config.as_of, until)
    )
    returned_count = F.count_if(F.col("later_TPN") > 0)
    totals = outcomes.groupBy("group").agg(
        F.count("*").alias("accounts"),
        returned_count.alias("returned"),
        (returned_count / F.count("*")).alias("return_rate"),
        F.sum("later_TPN").alias("TPN"),
        F.sum("later_TPV").alias("TPV"),
    )
    return totals.join(
        _quantile_by_group(outcomes, past.config, "later_TPV", 0.5, "median_TPV"),
        "group",
    )


def _quantile_by_group(
    df: DataFrame,
    config: RFVConfig,
    value_col: str,
    probability: float,
    output_col: str,
) -> DataFrame:
    """Return the exact quantile of ``value_col`` as one row per segment, which is small enough to broadcast."""
    groups = SEGMENT_ORDER if config.mapping is None else config.mapping.values()
    group_quantiles = exact_quantiles(
        df, {"group": [*groups, NO_SEGMENT]}, value_col, [probability]
    )
    rows = [
        (group, quantiles.at[probability])
        for (group,), quantiles in group_quantiles.items()
    ]
    return F.broadcast(
        create_local_relation(
            df.sparkSession, rows, f"group string, {output_col} double"
        )
    )
