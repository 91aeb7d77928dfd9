"""Segment breakdowns by account, transaction type and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import safe_divide
from segmill.functions.scores import FEATURES, SCORES, group_or_default
from segmill.functions.times import month_start
from segmill.operators.joins import lookup_join
from segmill.operators.ledger import drop_null_account_ids, prepare_ledger
from segmill.operators.ranking import quantile_of_ranks, value_ranks, with_ranks
from segmill.operators.segments import add_segment_code
from segmill.operators.spread import AccountSpread
from segmill.operators.totals import merge_totals, named, total_aggregates
from segmill.plans.segmentation import Segmentation, segment_from_totals
from segmill.sources.scratch import materialize


def build_account_profiles(segmentation: Segmentation) -> DataFrame:
    """Return each scored account's features, percentile ranks, scores, segment code and segment."""
    accounts = add_segment_code(segmentation.scored()).select(
        "aid", *FEATURES, *SCORES, "code", "group"
    )
    ranks = [
        safe_divide(f"{name}_below", F.col(f"{name}_total") - 1).alias(f"{name}_rank")
        for name in FEATURES
    ]
    return with_ranks(accounts, FEATURES).select(
        "aid", *FEATURES, *ranks, *SCORES, "code", "group"
    )


def compute_type_breakdown(members: DataFrame, totals_by_type: DataFrame) -> DataFrame:
    """Aggregate transaction count and volume by segment and type, treating null as a separate type.

    ``members`` holds a segmentation's members. ``totals_by_type`` holds ``TPN`` and ``TPV`` per ``aid`` and ``ttype``.
    """
    totals = (
        lookup_join(totals_by_type, members.select("aid", "group").dropna(), ["aid"])
        .groupBy("group", "ttype")
        .agg(F.sum("TPN").alias("TPN"), F.sum("TPV").alias("TPV"))
    )
    group_totals = members.groupBy("group").agg(F.sum("TPV").alias("group_TPV"))
    return totals.join(group_totals, "group").select(
        *totals.columns, safe_divide("TPV", "group_TPV").alias("share")
    )


def _get_transacting_members(segmentation: Segmentation) -> DataFrame:
    return (
        segmentation.members()
        .filter(F.col("TPN") > 0)
        .select("group", "aid", "TPN", "TPV")
        .dropna()
    )


def get_top_accounts(segmentation: Segmentation, places: int = 100) -> DataFrame:
    """Return the top ``places`` accounts by volume in each segment, with their share of the segment's volume.

    Spark keeps only each task's top ``places`` rows per segment before the shuffle, as long as ``places``
    is within ``spark.sql.optimizer.windowGroupLimitThreshold``. No task sorts a whole segment.
    """
    customers = _get_transacting_members(segmentation)
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("TPV"), "aid")
    )
    top_accounts = customers.withColumn("place", rank).filter(F.col("place") <= places)
    group_totals = customers.groupBy("group").agg(F.sum("TPV").alias("group_TPV"))
    share = safe_divide("TPV", "group_TPV").alias("share")
    return top_accounts.join(group_totals, "group").select(
        "group", "place", "aid", "TPN", "TPV", share
    )


def compute_value_concentration(segmentation: Segmentation) -> DataFrame:
    """Compute each segment's volume concentration: median, top 1% and 10% shares, and Gini coefficient."""
    volume, ties, below, customers = map(F.col, ("volume", "ties", "below", "total"))
    total_volume = F.sum(volume * ties)

    def top_share(divisor: int) -> Column:
        cutoff_rank = customers - F.ceil(customers / divisor)
        return safe_divide(
            F.sum(
                volume * F.greatest(F.least(below + ties - cutoff_rank, ties), F.lit(0))
            ),
            total_volume,
        )

    # Gini numerator: each volume is added once per smaller volume and subtracted once per larger volume.
    pairwise_diff_sum = F.sum(volume * ties * (below - (customers - below - ties)))
    volumes = _get_transacting_members(segmentation).withColumnRenamed("TPV", "volume")
    return (
        value_ranks(volumes, ["group"], "volume")
        .groupBy("group")
        .agg(
            F.sum(ties).alias("customers"),
            total_volume.alias("TPV"),
            quantile_of_ranks("volume", 0.5).alias("median_volume"),
            top_share(100).alias("top1_share"),
            top_share(10).alias("top10_share"),
            safe_divide(pairwise_diff_sum, F.sum(ties) * total_volume).alias("gini"),
        )
    )


def build_month_type_cube(
    accounts: DataFrame, transactions: DataFrame, config: RFVConfig
) -> DataFrame:
    """Build a cube of exact customer counts, transaction counts and volume by segment, month and type.

    Each transaction counts once, under its account's primary segment. Customer counts are therefore additive
    across segments, and only month and type need distinct counts. This generates half the rows of a plain
    cube, and generates them from monthly totals instead of the ledger. Those totals still grow with the
    ledger, so every stage that processes them is partitioned the same way as the ledger.
    """
    ledger = prepare_ledger(transactions)
    spread = AccountSpread.probe(ledger)
    grain = ["aid", "part", month_start(F.col("tdate")).alias("month"), "ttype"]
    monthly = materialize(
        spread.count_copies(ledger)
        .groupBy(*grain)
        .agg(*named(total_aggregates(config)))
    )
    groups = (
        segment_from_totals(
            accounts, merge_totals(drop_null_account_ids(monthly)), config
        )
        .primary()
        .select("aid", "group")
    )
    volumes = spread.deal(monthly.select("aid", "part", "month", "ttype", "TPN", "TPV"))
    labelled = volumes.join(spread.to_every_part(groups), ["aid", "part"], "left")
    sums = [F.sum("TPN").alias("TPN"), F.sum("TPV").alias("TPV")]

    def build_grouping_set(*dimensions: str) -> Column:
        flags = [
            F.lit(name in dimensions).alias(f"by_{name}") for name in ("month", "ttype")
        ]
        values = [
            F.when(F.lit(name in dimensions), F.col(name)).alias(name)
            for name in ("month", "ttype")
        ]
        return F.struct(*flags, *values)

    # Unlike groupingSets(), a generator preserves partitioning, so the per-account aggregation needs no shuffle.
    grouping_sets = F.inline(
        F.array(
            build_grouping_set("month", "ttype"),
            build_grouping_set("month"),
            build_grouping_set("ttype"),
            build_grouping_set(),
        )
    )
    cell_keys = ["by_month", "by_ttype", "month", "ttype"]
    # A skewed account split across partitions keeps its id until its parts are merged, so it counts as one customer.
    skewed_aid = F.when(spread.is_cut(), F.col("aid")).alias("cut_aid")
    customers = F.when(F.col("cut_aid").isNull(), F.col("accounts")).otherwise(1)
    return (
        labelled.select(
            "aid",
            "part",
            group_or_default().alias("group"),
            grouping_sets,
            "TPN",
            "TPV",
        )
        .groupBy("aid", "part", "group", *cell_keys)
        .agg(*sums)
        .groupBy(skewed_aid, "group", *cell_keys)
        .agg(F.count("aid").alias("accounts"), *sums)
        .groupingSets([["group", *cell_keys], cell_keys], "group", *cell_keys)
        .agg(
            (F.grouping("group") == 0).alias("by_group"),
            F.sum(customers).alias("customers"),
            *sums,
        )
        .select(
            "by_group",
            "by_month",
            "by_ttype",
            "group",
            "month",
            "ttype",
            "customers",
            "TPN",
            "TPV",
        )
    )
