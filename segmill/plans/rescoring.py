"""RFV scoring variants for trailing windows, individual transaction types, orders and event logs."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.scores import FEATURES, SCORES
from segmill.functions.times import instant, in_time_range
from segmill.operators.cohorts import get_active_accounts
from segmill.operators.features import attach_activation, get_scorable_features
from segmill.operators.joins import lookup_join
from segmill.operators.ledger import prepare_ledger
from segmill.operators.ranking import quantile_of_ranks, value_ranks
from segmill.operators.scoring import score_with_inner_edges, stack_features
from segmill.operators.totals import compute_account_totals, merge_totals, named
from segmill.plans.segmentation import (
    Segmentation,
    build_account_state,
    segment_from_totals,
)
from segmill.sources.mapped import LedgerMapping
from segmill.sources.schemas import prepare_accounts
from segmill.sources.scratch import materialize


def score_trailing_window(
    accounts: DataFrame, transactions: DataFrame, config: RFVConfig, days: int
) -> DataFrame:
    """Score accounts over a trailing window of ``days`` days, with tenure capped at the window length."""
    start = config.as_of - timedelta(days=days)
    ledger = prepare_ledger(transactions)
    window_totals = compute_account_totals(
        ledger.filter(in_time_range(F.col("tdate"), start, config.as_of)), config
    )
    # A bonus hunter has one transaction in the whole ledger, not just in the window.
    totals = window_totals.drop("TPN").join(
        ledger.groupBy("aid").agg(F.count("*").alias("TPN")), "aid"
    )
    adate = F.col("adate")
    clamped_adate = F.when(adate < instant(start), instant(start)).otherwise(adate)
    return segment_from_totals(
        prepare_accounts(accounts).withColumn("adate", clamped_adate), totals, config
    ).scores()


def score_by_type(
    accounts: DataFrame, transactions: DataFrame, config: RFVConfig
) -> DataFrame:
    """Score each account per transaction type it uses, relative to the other accounts using that type.

    The set of types is unbounded, so their bin edges stay in a DataFrame. Rare types have tied edges, which are kept.
    """
    type_totals = materialize(
        compute_account_totals(prepare_ledger(transactions), config, by=["ttype"])
    )
    account_state = build_account_state(accounts, merge_totals(type_totals), config)
    eligible = get_active_accounts(account_state.filter(~F.col("bonus_hunter")))
    activity = attach_activation(
        type_totals.filter(F.col("ttype").isNotNull()), eligible
    )
    features = materialize(
        get_scorable_features(activity, config.as_of).select("ttype", "aid", *FEATURES)
    )

    cuts = sorted({cut for score_cuts in config.cuts.values() for cut in score_cuts})
    quantiles = (
        value_ranks(stack_features(features, ["ttype"]), ["ttype", "metric"], "value")
        .groupBy("ttype", "metric")
        .agg(
            *(
                quantile_of_ranks("value", cut).alias(f"cut{index}")
                for index, cut in enumerate(cuts)
            )
        )
    )
    edges = {
        f"{score}_edge{position}": F.max(
            F.when(F.col("metric") == score, F.col(f"cut{cuts.index(cut)}"))
        )
        for score, score_cuts in config.cuts.items()
        for position, cut in enumerate(score_cuts)
    }
    features_with_edges = lookup_join(
        features, materialize(quantiles.groupBy("ttype").agg(*named(edges))), ["ttype"]
    )
    inner_edges = {
        score: [F.col(name) for name in edges if name.startswith(score)]
        for score in SCORES
    }
    return score_with_inner_edges(features_with_edges, inner_edges).drop(*edges)


def segment_orders(
    customers: DataFrame,
    customer_id: str,
    orders: DataFrame,
    mapping: LedgerMapping,
    config: RFVConfig,
) -> Segmentation:
    """Segment customers by their orders. All are treated as active, and tenure starts at the first order."""
    totals = _aggregate_with_tenure_start(
        mapping.read(orders), config, may_start=F.lit(True)
    )
    ids = customers.select(
        F.col(customer_id).cast("long").alias("aid"), F.lit(True).alias("status")
    )
    accounts = ids.join(totals.select("aid", "adate"), "aid", "left")
    return segment_from_totals(accounts, totals.drop("adate"), config)


def score_event_log(
    events: DataFrame, mapping: LedgerMapping, config: RFVConfig
) -> DataFrame:
    """Score users from an event log with no account table. Tenure starts at the first event with no duplicates.

    ``tied`` lists the scores with tied bin edges, which occur when nearly all users were recently active. Events
    are never treated as withdrawals, regardless of type, so no user is flagged as a bonus hunter.
    """
    config = replace(config, withdrawal_types=())
    totals = _aggregate_with_tenure_start(
        mapping.read(events), config, may_start=F.col("copies") == 1
    )
    users = totals.select("aid", "adate", F.lit(True).alias("status"))
    segmentation = segment_from_totals(users, totals.drop("adate"), config)
    tied_scores = "".join(
        score for score, bins in segmentation.edges.items() if bins.tied
    )
    return (
        segmentation.scores()
        .withColumnRenamed("aid", mapping.aid)
        .withColumn("tied", F.lit(tied_scores))
    )


def _aggregate_with_tenure_start(
    ledger: DataFrame, config: RFVConfig, may_start: Column
) -> DataFrame:
    """Compute account totals, with ``adate`` set to the earliest ``tdate`` among rows matching ``may_start``."""
    return materialize(
        compute_account_totals(
            ledger, config, extra={"adate": F.min(F.when(may_start, F.col("tdate")))}
        )
    )
