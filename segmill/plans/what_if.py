"""What-if analysis of alternative configurations. All variants share a single pass over the ledger."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import coalesce_zero
from segmill.functions.scores import COHORT_RFV, FEATURES, group_or_default
from segmill.functions.times import instant
from segmill.operators.cohorts import outer_join_accounts
from segmill.operators.ledger import prepare_ledger
from segmill.operators.scoring import fit_quantile_edges_by, score_features_by
from segmill.operators.totals import count_ledger_copies, named, total_aggregates
from segmill.plans.segmentation import ScoredAccounts, add_cohorts_and_features
from segmill.sources.schemas import prepare_accounts
from segmill.sources.scratch import materialize, create_local_relation

# Configurations keyed by variant name. The first is the baseline for comparisons.
Variants = Mapping[str, RFVConfig]


def segment_variants(
    accounts: DataFrame, transactions: DataFrame, variants: Variants
) -> ScoredAccounts:
    """Score the accounts under each variant. The ``variant`` column holds its index in ``variants``."""
    configs = dict(enumerate(variants.values()))
    baseline = configs[0]
    if any(
        (c.exclusive, c.mapping) != (baseline.exclusive, baseline.mapping)
        for c in configs.values()
    ):
        raise ValueError("variants must agree in 'exclusive' and 'mapping'")
    # Spark computes identical aggregates once, so each variant only adds the cost of those that differ.
    variant_totals = F.array(
        *(F.struct(*named(total_aggregates(config))) for config in configs.values())
    )
    totals = (
        count_ledger_copies(prepare_ledger(transactions))
        .groupBy("aid")
        .agg(variant_totals.alias("totals"))
    )
    variant = F.col("variant")
    account_totals = (
        outer_join_accounts(prepare_accounts(accounts), totals)
        .withColumn("variant", F.explode(F.lit(list(configs))))
        .withColumn("totals", F.col("totals")[variant])
        .select("aid", "variant", "adate", "status", "totals.*")
    )
    as_of = F.array(*(instant(config.as_of) for config in configs.values()))[variant]
    features = add_cohorts_and_features(
        account_totals, as_of, baseline.exclusive
    ).select("aid", "variant", *COHORT_RFV, *FEATURES)
    features = materialize(features)
    edges = fit_quantile_edges_by(features, "variant", configs)
    return ScoredAccounts(score_features_by(features, "variant", edges), baseline)


def _collect_by_variant(value: Column, variants: Variants) -> Column:
    """Aggregate ``value`` into an array indexed by variant, with null where a variant has no row."""
    return F.array(
        *(
            F.max(F.when(F.col("variant") == index, value))
            for index in range(len(variants))
        )
    )


def run_settings_sweep(
    accounts: DataFrame, transactions: DataFrame, variants: Variants
) -> DataFrame:
    """Return segment sizes per variant, with counts of accounts gained and lost relative to the baseline."""
    scored = segment_variants(accounts, transactions, variants)
    memberships = (
        scored.members()
        .groupBy("aid", "group")
        .agg(_collect_by_variant(F.lit(True), variants).alias("under"))
    )
    in_variant = F.col("member").isNotNull()
    in_baseline = F.col("under")[0].isNotNull()
    count_conditions = {
        "accounts": in_variant,
        "gained": in_variant & ~in_baseline,
        "lost": in_baseline & ~in_variant,
    }
    changes = (
        memberships.select(
            "group", "under", F.posexplode("under").alias("variant", "member")
        )
        .groupBy("variant", "group")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    rows = [
        (index, name, group)
        for index, name in enumerate(variants)
        for group in scored.config.segment_order
    ]
    variant_segment_grid = create_local_relation(
        accounts.sparkSession, rows, "variant int, setting string, group string"
    )
    filled_counts = [coalesce_zero(name).alias(name) for name in count_conditions]
    return variant_segment_grid.join(changes, ["variant", "group"], "left").select(
        "setting", "group", *filled_counts
    )


def count_variant_transitions(
    accounts: DataFrame, transactions: DataFrame, variants: Variants
) -> DataFrame:
    """Count scored accounts by baseline segment and variant segment, for each non-baseline variant."""
    scored = segment_variants(accounts, transactions, variants).scored()
    account_groups = scored.groupBy("aid").agg(
        _collect_by_variant(F.col("group"), variants).alias("under")
    )
    transitions = account_groups.select(
        F.col("under")[0].alias("before"), F.posexplode("under").alias("place", "after")
    )
    return (
        transitions.filter(
            (F.col("place") > 0) & F.coalesce("before", "after").isNotNull()
        )
        .groupBy(
            F.lit(list(variants))[F.col("place")].alias("variant"),
            group_or_default("before").alias("baseline_group"),
            group_or_default("after").alias("variant_group"),
        )
        .agg(F.count("*").alias("accounts"))
    )
