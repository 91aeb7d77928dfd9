"""Step-by-step segmentation queries, part two: from features to scores, segments, the report and output tables.

Each query returns the output of one pipeline step, so that an analyst can inspect the intermediate result.
"""

from pyspark.sql import DataFrame, SparkSession

from segmill.functions.scores import COHORT_RFV, FEATURES, SCORES
from segmill.operators import cohorts, ledger, scoring, segments, summary, totals
from segmill.queries import daily
from segmill.queries import rules_sql as sql
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    EXTRACTED_AT,
    STANDARD_TRANSACTION_TYPES,
    load_wallet_ledger,
    fit_wallet_model,
    build_wallet_segmentation,
)
from segmill.sources import catalog
from segmill.sources.scratch import materialize

_SEGMENT_METRICS_CTES = f"""{sql.CURRENT_RULES},
business AS (SELECT "group", {sql.BUSINESS_METRICS} FROM segments LEFT JOIN ledger USING (aid) GROUP BY "group"),
means AS (SELECT "group", {sql.FEATURE_MEANS} FROM segments GROUP BY "group")"""


def quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantile bin edges and the number of accounts used to fit them."""
    return scoring.edges_to_dataframe(
        spark,
        scoring.fit_quantile_edges(
            materialize(daily.rfv_features(spark, folder)), ANALYSIS_CONFIG
        ),
    )


QUANTILE_EDGES_SQL = f"""
SELECT metric, position, q, ({sql.CURRENT_RULES} SELECT count(*) FROM features) AS accounts, edge
FROM ({daily.RFV_QUANTILE_EDGES_SQL})
"""


def score_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's recency and recency score."""
    segmentation = build_wallet_segmentation(spark, folder)
    edges = scoring.get_inner_edges(segmentation.edges, "r")
    return scoring.score_recency(
        segmentation.features().select("aid", "recency"), edges
    )


SCORE_RECENCY_SQL = f"{sql.CURRENT_RULES} SELECT aid, recency, r FROM scored"


def score_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily frequency and frequency score."""
    segmentation = build_wallet_segmentation(spark, folder)
    edges = scoring.get_inner_edges(segmentation.edges, "f")
    return scoring.score_frequency(
        segmentation.features().select("aid", "mfrequency"), edges
    )


SCORE_FREQUENCY_SQL = f"{sql.CURRENT_RULES} SELECT aid, mfrequency, f FROM scored"


def score_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily value and value score."""
    segmentation = build_wallet_segmentation(spark, folder)
    edges = scoring.get_inner_edges(segmentation.edges, "v")
    return scoring.score_value(segmentation.features().select("aid", "mvalue"), edges)


SCORE_VALUE_SQL = f"{sql.CURRENT_RULES} SELECT aid, mvalue, v FROM scored"


def total_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scored account's features, its three scores and their sum."""
    return scoring.add_total_score(build_wallet_segmentation(spark, folder).scores())


TOTAL_SCORE_SQL = f"""{sql.CURRENT_RULES} SELECT * EXCLUDE (run, "group") FROM scored"""


def union_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Union the scored accounts with the three cohorts."""
    segmentation = build_wallet_segmentation(spark, folder)
    return cohorts.union_cohorts(
        scoring.add_total_score(segmentation.scores()),
        *map(segmentation.standing.where, COHORT_RFV),
    )


UNION_COHORTS_SQL = (
    f"""{sql.CURRENT_RULES} SELECT * EXCLUDE (run, "group") FROM segments"""
)


def segment_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment row with the lookup code derived from its scores."""
    return segments.add_segment_code(
        build_wallet_segmentation(spark, folder)
        .members()
        .select("aid", *FEATURES, *SCORES, "rfv")
    )


SEGMENT_CODE_SQL = f"""{sql.CURRENT_RULES} SELECT * EXCLUDE (run, "group"), {sql.SEGMENT_CODE} AS code FROM segments"""


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Label each segment row using the standard lookup table, keeping its features."""
    return segments.assign_segments(
        segment_code(spark, folder), segments.build_segment_lookup(spark)
    )


ASSIGN_SEGMENTS_SQL = f"{sql.CURRENT_RULES} SELECT * EXCLUDE (run) FROM segments"


def order_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Select the published columns from the labelled rows and sort by account."""
    return segments.order_accounts(assign_segments(spark, folder))


ORDER_ACCOUNTS_SQL = daily.RFV_SEGMENTS_SQL


def label_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Label every transaction with its account's segment, for transaction-level analysis."""
    segmentation = build_wallet_segmentation(spark, folder)
    return ledger.label_transactions(
        load_wallet_ledger(spark, folder),
        segmentation.members(),
        segmentation.standing.select("aid", "TPN"),
    )


LABEL_TRANSACTIONS_SQL = f"""{sql.CURRENT_RULES}
SELECT aid, tdate, amount, ttype, "group" FROM ledger LEFT JOIN segments USING (aid)
"""


def segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer count, transaction count and volume of each non-empty segment."""
    return summary.segment_totals(build_wallet_segmentation(spark, folder).cells())


SEGMENT_TOTALS_SQL = (
    f"""{_SEGMENT_METRICS_CTES} SELECT "group", customers, TPN, TPV FROM business"""
)


def segment_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Add average ticket size, transactions per customer and volume per customer to the segment totals."""
    return summary.add_segment_ratios(segment_totals(spark, folder))


SEGMENT_RATIOS_SQL = (
    f"{_SEGMENT_METRICS_CTES} SELECT * EXCLUDE (notPixFrac) FROM business"
)


def non_withdrawal_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each segment's transactions that are not withdrawals."""
    return summary.non_withdrawal_fraction(
        build_wallet_segmentation(spark, folder).cells()
    )


NON_WITHDRAWAL_FRACTION_SQL = (
    f"""{_SEGMENT_METRICS_CTES} SELECT "group", notPixFrac FROM business"""
)


def segment_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's mean recency, daily frequency and daily value."""
    return summary.segment_feature_means(
        build_wallet_segmentation(spark, folder).cells()
    )


SEGMENT_FEATURE_MEANS_SQL = f"{_SEGMENT_METRICS_CTES} SELECT * FROM means"


def segment_type_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each segment's volume into one column per standard transaction type."""
    volumes_by_type = materialize(
        totals.compute_account_volumes(load_wallet_ledger(spark, folder), ["ttype"])
    )
    labelled_volumes = ledger.label_transactions(
        volumes_by_type, build_wallet_segmentation(spark, folder).members()
    )
    return summary.pivot_type_volumes(labelled_volumes, STANDARD_TRANSACTION_TYPES)


_TYPE_VOLUMES = ", ".join(
    f"sum(coalesce(amount::DOUBLE, 0)) FILTER (ttype = '{ttype}') AS {ttype}Volume"
    for ttype in STANDARD_TRANSACTION_TYPES
)

SEGMENT_TYPE_VOLUME_SQL = f"""{sql.CURRENT_RULES}
SELECT "group", {_TYPE_VOLUMES} FROM segments JOIN ledger USING (aid) GROUP BY "group"
"""


def join_segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Join each segment's totals, withdrawal mix and feature means."""
    cells = build_wallet_segmentation(spark, folder).cells()
    steps = (
        summary.segment_totals,
        summary.non_withdrawal_fraction,
        summary.segment_feature_means,
    )
    return summary.join_segment_metrics(*(step(cells) for step in steps))


JOIN_SEGMENT_METRICS_SQL = f"""{_SEGMENT_METRICS_CTES}
SELECT * EXCLUDE (ATP, TPNperCustomer, TPVperCustomer) FROM business JOIN means USING ("group")
"""


def order_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals of all ten segments in report order, including empty segments."""
    return summary.order_segments(
        segment_totals(spark, folder), ANALYSIS_CONFIG.segment_order
    )


ORDER_SEGMENTS_SQL = (
    f"""SELECT "group", customers, TPN, TPV FROM ({daily.RFV_SUMMARY_SQL})"""
)


def write_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Write both current segment tables and read back the last one written."""
    with catalog.scratch_database(spark) as database:
        catalog.write_segments(
            build_wallet_segmentation(spark, folder).segments(), database
        )
        return materialize(spark.table(f"{database}.{catalog.SEGMENT_TABLES[-1]}"))


WRITE_SEGMENTS_SQL = daily.RFV_SEGMENTS_SQL


def write_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current summary report and read it back."""
    with catalog.scratch_database(spark) as database:
        catalog.write_summary(fit_wallet_model(spark, folder).summary(), database)
        return materialize(spark.table(f"{database}.{catalog.SUMMARY_TABLE}"))


WRITE_SUMMARY_SQL = daily.RFV_SUMMARY_SQL


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily segment snapshot to a dated table and read it back."""
    segments_df = build_wallet_segmentation(spark, folder).segments()
    with catalog.scratch_database(spark) as database:
        return materialize(
            catalog.write_snapshot(
                segments_df, catalog.SEGMENT_TABLES[0], EXTRACTED_AT, database
            )
        )


WRITE_SNAPSHOT_SQL = daily.RFV_SEGMENTS_SQL
