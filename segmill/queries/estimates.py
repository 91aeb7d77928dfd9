"""Low-cost approximate queries with known error bounds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from segmill.functions.scores import FEATURES, SCORES
from segmill.operators.scoring import edges_to_dataframe, fit_quantile_edges
from segmill.plans import estimates
from segmill.plans.segmentation import compute_account_features
from segmill.queries.extract import ANALYSIS_CONFIG, build_wallet_segmentation
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import Wallet

APPROX_CONFIG = replace(ANALYSIS_CONFIG, rank_error=0.001)


def approx_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate bin edges in a single pass over the accounts, with a relative rank error of at most 0.001."""
    wallet = Wallet(spark, folder)
    features = compute_account_features(
        wallet.accounts, wallet.transactions, APPROX_CONFIG
    )
    return edges_to_dataframe(spark, fit_quantile_edges(features, APPROX_CONFIG))


def approx_rfv_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and segment using approximate edges. Only accounts near an edge can differ from the exact result."""
    return (
        build_wallet_segmentation(spark, folder, APPROX_CONFIG)
        .scored()
        .select("aid", *FEATURES, *SCORES, "group")
    )


def approx_segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each segment's distinct customers per month, quarter and year from saved monthly sketches."""
    sketch_path = create_scratch_folder(spark)
    estimates.save_customer_sketches(
        build_wallet_segmentation(spark, folder),
        Wallet(spark, folder).transactions,
        sketch_path,
    )
    return estimates.estimate_customers_per_period(spark, sketch_path)


def approx_rolling_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for each day in the ledger."""
    return estimates.estimate_rolling_active_accounts(
        Wallet(spark, folder).transactions
    )


def approx_ticket_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transaction amount percentiles per segment and type, since the report only shows the mean."""
    return estimates.estimate_amount_percentiles(
        build_wallet_segmentation(spark, folder), Wallet(spark, folder).transactions
    )


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter accounts in the ledger and flag those on the exclusion list."""
    wallet = Wallet(spark, folder)
    return estimates.find_heavy_hitters(
        wallet.transactions, wallet.table("house_accounts")
    )
