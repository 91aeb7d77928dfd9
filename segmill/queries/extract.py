"""Dates, standard transaction types and segmentation helpers for the wallet extract used by the queries."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from segmill.config import RFVConfig
from segmill.model import RFVModel, RFVSegmenter
from segmill.operators.ledger import prepare_ledger
from segmill.plans.segmentation import Segmentation, segment_accounts
from segmill.plans.snapshots import (
    Snapshots,
    generate_monthly_timestamps,
    build_snapshots,
)
from segmill.sources.tables import Wallet

EXTRACTED_AT = datetime(2022, 7, 1, 12)
FEED_ENDS_AT = EXTRACTED_AT + timedelta(days=14)
BACKTEST_CUTOFF = EXTRACTED_AT - timedelta(days=90)
MONTHLY_SNAPSHOT_TIMES = tuple(generate_monthly_timestamps(EXTRACTED_AT, 12))
STANDARD_TRANSACTION_TYPES = (
    "bill",
    "card",
    "cashback",
    "pixIn",
    "pixOut",
    "tedIn",
    "tedOut",
    "topUp",
)

# The daily job rejects tied bin edges rather than publishing scores from them. Analysis queries keep them.
DAILY_CONFIG = RFVConfig(as_of=EXTRACTED_AT, types=STANDARD_TRANSACTION_TYPES)
ANALYSIS_CONFIG = replace(DAILY_CONFIG, on_tied_edges="keep")


def load_wallet_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_ledger(Wallet(spark, folder).transactions)


def build_wallet_segmentation(
    spark: SparkSession, folder: str, config: RFVConfig = ANALYSIS_CONFIG
) -> Segmentation:
    wallet = Wallet(spark, folder)
    return segment_accounts(wallet.accounts, wallet.transactions, config)


def fit_wallet_model(
    spark: SparkSession, folder: str, config: RFVConfig = ANALYSIS_CONFIG
) -> RFVModel:
    wallet = Wallet(spark, folder)
    return RFVSegmenter(config).fit(wallet.accounts, wallet.transactions)


def build_wallet_snapshots(
    spark: SparkSession, folder: str, paired: bool = False
) -> Snapshots:
    wallet = Wallet(spark, folder)
    return build_snapshots(
        wallet.accounts,
        wallet.transactions,
        MONTHLY_SNAPSHOT_TIMES,
        ANALYSIS_CONFIG,
        paired=paired,
    )
