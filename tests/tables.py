"""Helpers for building small input DataFrames."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from segmill.sources.schemas import ACCOUNTS_SCHEMA, TRANSACTIONS_SCHEMA
from segmill.sources.scratch import create_local_relation

AS_OF = datetime(2022, 7, 1, 12)

# Force large-table query plans on small inputs: no broadcast joins, no partition coalescing, and hot keys detected.
LARGE_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "9",
}
LARGE_PROBE_FRACTION = 0.5


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def ago(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return AS_OF - timedelta(days=days, **timedelta_kwargs)


def accounts_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_relation(spark, rows, ACCOUNTS_SCHEMA)


def transactions_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_relation(spark, rows, TRANSACTIONS_SCHEMA)


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
