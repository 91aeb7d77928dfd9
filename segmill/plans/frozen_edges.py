"""Persistence of fitted bin edges, so that scores stay comparable across runs."""

from datetime import datetime
from itertools import groupby

from pyspark.sql import SparkSession

from segmill.functions.times import instant
from segmill.operators.scoring import Bins, Edges, edges_to_dataframe


def save_edges(spark: SparkSession, edges: Edges, as_of: datetime, folder: str) -> None:
    """Overwrite ``<folder>/edges`` with the fifteen bin edges, their quantiles and the fit timestamp."""
    edges_df = edges_to_dataframe(spark, edges).withColumn("as_of", instant(as_of))
    edges_df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/edges")


def load_edges(spark: SparkSession, folder: str) -> Edges:
    """Load the bin edges saved in ``folder`` for use with ``score_features``."""
    rows = sorted(
        spark.read.parquet(f"{folder}/edges").collect(),
        key=lambda row: (row.metric, row.position),
    )
    edges = {}
    for score, score_rows in groupby(rows, key=lambda row: row.metric):
        account_counts, quantiles, values = zip(
            *((row.accounts, row.q, row.edge) for row in score_rows)
        )
        edges[score] = Bins(account_counts[0], quantiles, values)
    return edges
