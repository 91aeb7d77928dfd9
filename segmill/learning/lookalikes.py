"""Lookalike audiences for upgrade campaigns, using approximate nearest neighbour search.

The n candidates are partitioned into about sqrt(n) cells by nearest centroid, as in an IVF index. Exact distances
are computed only within each query account's nearest cells, so a true neighbour is occasionally missed. Skewed
cells, such as those with many identical profiles, are split across several tasks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from segmill.operators.ledger import prepare_ledger
from segmill.plans.segmentation import Segmentation
from segmill.sources.scratch import materialize

PROBED_CELLS = 16
ROWS_PER_TASK = 2048


def build_behaviour_profiles(
    transactions: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Build a ``profile`` vector per account: each type's share of its transactions, and log10(1 + mean amount)."""
    shares = [F.count_if(F.col("ttype") == ttype) / F.count("*") for ttype in types]
    profile = F.array(*shares, F.log10(1 + F.avg("amount")))
    return prepare_ledger(transactions).groupBy("aid").agg(profile.alias("profile"))


def find_hero_lookalikes(
    segmentation: Segmentation, profiles: DataFrame, excluded: DataFrame, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest scored non-hero accounts for each hero. ``excluded`` ids are removed from both sides."""
    scored = segmentation.scored().select(
        "aid", (F.col("group") == "Hero!").alias("hero")
    )
    accounts = materialize(
        scored.join(excluded.select("aid"), "aid", "left_anti").join(profiles, "aid")
    )
    neighbours = find_nearest_profiles(
        accounts.filter("hero").drop("hero"),
        accounts.filter("NOT hero").drop("hero"),
        k,
    )
    return neighbours.withColumnRenamed("given_aid", "hero_aid")


def find_nearest_profiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find the approximate ``k`` nearest candidates for each query account.

    Both inputs should be materialized tables of ``aid`` and ``profile``. Returns ``given_aid`` (the query account),
    ``place`` (rank), ``aid`` and Euclidean ``distance``.
    """
    shuffled = (
        candidates.select("profile")
        .distinct()
        .orderBy(F.xxhash64("profile"), "profile")
    )
    centroids = np.array(
        [row.profile for row in shuffled.take(max(k, math.isqrt(candidates.count())))]
    )
    if not len(centroids):
        return queries.sparkSession.createDataFrame(
            [], "given_aid long, place int, aid long, distance double"
        )

    # Every cell contains at least its own centroid, so probing k cells guarantees k neighbours.
    indexed = materialize(
        candidates.withColumn("cell", _nearest_cells(centroids, 1)[0])
    )
    probes = materialize(
        queries.withColumn(
            "cell", F.explode(_nearest_cells(centroids, max(k, PROBED_CELLS)))
        )
    )
    shard_counts, block_counts = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_task).alias(name))
        for df, name in ((indexed, "shards"), (probes, "blocks"))
    )
    split_counts = materialize(shard_counts.join(block_counts, "cell"))

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = df.join(split_counts, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64("aid"), f"{salt_col}s")
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        return (
            salted.withColumn(replica_col, replica_id)
            .drop("shards", "blocks")
            .groupBy("cell", "shard", "block")
        )

    def find_local_top_k(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("aid")
        candidate_vecs, query_vecs = (
            np.array(t["profile"].to_pylist()).reshape(-1, centroids.shape[1])
            for t in (shard, block)
        )
        squared_distances = sum(
            (q[:, None] - c) ** 2 for q, c in zip(query_vecs.T, candidate_vecs.T)
        )
        top_indices = np.argsort(squared_distances, axis=1, kind="stable")[:, :k]
        return pa.table(
            {
                "given_aid": np.repeat(block["aid"].to_numpy(), top_indices.shape[1]),
                "aid": shard["aid"].to_numpy()[top_indices.ravel()],
                "distance": np.sqrt(
                    np.take_along_axis(squared_distances, top_indices, axis=1)
                ).ravel(),
            }
        )

    cogrouped = salt_and_group(indexed, "shard", "block").cogroup(
        salt_and_group(probes, "block", "shard")
    )
    rank = F.row_number().over(
        Window.partitionBy("given_aid").orderBy("distance", "aid")
    )
    neighbours = cogrouped.applyInArrow(
        find_local_top_k, "given_aid long, aid long, distance double"
    )
    return neighbours.select(
        "given_aid", rank.alias("place"), "aid", "distance"
    ).filter(F.col("place") <= k)


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    @F.arrow_udf("array<long>")
    def nearest_cells(profiles: pa.Array) -> pa.Array:
        vectors = profiles.flatten().to_numpy().reshape(-1, centroids.shape[1])
        chunks = np.array_split(vectors, len(vectors) // 256 + 1)
        ranked = (
            np.argsort((centroids**2).sum(axis=1) - 2 * chunk @ centroids.T, axis=1)[
                :, :k
            ]
            for chunk in chunks
        )
        return pa.array(
            [cell_ids for chunk in ranked for cell_ids in chunk.tolist()],
            pa.list_(pa.int64()),
        )

    return nearest_cells("profile")
