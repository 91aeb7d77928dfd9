"""Connected components for graphs of any size and skew."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.sources.scratch import materialize

_EDGES_PER_BATCH = 2**20


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Edges point from a node to a smaller parent. Each iteration merges the parents of every node and then applies
    pointer jumping, until only stars remain. Edges are contracted within each partition before the shuffle,
    and a root's children are never collected together: adaptive query execution splits their side of the join.
    """
    edges_df = pairs_df.toDF("node", "parent")
    while True:
        contracted_df = _contract_partitions(
            _contract_partitions(edges_df).repartition("node")
        )
        parents_df = materialize(
            contracted_df.groupBy("node").agg(
                F.sort_array(F.collect_set("parent")).alias("parents")
            )
        )
        min_parent = F.col("parents")[0]
        grandparents_df = parents_df.select(
            F.col("node").alias("parent"), min_parent.alias("grandparent")
        )
        paths_df = parents_df.select(
            "node", min_parent.alias("eldest"), F.explode("parents").alias("parent")
        )
        paths_df = materialize(paths_df.join(grandparents_df, "parent", "left"))
        is_min_parent = F.col("parent") == F.col("eldest")
        if paths_df.filter(~is_min_parent | F.col("grandparent").isNotNull()).isEmpty():
            return paths_df.select("node", F.col("parent").alias("root"))
        child = F.when(is_min_parent, F.col("node")).otherwise(F.col("eldest"))
        edges_df = paths_df.select(
            child.alias("node"), F.coalesce("grandparent", "parent").alias("parent")
        )


def _contract_partitions(edges_df: DataFrame) -> DataFrame:
    # Sort the edges so that a retried task produces the same stars.
    return edges_df.sortWithinPartitions("node", "parent").mapInArrow(
        _contract_batches, "node long, parent long"
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with the same connectivity, buffering a bounded number of edges at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = ids != ids[parent]
    return pa.RecordBatch.from_pydict(
        {"node": ids[is_child], "parent": ids[parent][is_child]}
    )
