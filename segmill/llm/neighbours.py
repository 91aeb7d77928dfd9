"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots. The index is hash-partitioned into shards,
each with an inverted index from pivots to vectors. A query reads the posting lists of its pivots to compute its
footrule distance to every vector, then reranks the vectors in that order by exact inner product. The search
depth doubles until a full round yields no improvement, so hard queries scan more candidates than easy ones.
Queries run against each shard in blocks, which bounds the size of every task.

Vectors are skipped if they or their ids are null, if they are all zeros, contain a null or non-finite component,
or differ from the most common dimension in the index. Duplicate ``vec_id``s keep the greatest vector. Ties are
broken by the smaller id. Empty input gives an empty result, and other columns are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.llm.batches import RaggedArray, sizes_to_offsets
from segmill.sources.scratch import materialize

SAMPLE_ROWS = 4096
SHARD_ROWS = 2**15
BLOCK_ROWS = 2**13

_FIRST_DEPTH_PER_RESULT = 25


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors (``directions``). A vector's permutation lists its ``depth`` nearest pivots."""

    directions: np.ndarray
    depth: int

    @classmethod
    def choose(cls, sample: np.ndarray, n_pivots: int, depth: int) -> "Pivots":
        """Select pivots by farthest-first traversal, so a large cluster of near-duplicates gets only one pivot."""
        unit_vectors = _l2_normalise(sample)
        pivot_indices = [0]
        max_similarity = unit_vectors @ unit_vectors[0]
        while len(pivot_indices) < min(n_pivots, len(unit_vectors)):
            pivot_indices.append(int(max_similarity.argmin()))
            max_similarity = np.maximum(
                max_similarity, unit_vectors @ unit_vectors[pivot_indices[-1]]
            )
        return cls(unit_vectors[pivot_indices], min(depth, len(pivot_indices)))

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        results = []
        for chunk in np.array_split(vectors, len(vectors) // 1024 + 1):
            distances = -(_l2_normalise(chunk) @ self.directions.T)
            nearest = np.argpartition(distances, self.depth - 1)[:, : self.depth]
            results.append(
                np.take_along_axis(
                    nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
                )
            )
        return np.concatenate(results).astype(np.int32)

    def typical_cosines(self) -> np.ndarray:
        """Estimate the cosine similarity for each footrule distance by quantile matching on the pivots."""
        permutations = self.permutations(self.directions)
        index = InvertedIndex(permutations, len(self.directions))
        distances = np.sort(
            np.concatenate(
                [index.footrule(permutation) for permutation in permutations[:256]]
            )
        )
        cosines = np.sort((self.directions[:256] @ self.directions.T).ravel())[::-1]
        unique_distances, starts, counts = np.unique(
            distances, return_index=True, return_counts=True
        )
        return np.interp(
            np.arange(self.depth * (self.depth + 1) + 1),
            unique_distances,
            cosines[starts + counts // 2],
        )


class InvertedIndex:
    """Maps each pivot to the rows whose permutations contain it, and to its position from the end of each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int) -> None:
        self._size, self._depth = permutations.shape
        offsets = sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )
        rows, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._depth
        )
        self._rows = RaggedArray(offsets, rows).lists()
        self._leads = RaggedArray(
            offsets, (self._depth - ranks).astype(np.int16)
        ).lists()
        self._lengths = np.diff(offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance to every row. Unlisted pivots rank just after the last listed one."""
        pivots = permutation.tolist()
        query_weights = np.repeat(
            np.arange(self._depth, 0, -1, dtype=np.int16), self._lengths[permutation]
        )
        shared_weights = np.minimum(
            np.concatenate([self._leads[pivot] for pivot in pivots]), query_weights
        )
        overlap = np.bincount(
            np.concatenate([self._rows[pivot] for pivot in pivots]),
            shared_weights,
            self._size,
        )
        return self._depth * (self._depth + 1) - 2 * overlap.astype(np.int32)


@dataclass(frozen=True)
class PermutationIndex:
    """``entries`` is a materialized table of ``vec_id``, ``vector`` and ``permutation``. An empty index has no pivots."""

    pivots: Pivots | None
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 1024,
        depth: int = 64,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "PermutationIndex":
        """Index each ``embedding`` by ``vec_id``, selecting pivots from a sample of at most ``sample_rows`` rows."""
        valid_vectors = materialize(_get_valid_vectors(vectors))
        modal_dim = (
            valid_vectors.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        if modal_dim is None:
            return cls(None, valid_vectors)
        sample = valid_vectors.filter(F.size("vector") == modal_dim["size"]).orderBy(
            F.xxhash64("vec_id"), "vec_id"
        )
        pivots = Pivots.choose(
            _to_matrix(sample.limit(sample_rows).toArrow()["vector"]), n_pivots, depth
        )
        return cls(pivots, _with_permutations(valid_vectors, pivots))

    def search(
        self,
        queries: DataFrame,
        k: int,
        shard_rows: int = SHARD_ROWS,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of the top ``k`` found, excluding self-matches."""
        if (pivots := self.pivots) is None:
            return queries.sparkSession.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            )
        query_entries = _with_permutations(_get_valid_vectors(queries), pivots)
        n_shards = math.ceil(self.entries.count() / shard_rows)
        n_blocks = math.ceil(query_entries.count() / block_rows) or 1
        cosines = pivots.typical_cosines()

        def hash_partition(n_partitions: int) -> Column:
            return F.pmod(F.hash("vec_id"), F.lit(n_partitions))

        def replicate(n_partitions: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

        def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(
                shard.sort_by("vec_id"), block, len(pivots.directions), cosines, k
            )

        index_entries = self.entries.select(
            "*",
            hash_partition(n_shards).alias("shard"),
            replicate(n_blocks).alias("block"),
        )
        query_entries = query_entries.select(
            "*",
            replicate(n_shards).alias("shard"),
            hash_partition(n_blocks).alias("block"),
        )
        cogrouped = index_entries.groupBy("shard", "block").cogroup(
            query_entries.groupBy("shard", "block")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        candidates = cogrouped.applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_rows = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def _with_permutations(valid_vectors: DataFrame, pivots: Pivots) -> DataFrame:
    @F.arrow_udf("array<int>")
    def compute_permutations(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * pivots.depth
        return pa.ListArray.from_arrays(
            offsets, pivots.permutations(_to_matrix(vectors)).ravel()
        )

    same_dim_vectors = valid_vectors.filter(
        F.size("vector") == pivots.directions.shape[1]
    )
    return materialize(
        same_dim_vectors.withColumn("permutation", compute_permutations("vector"))
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, n_pivots: int, cosines: np.ndarray, k: int
) -> pa.Table:
    results = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["vector"])
        index = InvertedIndex(_to_matrix(shard["permutation"], np.int32), n_pivots)
        norms = np.linalg.norm(vectors, axis=1)
        queries = zip(
            block["vec_id"].to_pylist(),
            _to_matrix(block["vector"]),
            _to_matrix(block["permutation"], np.int32),
        )
        for query_id, query, permutation in queries:
            # A permutation only encodes direction, so scale by the norm to rank vectors of any magnitude.
            estimated_scores = cosines[index.footrule(permutation)] * norms
            rows, scores = _rerank(vectors, query, estimated_scores, ids != query_id, k)
            for column, values in zip(
                results.values(), (np.full(len(rows), query_id), ids[rows], scores)
            ):
                column.append(values)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    estimated_scores: np.ndarray,
    unvisited: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ``unvisited`` rows and their exact scores, scanning by descending estimated score."""
    thresholds = np.sort(estimated_scores)[::-1]
    top_rows = np.empty(0, np.int64)
    scores = np.empty(0)
    depth = _FIRST_DEPTH_PER_RESULT * k
    while unvisited.any():
        rows = np.flatnonzero(
            unvisited
            & ~(estimated_scores < thresholds[min(depth, len(thresholds)) - 1])
        )
        unvisited[rows], depth = False, 2 * depth
        exact_scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        if len(top_rows) == k and len(rows) and exact_scores.max() < scores[-1]:
            break
        top_rows = np.concatenate((top_rows, rows))
        scores = np.concatenate((scores, exact_scores))
        candidates = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
        order = candidates[np.lexsort((top_rows[candidates], -scores[candidates]))[:k]]
        top_rows, scores = top_rows[order], scores[order]
    return top_rows, scores


def _to_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().astype(dtype).reshape(len(list_array), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
