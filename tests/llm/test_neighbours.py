import numpy as np
import pytest
from pyspark.sql import functions as F

from segmill.llm import queries
from segmill.llm.corpus import table
from segmill.llm.neighbours import InvertedIndex, PermutationIndex
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows


def embeddings(spark, rows):
    conflicting_cols = {
        name: F.lit(0) for name in ("vector", "shard", "block", "score", "permutation")
    }
    return create_local_relation(
        spark, rows, "vec_id long, embedding array<float>"
    ).withColumns(conflicting_cols)


def recall(result, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k against the exact nearest neighbours. Also validate the scores and their ranking."""
    neighbours = result.toPandas().sort_values(["query_id", "rank"])
    assert neighbours["query_id"].tolist() == np.repeat(query_ids, k).tolist()
    hits = 0
    for query_id, group in neighbours.groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        np.testing.assert_allclose(group["score"], scores[group["vec_id"]], rtol=1e-12)
        assert group["score"].is_monotonic_decreasing and group[
            "rank"
        ].tolist() == list(range(1, k + 1))
        hits += len(set(group["vec_id"]) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(neighbours)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(40)])
    ranks = np.array(
        [
            [list(perm).index(pivot) if pivot in perm else 5 for pivot in range(12)]
            for perm in permutations
        ]
    )
    assert (
        InvertedIndex(permutations, 12).footrule(permutations[3]).tolist()
        == abs(ranks - ranks[3]).sum(1).tolist()
    )


@pytest.mark.parametrize(
    "shape", ["uniform", "mixed lengths", "a third are near copies"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12_000, 48))
    if shape == "a third are near copies":
        vectors[::3] = vectors[0] + vectors[::3] / 20
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "mixed lengths":
        vectors *= rng.lognormal(sigma=0.5, size=(len(vectors), 1))
    vectors = vectors.astype(np.float32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    result = PermutationIndex.build(df).search(
        df.where("vec_id % 100 = 0"), 10, shard_rows=7000, block_rows=70
    )
    assert recall(result, vectors, range(0, len(vectors), 100), 10) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [-1.0, 0.0]),
        (2, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result = PermutationIndex.build(df).search(
        df.where("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_vector_df = embeddings(spark, [(0, [1.0])])
    assert PermutationIndex.build(empty_df).search(single_vector_df, 3).count() == 0
    index = PermutationIndex.build(single_vector_df)
    assert (
        index.search(empty_df, 3).count()
        == index.search(single_vector_df, 3).count()
        == 0
    )


def test_query_meets_recall_threshold(spark, sample_corpus):
    vectors = np.array(
        [
            row.embedding
            for row in table(spark, sample_corpus, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert (
        recall(
            queries.nearest_neighbours(spark, sample_corpus),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )
