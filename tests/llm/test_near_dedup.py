import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmill.llm import queries
from segmill.llm.components import find_component_roots
from segmill.llm.corpus import table
from segmill.llm.minhash import MinHash, build_shingle_sets
from segmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    expected_near_duplicate_rows,
    generate_text,
    get_shingles,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def generate_near_duplicate_texts() -> dict[int, str | None]:
    """Generate test texts keyed by shuffled document IDs.

    Includes chains and clusters of near-duplicates around the similarity threshold,
    texts that share a passage, and edge cases.
    """
    rng = random.Random(7)
    chain = [generate_text(1, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng.choice((1, 2, 3, 5)), rng))
    cluster = [apply_random_edits(generate_text(2, 150), 3, rng) for _ in range(30)]
    cluster += [apply_random_edits(text, 1, rng) for text in cluster]
    shared_prefix_texts = [
        generate_text(3, 90) + " " + generate_text(100 + n, 20) for n in range(20)
    ]
    long_text = generate_text(4, 40_000)
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "two one",
        "É a",
        "é a",
        "a b",
        "a b",
        long_text,
        long_text + " x",
    ]
    texts = [
        *chain,
        *cluster,
        *shared_prefix_texts,
        *edge_cases,
        *["same old text"] * 30,
    ]
    return dict(zip(rng.sample(range(-50, 500), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.text("aB é\t\n\x0b\x1c\x00 ", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_set_overlaps_match_reference(texts, shingle_size):
    actual = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(
            pa.array(texts, pa.string()), shingle_size
        ).lists()
    ]
    expected = [get_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("words", [8, 60, 1000])
def test_signature_agreement_estimates_jaccard_similarity(words):
    texts = [
        " ".join(f"{n}w{w + shift}" for w in range(words))
        for n in range(200)
        for shift in (0, words // 4)
    ]
    signatures = MinHash(shingle_words=1).signatures(
        build_shingle_sets(pa.array(texts), 1)
    )
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.6, abs=0.015)


@pytest.mark.parametrize(
    "block_shingles", [10**6, 600], ids=["whole stars", "split stars"]
)
def test_connected_components_match_brute_force(spark, as_if_large, block_shingles):
    texts = generate_near_duplicate_texts()
    result = find_near_duplicates(
        documents(spark, texts.items()), MinHash(3, 85), block_shingles
    )
    assert collect_sorted_rows(result) == expected_near_duplicate_rows(texts, 3, 85)


def test_similarity_threshold_is_inclusive():
    shingle_sets = [np.arange(count, dtype=np.uint64) for count in (100, 85, 72)]
    assert MinHash(percent=85).linked_groups(shingle_sets).tolist() == [0, 0, 2]


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (5, other_text),
        (6, None),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (2, text + " more"),
        (5, other_text),
        (6, None),
        (7, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_long_path_and_star_graphs(spark, as_if_large):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    roots = find_component_roots(
        create_local_relation(spark, edges, "a long, b long").repartition(6)
    )
    assert collect_sorted_rows(roots) == [
        *((n, 0) for n in range(1, 200)),
        *((n, 1000) for n in (*range(1001, 1300), 5000)),
    ]


def test_query_matches_brute_force(spark, sample_corpus):
    texts = dict(
        table(spark, sample_corpus, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        queries.near_dedup_query(spark, sample_corpus)
    ) == expected_near_duplicate_rows(texts, 3, 85)
