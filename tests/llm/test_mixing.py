import random
from collections import Counter
from itertools import chain, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmill.llm import queries
from segmill.llm.corpus import source_weights, table
from segmill.llm.mixing import mix_sources
from segmill.llm.quotas import COST_STEPS_PER_PASS, compute_capped_targets, route_words
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, split_words

PATTERNS = list(chain.from_iterable(combinations("abc", size) for size in (1, 2, 3)))


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = compute_capped_targets(
        {"a": 5, "b": 2, "c": 1, "d": 0}, {"a": 30, "b": 300, "c": 9000, "d": 9}, 1000
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


def test_shared_words_are_allocated_to_minimise_repeats():
    flow = route_words(
        {("a",): 1600, ("a", "b"): 160}, {"a": 1600, "b": 160}, max_repeats=3
    )
    assert flow == {"a": {("a",): 1600}, "b": {("a", "b"): 160}}


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.integers(0, 9)),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 400))),
)
def test_reaches_max_flow_at_every_cost_level(step_sizes, quotas):
    """Check the flow against the min cut at each cost level. Max flow at every level also implies minimum cost."""
    flow = route_words(
        {pattern: COST_STEPS_PER_PASS * step for pattern, step in step_sizes.items()},
        quotas,
        2,
    )
    allocated = sum(flow.values(), Counter())
    assert all(
        flow[name].total() <= quotas[name]
        and all(name in pattern for pattern in flow[name])
        for name in quotas
    )
    for level in range(2 * COST_STEPS_PER_PASS + 1):
        cuts = (
            sum(map(quotas.get, saturated))
            + sum(
                level * step
                for pattern, step in step_sizes.items()
                if set(pattern) - set(saturated)
            )
            for saturated in ((), *PATTERNS)
        )
        assert sum(
            min(allocated[pattern], level * step)
            for pattern, step in step_sizes.items()
        ) == min(cuts)


def test_mix_approximates_targets_with_edge_case_rows(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (
            n,
            generate_text(n, rng.randint(1, 20)),
            rng.choice(["b", "b", "b", "Z", "é", None]),
        )
        for n in range(400)
    ]
    rows += [
        (400, None, "b"),
        (401, " ", "mute"),
        (None, "no id", "b"),
        (0, *rows[0][1:]),
        (402, "a b c", "A"),
    ]
    docs = documents(spark, rows)
    mix = mix_sources(docs, source_weights)

    quotas = {row.source: row for row in mix.quotas.collect()}
    assert list(quotas) == ["A", "Z", "b", "mute", "é", None]
    assert (quotas["A"].target, quotas["mute"].target) == (9, 0)
    assert quotas["Z"].target == pytest.approx(2 * quotas[None].target)
    assert sum(quota.target for quota in quotas.values()) == pytest.approx(
        sum(len(split_words(row[1])) for row in rows)
    )
    selection = mix.selection.collect()
    for source, quota in quotas.items():
        assert sum(
            row.taken for row in selection if row.sources == [source]
        ) == pytest.approx(quota.target, abs=20)
    assert len(selection) == len(rows) and max(row.copies for row in selection) == 3

    assert mix.documents.dtypes == docs.dtypes
    sampled_ids = collect_sorted_rows(mix.documents, "doc_id")
    assert Counter(sampled_ids) == Counter(
        (row.doc_id,) for row in selection for _ in range(row.copies)
    )
    assert not {(400,), (401,)} & set(sampled_ids)
    assert (
        collect_sorted_rows(
            mix_sources(documents(spark, rows[::-1], 5), source_weights).documents,
            "doc_id",
        )
        == sampled_ids
    )


def test_each_copy_of_shared_document_is_attributed_to_one_source(spark):
    memberships = (["a"], ["b", "a"], ["a", "b", "b"], [], ["c"])
    rows = [(n, generate_text(n, 10), memberships[n % 5]) for n in range(500)]
    docs = create_local_relation(
        spark, rows, "doc_id long, text string, tags array<string>"
    )
    selection = mix_sources(
        docs, {"a": 1, "b": 4}, source="tags", seed=3
    ).selection.collect()
    assert Counter(
        chain.from_iterable(row.credited for row in selection)
    ) == pytest.approx({"a": 100, "b": 400}, abs=2)
    assert all(
        set(row.credited) <= set(row.sources) and row.copies <= 2 for row in selection
    )


def test_long_document_is_fully_counted_and_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(
        mix_sources(documents(spark, [(1, "a " * 10**6)]), {"web": 1}).selection,
        "taken",
    ) == [(10**6,)]
    mix = mix_sources(documents(spark, []), source_weights)
    assert mix.quotas.count() == mix.selection.count() == mix.documents.count() == 0


def test_query_samples_each_source_within_half_a_document_of_target(
    spark, sample_corpus
):
    mixed = queries.source_mix(spark, sample_corpus).toPandas()
    texts = table(spark, sample_corpus, "documents").select("doc_id", "text").collect()
    assert dict(zip(mixed["doc_id"], mixed["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts
    }
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, group in mixed.groupby("source"):
        assert (group["source_size"] == group["size"].sum()).all()
        assert (
            abs(group["taken"].sum() - group["target"].iloc[0])
            <= group["size"].max() / 2 + 1
        )
