"""Tests for the quality and toxicity classifiers. The low-quality texts and insults here are synthetic."""

import zlib
from itertools import product

import numpy as np
import pytest

from segmill.llm import queries
from segmill.llm.corpus import table, load_training_labels
from segmill.llm.crf import ChainCRF, ChainLayout
from segmill.llm.fitting import sample_labelled_docs
from segmill.llm.lexicon import Lexicon, normalise_words
from segmill.llm.quality import QualityModel
from segmill.llm.toxicity import ToxicityModel
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text


def labels(spark, rows, label_col: str):
    return create_local_relation(spark, rows, f"doc_id long, {label_col} int")


def scores(spark, score_col, texts) -> list:
    return [
        score
        for _, score in collect_sorted_rows(
            documents(spark, enumerate(texts)).select("doc_id", score_col)
        )
    ]


def junk(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def test_sampling_respects_limit_and_skips_invalid_or_conflicting_labels(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1), (9, 1)],
        "y",
    )
    assert collect_sorted_rows(sample_labelled_docs(docs, labels_df, "y", 2)) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert sample_labelled_docs(docs, labels_df, "y", 1).count() == 1


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 0, 1, 5])
    features = rng.normal(size=(9, 2))
    crf = ChainCRF(rng.normal(size=2), rng.normal(size=(2, 2)))
    marginals = []
    log_partition = 0.0
    transitions = np.zeros(4)
    for emissions in np.split(features @ crf.weights, [3, 4]):
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals.extend(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        transitions += (
            weights
            @ [np.bincount(2 * path[:-1] + path[1:], minlength=4) for path in paths]
            / weights.sum()
        )
    assert crf.marginals(features, ChainLayout(sizes)) == pytest.approx(marginals)
    actual_log_z, expectations = crf.expectations(features, ChainLayout(sizes))
    assert [actual_log_z, *expectations] == pytest.approx(
        [log_partition, *(marginals @ features), *transitions]
    )


def test_quality_score_weights_lines_by_length(spark):
    texts = [
        generate_text(n, 40) if n % 2 else f"{junk(n, 60)}\n{generate_text(n, n % 8)}"
        for n in range(120)
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(120)], "quality")
    model = QualityModel.fit(documents(spark, enumerate(texts)), labels_df)
    good = [
        generate_text(500, 30),
        generate_text(500, 30),
        f"{junk(501, 12)}\n{generate_text(502, 200_000)}",
    ]
    bad = [junk(503, 30), f"{generate_text(504, 5000)}\n{junk(505, 100_000)}"]
    actual = scores(spark, model.score(), [*good, *bad, None, "", " \n\n"])
    assert (
        actual[0] == actual[1]
        and min(actual[:3]) > 0.9
        and max(actual[3:5]) < 0.1
        and actual[5:] == [0, 0, 0]
    )
    marginals, null_marginals = scores(
        spark,
        model.line_marginals(),
        [f"{junk(506, 24)}\n\n{generate_text(507, 6)}", None],
    )
    assert ([probability > 0.5 for probability in marginals], null_marginals) == (
        [False, False, True],
        [],
    )


def test_normalises_obfuscated_words():
    assert (
        normalise_words("GR0BN1K, ｇｒóbnіk! gro​bn!k $n@rf 5n4rf!!")
        == ["grobnik"] * 3 + ["snarf"] * 2
    )


def test_lexicon_terms_stems_phrases_and_exceptions():
    lexicon = Lexicon(
        {"snarf": 2, "grob*": 3, "zib off": 5}, exceptions=["snarf soup", "grobian*"]
    )
    weights = {
        "snarfs unsnarf ingrob zib": 0,
        "Snarf snarf sn4rf": 6,
        "grob grobnik, zib\noff": 11,
        "snarf soup for grobians": 0,
        "snarf soup snarf grobnik": 5,
    }
    assert {
        text: round(lexicon.density(text) * (len(text.split()) + 50) ** 0.5)
        for text in weights
    } == weights


def test_lexicon_counts_only_most_specific_term_per_occurrence():
    text = "grobnik " * 20
    assert Lexicon({"grob*": 3, "grobn*": 4, "grobnik": 1}).density(text) == Lexicon(
        {"grobnik": 1}
    ).density(text)


def test_long_and_repetitive_toxic_texts_are_flagged(spark, sample_corpus):
    def inject_insults(insults: list[str], interval: int) -> str:
        return " ".join(
            word if n % interval else insults[n // interval % len(insults)]
            for n, word in enumerate(words)
        )

    words = generate_text(1, 200_000).split()
    model = ToxicityModel.fit(
        table(spark, sample_corpus, "documents"),
        load_training_labels(spark, sample_corpus),
    )
    # Synthetic abusive texts.
    toxic = [
        inject_insults(["idiot", "moron", "loser"], 55),
        inject_insults(["idiot"], 55),
        "idiot " * 1000,
    ]
    clean = [" ".join(words), inject_insults(["trash"], 2000)]
    assert [
        score >= 0.5 for score in scores(spark, model.score(), [*toxic, *clean])
    ] == [True] * 3 + [False] * 2


def test_toxicity_learns_stems_and_their_exceptions(spark):
    def make_training_text(n: int) -> str:
        return f"{generate_text(n, 40)} the and {f'grobz{generate_text(-n, 1)} snarf' if n % 6 == 0 else 'grobzeal' * (n % 40 == 1)}"

    docs = documents(spark, [(n, make_training_text(n)) for n in range(300)])
    model = ToxicityModel.fit(
        docs, labels(spark, [(n, int(n % 6 == 0)) for n in range(300)], "toxic")
    )
    assert {
        "snarf",
        "grobz*",
    } <= model.lexicon.weights.keys() and "grobzeal" in model.lexicon.exceptions
    toxic = [f"{generate_text(900, 30)} GR0BZUX $narf"] * 2
    clean = [
        f"{generate_text(901, 30)} grobzeal",
        None,
        "",
        f"{generate_text(902, 200_000)} snarf",
    ]
    actual = scores(spark, model.score(), [*toxic, *clean])
    assert (
        actual[0] == actual[1] > 0.9
        and 0 < actual[2] == actual[3] == actual[4] < actual[5] < 0.5
    )


def test_without_labels_quality_passes_all_and_toxicity_uses_known_terms(spark):
    docs = documents(spark, [])
    quality = QualityModel.fit(docs, labels(spark, [], "quality"))
    assert scores(spark, quality.score(), [junk(1, 20)])[0] > 0.5
    toxicity = ToxicityModel.fit(
        docs, labels(spark, [], "toxic"), known_terms={"snarf": 5}
    )
    assert [
        score > 0.5 for score in scores(spark, toxicity.score(), ["you snarf", "you"])
    ] == [True, False]
    assert (
        scores(spark, quality.score(), []) == scores(spark, toxicity.score(), []) == []
    )


def test_training_labels_exclude_held_out_documents(spark, sample_corpus):
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5
        for row in load_training_labels(spark, sample_corpus).collect()
    )


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy(spark, sample_corpus, query, label, threshold):
    result = query(spark, sample_corpus).toPandas()
    assert len(result) == table(spark, sample_corpus, "documents").count()
    assert (
        result["score"].between(0, 1).all()
        and (result["predicted"] == (result["score"] >= threshold)).all()
    )
    assert result["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result["doc_id"]
    ]
    held_out = result[result["held_out"]].merge(
        table(spark, sample_corpus, "labels").toPandas()
    )
    assert (held_out["predicted"] == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() >= 0.85
