"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmill.llm import queries
from segmill.llm.boosting import BoostedTrees
from segmill.llm.corpus import table
from segmill.llm.pii import PiiModel, redact
from segmill.llm.pii_examples import generate_synthetic_examples
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, uses_python_udf


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark))


def redact_texts(spark, model: PiiModel, texts: list[str | None]) -> list[str | None]:
    result = documents(spark, enumerate(texts)).select(
        "doc_id", redact("text", model.spans())
    )
    assert not uses_python_udf(result)
    return [text for _, text in collect_sorted_rows(result)]


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(4)
    fragments = [
        *"..@@+- ()_a0😀é\n",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 555 0100 200",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    actual = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", model.spans())
    )
    assert [
        [span[:3] for span in spans if span.certain] for _, spans in actual
    ] == list(map(certain_spans, texts))


def test_ambiguous_spans_are_classified_by_format_and_context(spark, model):
    cases = {
        "😀 ann@example.org, 10.0.0.1": "😀 [EMAIL], [IP]",
        "Ring (412) 555-0132 today": "Ring [PHONE] today",
        "please call 4125550132.": "please call [PHONE].",
        "write to ann [at] example [dot] org": "write to [EMAIL]",
        "her SSN is 078-05-1120": "her SSN is [SSN]",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "use 4111 1111 1111 1111 12/29": "use [CARD] 12/29",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" ok': 'token = "[SECRET]" ok',
        "+1 555 0100 200@example.org!": "[PHONE]!",
    }
    non_pii = [
        "order 4125550132 left on 2021-03-14 at 12:30:45",
        "commit 0f1e2d3c4b5a69788796a5b4c3d2e1f0",
        "",
        None,
    ]
    assert redact_texts(spark, model, [*cases, *non_pii, *non_pii]) == [
        *cases.values(),
        *non_pii,
        *non_pii,
    ]


def test_held_out_precision_and_recall(spark, model):
    rows = (
        generate_synthetic_examples(spark, 1500, seed=1)
        .select(F.size("spans") > 0, F.size(model.spans()) > 0)
        .collect()
    )
    has_pii, flagged = np.array(rows).T
    assert flagged[has_pii].mean() >= 0.95 and has_pii[flagged].mean() >= 0.95


def test_very_long_and_pii_dense_texts(spark, model):
    runs = [
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "9" * 300_000 + ".1",
        "+1" + " " * 300_000,
    ]
    texts = [
        *runs,
        "a@b" + ".c" * 150_000,
        "é a@b.c" * 20_000,
        generate_text(1, 100_000) + " 10.0.0.1",
    ]
    assert redact_texts(spark, model, texts) == [
        *runs,
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
        generate_text(1, 100_000) + " [IP]",
    ]


def test_empty_inputs(spark, model):
    assert redact_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="too few"):
        PiiModel.fit(generate_synthetic_examples(spark, 0))


def test_boosted_trees_learn_feature_interaction_and_match_spark_expression(spark):
    features = np.random.default_rng(0).integers(0, 6, size=(900, 4)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = BoostedTrees.fit(features[:600], labels[:600], n_trees=20, depth=2)
    assert ((trees.margins(features[600:]) > 0) == labels[600:]).all()
    features_df = create_local_relation(
        spark, enumerate(features.tolist()), "id long, x array<double>"
    )
    margins = [
        margin
        for _, margin in collect_sorted_rows(
            features_df.select("id", trees.margin(F.col("x")))
        )
    ]
    assert margins == pytest.approx(trees.margins(features))


def test_query_hashes_rule_based_spans_and_does_not_flag_prose(spark, sample_corpus):
    texts = dict(
        table(spark, sample_corpus, "documents").select("doc_id", "text").collect()
    )
    result = queries.pii_query(spark, sample_corpus).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = certain_spans(texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]|AKIA", texts[row.doc_id])
