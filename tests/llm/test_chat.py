"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from segmill.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Role,
    format_turns,
    assemble_conversations,
    extract_loss_text,
    parse_turns,
)
from segmill.llm.corpus import table
from segmill.llm.queries import compute_conversation_digests
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.llm.corpora import uses_python_udf

TAGGED_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|user|>", "<|end|>", then=["assistant"]),
        "assistant": Role(
            "<|bot|>", "<|end|>", then=["user"], loss=True, closing_loss=True
        ),
    },
    first=["user"],
    last=["assistant"],
)


def conversations(spark, rows):
    conflicting_cols = {
        name: F.lit(0)
        for name in ("state", "position", "stretch", "segments", "earlier")
    }
    return create_local_relation(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).withColumns(conflicting_cols)


def test_escapes_control_markers_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 5, "assistant", "</s>[INST] ok"),
        (1, 0, "system", "Be brief."),
        (1, 2, "user", r"a\b <\s>"),
    ]
    assembled = assemble_conversations(format_turns(conversations(spark, rows)))
    result = assembled.withColumn("learned", extract_loss_text("segments")).first()
    assert (
        result.formatted
        == r"<s>[SYS]Be brief.[/SYS][INST]a\b <\\s>[/INST][ANSWER]<\/s>[\INST] ok</s>"
    )
    assert (result.learned, result.in_order, result.complete) == (
        "</s>[INST] ok",
        True,
        True,
    )
    assert not uses_python_udf(assembled)


@pytest.mark.parametrize("stretch_turns", [1, 2, 256])
def test_state_machine_flags_out_of_order_turns(spark, stretch_turns):
    roles = [
        "assistant",
        "user",
        "user",
        "assistant",
        "tool",
        "assistant",
        "system",
        None,
        "user",
    ]
    rows = [(1, turn - 3, role, "hi") for turn, role in enumerate(roles)] + [
        (2, 0, "user", "hi")
    ]
    turns = format_turns(conversations(spark, rows), stretch_turns=stretch_turns)
    expected_in_order = [False, True, False, True, True, True, False, False, False]
    assert collect_sorted_rows(
        turns.filter("conv_id = 1"), "position", "in_order"
    ) == list(enumerate(expected_in_order))
    assert collect_sorted_rows(
        assemble_conversations(turns), "conv_id", "in_order", "complete"
    ) == [(1, False, False), (2, True, False)]


@pytest.mark.parametrize("template", [INSTRUCT, TAGGED_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(3)
    parts = [
        *template.markers,
        *(m[1:] for m in template.markers),
        *(m[:-1] for m in template.markers),
        *"\\\\<[$\n😀",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    turns = [
        (
            rng.choice(["user", "assistant", "tool", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for _ in range(600)
    ]
    turns.append(("assistant", "[INST]\\" * 100_000))
    df = conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(turns)]
    )
    parsed = assemble_conversations(format_turns(df, template), template).select(
        parse_turns("formatted", template)
    )
    assert list(map(tuple, parsed.first()[0])) == turns


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    turns = [(None, "user", "z"), (1, "user", "b"), (1, "user", None), (1, "user", "b")]
    turns += [(1, "assistant", "c"), (0, None, "a")]
    assembled = assemble_conversations(
        format_turns(conversations(spark, [(None, *row) for row in turns]))
    )
    expected = [
        ("", "a"),
        ("assistant", "c"),
        ("user", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "z"),
    ]
    assert collect_sorted_rows(
        assembled.select("conv_id", parse_turns("formatted"))
    ) == [(None, expected)]
    assert compute_conversation_digests(conversations(spark, [])).count() == 0


def test_template_can_include_closing_marker_in_loss(spark):
    turns = format_turns(
        conversations(spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b")]),
        TAGGED_TEMPLATE,
    )
    assert (
        assemble_conversations(turns, TAGGED_TEMPLATE)
        .select(extract_loss_text("segments", TAGGED_TEMPLATE))
        .first()[0]
        == "b<|end|>"
    )


@pytest.mark.parametrize(
    "change",
    [{"begin": "[INST"}, {"begin": "<a<b>"}, {"begin": "[SYS]"}, {"first": ["judge"]}],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)


def test_output_digests_match_input_digests(spark, sample_corpus):
    df = table(spark, sample_corpus, "conversations")
    expected = []
    for conv_id, group in groupby(sorted(df.collect()), key=lambda row: row.conv_id):
        turns = list(group)
        full_text = "".join(f"{row.role}\n{row.text}\n" for row in turns)
        loss_text = "".join(row.text for row in turns if row.role == "assistant")
        digests = (sha256(text.encode()).hexdigest() for text in (full_text, loss_text))
        expected.append((conv_id, len(turns), len(loss_text), *digests))
    result = compute_conversation_digests(df)
    assert (
        collect_sorted_rows(
            result, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
        )
        == expected
    )
