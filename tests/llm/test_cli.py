from collections import Counter
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from segmill.llm.cli import main
from segmill.llm.corpus import table, get_tokenizer_path
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes a DataFrame to Parquet, runs a CLI command on it and reads the output."""
    path_ids = count()

    def run_command(command, df, *options):
        input_path, output_path = (
            str(tmp_path / str(next(path_ids))) for _ in range(2)
        )
        df.write.parquet(input_path)
        main([command, input_path, output_path, *options], spark)
        return spark.read.parquet(output_path)

    return run_command


def test_commands_chain_from_raw_texts_to_token_sequences(spark, run):
    exact_dup = generate_text(1, 100)
    near_dup = generate_text(2, 200)
    # The email address is synthetic.
    rows = [
        (1, exact_dup),
        (2, exact_dup),
        (3, near_dup),
        (4, near_dup + " More."),
        (5, "Write to ada@example.org today."),
        (6, None),
    ]
    raw_df = documents(spark, rows)
    clean_df = run(
        "redact-personal-data", run("drop-near-copies", run("drop-copies", raw_df))
    )
    expected = [
        (2, exact_dup),
        (3, near_dup),
        (5, "Write to [EMAIL] today."),
        (6, None),
    ]
    assert (
        clean_df.dtypes == raw_df.dtypes
        and collect_sorted_rows(clean_df, "doc_id", "text") == expected
    )

    pieces = {}
    for sequence in run(
        "pack",
        clean_df,
        "--tokenizer",
        get_tokenizer_path(),
        "--end-id",
        "1",
        "--length",
        "128",
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 128
        pieces |= {
            (row.doc_id, row.piece): ids[row.offset : row.offset + row.length]
            for row in sequence.pieces
        }
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in expected:
        reassembled_ids = [
            token for key in sorted(pieces) if key[0] == doc_id for token in pieces[key]
        ]
        assert reassembled_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_mix_applies_weights_and_rejects_unknown_source(spark, run):
    docs = documents(
        spark,
        [(n, generate_text(n, 10), "web" if n % 4 else "books") for n in range(40)],
    )
    mixed = run("mix", docs, "--weight", "web=1", "--weight", "books=1")
    assert Counter(collect_sorted_rows(mixed, "source")) == {
        ("web",): 20,
        ("books",): 20,
    }
    with pytest.raises(ValueError, match="boks"):
        run("mix", docs, "--weight", "web=1", "--weight", "boks=1")


@pytest.mark.parametrize(
    ("command", "label", "stays"),
    [("keep-good", "quality", 1), ("drop-toxic", "toxic", 0)],
)
def test_filters_retain_expected_class(
    spark, run, sample_corpus, command, label, stays
):
    result = run(
        command,
        table(spark, sample_corpus, "documents"),
        "--labels",
        f"{sample_corpus}/labels.parquet",
    )
    retained_ids = {doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")}
    labels = collect_sorted_rows(table(spark, sample_corpus, "labels"), "doc_id", label)
    assert (
        np.mean(
            [
                doc_id in retained_ids
                for doc_id, label_value in labels
                if label_value == stays
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [
                doc_id in retained_ids
                for doc_id, label_value in labels
                if label_value != stays
            ]
        )
        < 0.2
    )


def test_chat_license_and_neighbour_commands_write_output(spark, run, tmp_path):
    # The chat turns are synthetic.
    turns = [(1, 0, "user", "Hello"), (1, 1, "user", "Anyone?")]
    chats = run(
        "format-chats",
        create_local_relation(
            spark, turns, "conv_id long, turn int, role string, text string"
        ),
    )
    assert collect_sorted_rows(chats, "position", "in_order") == [(0, True), (1, False)]
    assert run("find-licenses", documents(spark, [(1, generate_text(1, 50))])).isEmpty()

    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])]
    vectors = create_local_relation(spark, rows, "vec_id long, embedding array<double>")
    vectors.write.parquet(queries_path := str(tmp_path / "queries"))
    neighbours = run(
        "find-neighbours", vectors, "--queries", queries_path, "--count", "1"
    )
    assert collect_sorted_rows(neighbours, "query_id", "vec_id", "score") == [
        (1, 2, 2.0),
        (2, 3, 3.0),
        (3, 2, 3.0),
    ]


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="already exists"):
        main(["drop-copies", str(tmp_path / "missing"), str(tmp_path)], spark)
