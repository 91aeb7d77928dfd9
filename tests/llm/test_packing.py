import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmill.llm import queries, tokens
from segmill.llm.corpus import table, get_tokenizer_path
from segmill.llm.packing import assemble_sequences, pack_pieces, place
from segmill.llm.tokens import Encoder, tokenize_into_pieces
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    "it's",
    "'",
    "s",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "ΟΔΟΣ",
    "İ",
    "<|endoftext|>",
    "!?",
    "42",
    "😀",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


def split_into_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def sequence_lengths(placements) -> list[int]:
    """Return sequence lengths from (sequence_id, offset, length) rows, asserting that the pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder.encode(pa.array(texts, pa.string())).lists()
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_is_correct_after_word_cache_reset(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    encoder, tokenizer = encoders
    for text in (generate_text(1, 600), generate_text(2, 600), generate_text(1, 600)):
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_large_pieces_are_packed_before_small_ones_fill_gaps():
    assert place([70, 60, 45, 40, 35, 30, 20], 100) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 60),
        (2, 45),
        (0, 70),
        (2, 80),
    ]


@given(st.lists(st.integers(1, 60)))
def test_no_two_sequences_could_be_merged(lengths):
    lengths.sort(reverse=True)
    seq_lengths = sorted(
        sequence_lengths(
            (*position, length) for position, length in zip(place(lengths, 60), lengths)
        )
    )
    assert max(seq_lengths, default=0) <= 60 and (
        len(seq_lengths) < 2 or seq_lengths[0] + seq_lengths[1] > 60
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(5, 20_000)),
        (None, "x"),
        *[(6, "twin")] * 40,
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(), 64, end_id=1
    )
    conflicting_cols = {
        name: F.lit("mine") for name in ("row", "draw", "shard", "offset")
    }
    packed = pack_pieces(pieces.withColumns(conflicting_cols), 64, shard_tokens=20_000)
    expected = sorted(split_into_chunks(rows, 64), key=repr)
    assert sorted(collect_sorted_rows(packed, *pieces.columns), key=repr) == expected
    assert set(collect_sorted_rows(packed, "row", "draw", "shard")) == {("mine",) * 3}
    assert (
        max(
            sequence_lengths(
                collect_sorted_rows(packed, "sequence_id", "offset", "length")
            )
        )
        == 64
    )

    unpacked = [
        (
            part.doc_id,
            part.piece,
            64 * part.piece,
            part.length,
            bytes(row.ids[4 * part.offset :][: 4 * part.length]),
        )
        for row in assemble_sequences(packed).collect()
        for part in row.pieces
    ]
    assert sorted(unpacked, key=repr) == expected


def test_empty_input_returns_no_rows_and_oversized_pieces_are_rejected(spark):
    assert queries.build_packing_layout(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(6).toDF("length"), 4)


def test_query_packing_is_near_optimal(spark, sample_corpus):
    packed = queries.packed_pieces(spark, sample_corpus).collect()
    expected = split_into_chunks(
        table(spark, sample_corpus, "documents").select("doc_id", "text").collect(),
        4096,
    )
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    seq_lengths = sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert (
        max(seq_lengths) <= 4096
        and len(seq_lengths) <= math.ceil(sum(seq_lengths) / 4096) + 1
    )
