from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from segmill.llm.corpus import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    table,
    get_tokenizer_path,
)
from segmill.llm.packing import assemble_sequences
from segmill.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    expected_near_duplicate_rows,
    generate_text,
    split_words,
)


def collect_ids_by_stage(spark, docs, data_dir: str) -> list[list[int]]:
    """Return the document IDs output by each stage, counting only first pieces for the packing stage."""
    ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_df = (
            docs.filter("piece = 0")
            if stage is corpus_pipeline.pack_sequences
            else docs
        )
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")]
        )
    return ids_by_stage


def test_each_stage_consumes_previous_stage_output(spark, sample_corpus):
    docs = table(spark, sample_corpus, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    quality_labels = dict(
        table(spark, sample_corpus, "labels").select("doc_id", "quality").collect()
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        collect_ids_by_stage(spark, docs, sample_corpus)
    )

    assert sum(
        (doc_id in filtered_ids) == label for doc_id, label in quality_labels.items()
    ) >= 0.98 * len(quality_labels)
    assert exact_dedup_ids == sorted(
        {lower_ascii(texts[doc_id]): doc_id for doc_id in filtered_ids}.values()
    )
    assert near_dedup_ids == [
        row[0]
        for row in expected_near_duplicate_rows(
            {n: texts[n] for n in exact_dedup_ids}, 5, 80
        )
        if row[-1]
    ]
    assert (
        set(mixed_ids) < set(near_dedup_ids) and max(Counter(mixed_ids).values()) <= 3
    )
    words_before, words_after = (
        sum(len(split_words(texts[doc_id])) for doc_id in ids)
        for ids in (near_dedup_ids, mixed_ids)
    )
    assert words_after == pytest.approx(words_before, rel=0.03)
    assert packed_ids == mixed_ids
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sample_corpus).filter("piece = 0"), "doc_id"
    ) == [(n,) for n in packed_ids]


def test_packing_preserves_all_tokens(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, generate_text(1, 300))] * 2,
        (4, generate_text(2, 5000)),
        (None, "One"),
        (None, "Another"),
    ]
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
        piece_offsets = enumerate(range(0, len(ids), SEQUENCE_TOKENS))
        expected.update(
            (doc_id, piece, *ids[offset : offset + SEQUENCE_TOKENS])
            for piece, offset in piece_offsets
        )
    actual = Counter()
    for sequence in assemble_sequences(
        corpus_pipeline.pack_sequences(spark, documents(spark, rows), "")
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= SEQUENCE_TOKENS
        actual.update(
            (span.doc_id, span.piece, *ids[span.offset : span.offset + span.length])
            for span in sequence.pieces
        )
    assert actual == expected


def test_all_stages_handle_edge_case_rows(spark, sample_corpus):
    duplicate_text = generate_text(1, 200)
    near_duplicate_text = generate_text(2, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, near_duplicate_text),
        (5, near_duplicate_text + " More."),
        (6, generate_text(3, 50_000)),
    ]
    docs = documents(
        spark, [(*row, None) for row in (*rows, (None, generate_text(4, 200)))]
    )
    ids_by_stage = collect_ids_by_stage(spark, docs, sample_corpus)
    assert ids_by_stage == [
        [None, 3, 3, 4, 5, 6],
        [None, 3, 4, 5, 6],
        *[[None, 3, 4, 6]] * 3,
    ]


def test_all_stages_handle_empty_input(spark, sample_corpus):
    assert collect_ids_by_stage(spark, documents(spark, []), sample_corpus) == [[]] * 5
