"""Python workers are reused across tasks, so they must receive small batches and release unused memory."""

import gc
import mmap
import weakref
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from segmill.llm import near_dedup, tokens
from segmill.llm.batches import release_memory, text_slices
from segmill.llm.corpus import get_tokenizer_path
from segmill.llm.quality import QualityModel

MB = 2**20


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(get_tokenizer_path()).read_text(encoding="utf-8")


@pytest.fixture
def long_texts(spark):
    """Return ten distinct synthetic 1 MB texts in a single partition."""
    text = F.repeat(F.col("id").cast("string"), MB)
    return spark.range(10, numPartitions=1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_release_memory_returns_fragmented_c_heap_to_os():
    backend = pa.default_memory_pool().backend_name
    blocks = [b"x" * size for size in [MB // 16] * 1600]
    release_memory()
    rss_before = resident_bytes()
    del blocks[::2]
    release_memory()
    assert rss_before - resident_bytes() > 30 * MB
    assert pa.default_memory_pool().backend_name == backend


def test_encoder_is_freed_without_garbage_collection(definition):
    gc.disable()
    try:
        encoder_ref = weakref.ref(tokens.Encoder(definition))
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_cached_words_keep_token_ids_across_slices(definition):
    encoder = tokens.Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for n in range(150):
        text = (
            f"{'ab' * (n + 1)} n{n // 2} {'ab' * (n // 3 + 1)}, n{n} again"
            if n % 10
            else ""
        )
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_quality_filter_receives_small_batches(
    spark, sample_corpus, long_texts, monkeypatch
):
    def score_by_batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(float(texts.nbytes < 6 * MB), len(texts))

    monkeypatch.setattr(
        QualityModel,
        "score",
        lambda model: F.arrow_udf(score_by_batch_size, "double")("text"),
    )
    assert (
        corpus_pipeline.keep_good_quality(spark, long_texts, sample_corpus).count()
        == 10
    )


def test_sketching_receives_small_batches(long_texts, monkeypatch):
    def slice_with_size_check(texts):
        if texts.nbytes >= 6 * MB:
            raise ValueError(f"a batch of {texts.nbytes} bytes")
        return text_slices(texts)

    monkeypatch.setattr(near_dedup, "text_slices", slice_with_size_check)
    assert near_dedup.find_near_duplicates(long_texts).filter("kept").count() == 10
