"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. See the operator modules for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.llm import corpus
from segmill.llm.batches import small_batches
from segmill.llm.exact_dedup import drop_exact_duplicates
from segmill.llm.mixing import mix_sources
from segmill.llm.near_dedup import drop_near_duplicates
from segmill.llm.packing import pack_token_pieces
from segmill.llm.quality import QualityModel
from segmill.llm.tokens import tokenize_into_pieces
from segmill.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null and blank texts. Duplicates get the same result."""
    model = QualityModel.fit(
        corpus.table(spark, sf_dir, "documents"),
        corpus.load_training_labels(spark, sf_dir),
    )
    with small_batches(spark):
        return materialize(docs.filter(model.score() >= corpus.QUALITY_THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of documents linked by 80% five-word shingle overlap.

    Documents with no words or a null id are retained.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document up to three times with its original id.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return mix_sources(docs, corpus.source_weights).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences. Null text yields only the end token.

    Each output piece has its token ``ids`` and their checksum; use ``assemble_sequences`` for one row per sequence.
    """
    pieces = tokenize_into_pieces(
        docs,
        corpus.get_tokenizer_path(),
        corpus.SEQUENCE_TOKENS,
        corpus.END_OF_DOCUMENT,
    )
    return pack_token_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), corpus.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = corpus.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
