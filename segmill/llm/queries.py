"""Queries that run each operator on a full table in a corpus folder, with equivalent DuckDB SQL where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.llm import chat, corpus
from segmill.llm.corpus import table, load_training_labels
from segmill.llm.exact_dedup import find_exact_duplicates
from segmill.llm.fitting import held_out
from segmill.llm.licenses import scan_licenses
from segmill.llm.minhash import MinHash
from segmill.llm.mixing import mix_sources
from segmill.llm.near_dedup import find_near_duplicates
from segmill.llm.neighbours import PermutationIndex
from segmill.llm.packing import pack_pieces
from segmill.llm.pii import PiiModel
from segmill.llm.pii_examples import generate_synthetic_examples
from segmill.llm.quality import QualityModel
from segmill.llm.tokens import tokenize_into_pieces
from segmill.llm.toxicity import ToxicityModel


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count selected from each document for a corpus-sized mix, with its source's size and target."""
    mix = mix_sources(table(spark, folder, "documents"), corpus.source_weights)
    join_condition = F.col("sources")[0].eqNullSafe(F.col("source"))
    return mix.selection.join(mix.quotas, join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(table(spark, folder, "documents"))


def exact_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(table(spark, folder, "documents"))


EXACT_COPIES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY content)
"""


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = table(spark, folder, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(table(spark, folder, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs,
        corpus.get_tokenizer_path(),
        corpus.SEQUENCE_TOKENS,
        corpus.END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        corpus.SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = table(spark, folder, "documents")
    model = ToxicityModel.fit(docs, load_training_labels(spark, folder))
    return _predict_labels(docs, model.score(), corpus.TOXICITY_THRESHOLD)


def near_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 85% of their three-word shingles."""
    return find_near_duplicates(
        table(spark, folder, "documents"), MinHash(shingle_words=3, percent=85)
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back and hash the result, to verify that the round trip is lossless."""
    parsed = chat.assemble_conversations(chat.format_turns(conversations)).withColumns(
        {
            "turns": chat.parse_turns("formatted"),
            "learned": chat.extract_loss_text("segments"),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )


def pii_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the spans flagged ``certain``, and a list of all spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    model = PiiModel.fit(generate_synthetic_examples(spark))
    detections = table(spark, folder, "documents").select(
        "doc_id", model.spans().alias("found")
    )
    certain_spans = F.filter("found", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = table(spark, folder, "documents")
    model = QualityModel.fit(docs, load_training_labels(spark, folder))
    return _predict_labels(docs, model.score(), corpus.QUALITY_THRESHOLD)


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
