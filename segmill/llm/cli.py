"""The corpus operators as commands: ``python -m segmill.llm COMMAND INPUT OUTPUT [options]``.

Each command reads one Parquet table and writes what a training run consumes: the documents that stay, redacted
texts, formatted turns or packed token ids. Commands that return documents keep their columns, so they can be
chained. An output that already exists is refused before any work, and is never replaced.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from segmill.llm import corpus
from segmill.llm.chat import format_turns
from segmill.llm.exact_dedup import drop_exact_duplicates
from segmill.llm.licenses import scan_licenses
from segmill.llm.minhash import MinHash
from segmill.llm.mixing import mix_sources
from segmill.llm.near_dedup import drop_near_duplicates
from segmill.llm.neighbours import PermutationIndex
from segmill.llm.packing import assemble_sequences, pack_pieces
from segmill.llm.pii import PiiModel, redact
from segmill.llm.pii_examples import generate_synthetic_examples
from segmill.llm.quality import QualityModel
from segmill.llm.quotas import Source
from segmill.llm.tokens import tokenize_into_pieces
from segmill.llm.toxicity import ToxicityModel
from segmill.session import build_session
from segmill.sources.files import SharedPath

Job = Callable[[DataFrame, argparse.Namespace], DataFrame]


def keep_good(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents of good quality."""
    return docs.filter(
        QualityModel.fit(*_read_training_tables(docs, args)).score() >= args.threshold
    )


def drop_toxic(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the toxic documents."""
    return docs.filter(
        ToxicityModel.fit(*_read_training_tables(docs, args)).score() < args.threshold
    )


def drop_copies(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one of each group of exact copies."""
    return drop_exact_duplicates(docs)


def drop_near_copies(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one of each group of near copies."""
    return drop_near_duplicates(docs, MinHash(args.shingle_words, args.percent))


def redact_personal_data(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    spark = docs.sparkSession
    model = PiiModel.fit(
        spark.read.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(spark)
    )
    return docs.withColumn("text", redact("text", model.spans()))


def find_licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the licenses that each document declares."""
    return scan_licenses(docs, percent=args.percent)


def mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Sample and repeat documents until the sources have their weights. Sources without one are left out."""
    weights = dict(args.weight)

    def checked(found: list[Source]) -> dict[Source, float]:
        if found and (unknown := weights.keys() - set(found)):
            raise ValueError(f"no document belongs to the sources {sorted(unknown)}")
        return weights

    return mix_sources(
        docs, checked, args.budget_share, args.max_repeats, seed=args.seed
    ).documents


def pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = tokenize_into_pieces(docs, args.tokenizer, args.length, args.end_id)
    return assemble_sequences(pack_pieces(pieces, args.length))


def format_chats(conversations: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn each turn of a conversation into text segments with loss flags."""
    return format_turns(conversations)


def find_neighbours(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the vectors with the largest inner product for each query."""
    return PermutationIndex.build(vectors).search(
        vectors.sparkSession.read.parquet(args.queries), args.count
    )


def _read_training_tables(
    docs: DataFrame, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    read = docs.sparkSession.read
    return read.parquet(args.labelled) if args.labelled else docs, read.parquet(
        args.labels
    )


def _source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m segmill.llm", description="Prepare a corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Job) -> Callable[..., argparse.Action]:
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.add_argument("input", help="the Parquet table to read")
        own.add_argument("output", help="a new folder for the result")
        own.set_defaults(job=job)
        return own.add_argument

    for job, threshold in (
        (keep_good, corpus.QUALITY_THRESHOLD),
        (drop_toxic, corpus.TOXICITY_THRESHOLD),
    ):
        option = command(job)
        option(
            "--labels",
            required=True,
            help="a table of doc_id with quality or toxic, each 0 or 1",
        )
        option(
            "--labelled",
            help="the documents that the labels describe, if not the input",
        )
        option("--threshold", type=float, default=threshold)
    command(drop_copies)
    option = command(drop_near_copies)
    option("--shingle-words", type=int, default=MinHash.shingle_words)
    option(
        "--percent",
        type=int,
        default=MinHash.percent,
        help="the least Jaccard similarity of near copies",
    )
    command(redact_personal_data)(
        "--examples", help="a table of text and known spans to learn from"
    )
    command(find_licenses)(
        "--percent",
        type=int,
        default=80,
        help="how much of a notice a text must contain",
    )
    option = command(mix)
    option(
        "--weight",
        type=_source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    option(
        "--budget-share",
        type=float,
        default=1.0,
        help="the mix's words as a share of the input's",
    )
    option("--max-repeats", type=int, default=3)
    option("--seed", type=int, default=0)
    option = command(pack)
    option(
        "--tokenizer", required=True, help="a vocabulary file of the tokenizers library"
    )
    option("--end-id", type=int, required=True, help="the id that ends each document")
    option("--length", type=int, default=corpus.SEQUENCE_TOKENS)
    command(format_chats)
    option = command(find_neighbours)
    option("--queries", required=True, help="a table of vec_id and embedding")
    option("--count", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    if SharedPath(spark, args.output).exists():
        raise SystemExit(f"{args.output} already exists; name a new folder")
    args.job(spark.read.parquet(args.input), args).write.parquet(args.output)
