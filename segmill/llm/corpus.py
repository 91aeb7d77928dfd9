"""Table readers and default settings for the corpus jobs."""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from segmill.llm.fitting import held_out
from segmill.llm.quotas import Source

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training labels, excluding the 20% holdout set."""
    return table(spark, folder, "labels").filter(~held_out())


def source_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign weights to the sources in order, cycling through 5, 2 and 1."""
    return dict(zip(sources, cycle((5, 2, 1))))


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the word-level BPE vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
