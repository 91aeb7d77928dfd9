"""Small synthetic corpora and brute-force reference implementations of several operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.sources.scratch import create_local_relation

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row content digest salt salts pattern draw size routes credited node root hub count kept score piece start "
    "length ids offset width bands shingles bucket label position state stretch found spans vector shard a.b"
).split()


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate sentences of random words, one per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (id, text[, source]) rows, with a dummy column for each conflicting name."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_local_relation(
        spark, padded_rows, "doc_id long, text string, source string"
    ).repartition(partitions)
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        )
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def expected_near_duplicate_rows(
    texts: dict[int, str | None], shingle_size: int, min_pct: int
) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity and return (id, shingle count, component id, keep flag) rows."""
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = (
            len(left & right)
            if 100 * min(len(left), len(right)) >= min_pct * max(len(left), len(right))
            else 0
        )
        if overlap and 100 * overlap >= min_pct * (len(left) + len(right) - overlap):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
