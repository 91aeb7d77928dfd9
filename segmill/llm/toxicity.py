"""Toxicity scoring with a weighted lexicon (see ``lexicon``), which can be learned from labelled documents.

The score depends only on the full text, so duplicate rows get the same score and other columns are ignored. Null
and empty texts score the same as any text with no matches. An empty table produces an empty result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.llm.batches import make_text_udf
from segmill.llm.fitting import Calibration, sample_labelled_docs
from segmill.llm.lexicon import Lexicon, normalise_words
from segmill.llm.minhash import build_shingle_sets
from segmill.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000

# Benign phrases that contain a potentially offensive word.
ALLOWLISTED_PHRASES = (
    "clown fish",
    "dumb waiter",
    "fool's gold",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
)

_STEM_LENGTHS = range(4, 9)
_MIN_DOC_FREQUENCY = 4
_MIN_TOXIC_SHARE = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier.

    With the default calibration, one match of weight 5 classifies a text of up to 500 words as toxic.
    """

    lexicon: Lexicon
    calibration: Calibration = Calibration(3.5, -4.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        known_terms: Mapping[str, float] | None = None,
        exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityModel":
        """Fit the terms, exceptions and calibration on at most ``max_rows`` labelled documents.

        ``known_terms`` are added with their given weights. If the sample lacks either class, only they are used.
        """
        sample = sample_labelled_docs(docs, labels, label, max_rows)
        if sample.select("label").distinct().count() < 2:
            return cls(Lexicon(known_terms or {}, exceptions))
        learned = _fit_lexicon(sample)
        lexicon = Lexicon(
            {**learned.weights, **(known_terms or {})},
            (*exceptions, *learned.exceptions),
        )
        calibration_data = np.array(
            sorted(
                sample.select(_log_match_density(lexicon, "text"), "label").collect()
            )
        )
        return cls(
            lexicon, Calibration.fit(calibration_data[:, 0], calibration_data[:, 1])
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that the text is toxic."""
        log_odds = (
            self.calibration.slope * _log_match_density(self.lexicon, text)
            + self.calibration.intercept
        )
        return 1 / (1 + F.exp(-log_odds))


def _log_match_density(lexicon: Lexicon, text: Column | str) -> Column:
    """Return the log-scaled density of lexicon matches, which is 0 when nothing matches."""

    def compute_densities(texts: pa.Array) -> pa.Array:
        return pa.array(map(lexicon.density, texts.to_pylist()), pa.float64())

    return F.log1p(10 * make_text_udf(compute_densities, "double")(text))


def _count_doc_frequencies(sample: DataFrame) -> DataFrame:
    """Count all documents (``uses``) and toxic documents (``toxic``) containing each normalised ``word``.

    Near-duplicates count once; otherwise every rare word in a heavily duplicated toxic text would appear toxic.
    """

    def get_min_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles[:1].tobytes()
                for shingles in build_shingle_sets(texts, 3).lists()
            ],
            pa.binary(),
        )

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(set(normalise_words(text))) for text in texts.to_pylist()],
            pa.string(),
        )

    fingerprinted = sample.withColumn(
        "family", make_text_udf(get_min_shingles, "binary")("text")
    )
    return (
        fingerprinted.groupBy("family", "label")
        .agg(F.min_by("text", "doc_id").alias("text"))
        .select(
            "label",
            F.explode(
                F.split(make_text_udf(extract_distinct_words, "string")("text"), " ")
            ).alias("word"),
        )
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("uses"), F.sum("label").alias("toxic"))
    )


def _fit_lexicon(sample: DataFrame) -> Lexicon:
    """Build a lexicon of words and stems significantly associated with toxicity, weighted by log odds ratio."""
    frequencies = materialize(_count_doc_frequencies(sample))
    doc_freq = F.col("uses")
    toxic_freq = F.col("toxic")
    total_freq, total_toxic, num_tests = frequencies.agg(
        F.sum(doc_freq), F.sum(toxic_freq), F.count_if(doc_freq >= _MIN_DOC_FREQUENCY)
    ).first()
    if not num_tests or total_toxic in (0, total_freq):
        return Lexicon({})
    base_rate = total_toxic / total_freq

    stems = [
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    word_terms = frequencies.withColumn(
        "term", F.explode(F.array_compact(F.array("word", *stems)))
    )
    # Log-likelihood ratio. By the Chernoff bound, a term reaches this value by chance with probability <= exp(-llr).
    llr = sum(
        F.when(count > 0, count * F.log(count / (doc_freq * rate))).otherwise(0)
        for count, rate in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    candidates = (
        word_terms.groupBy("term")
        .agg(F.sum(doc_freq).alias("uses"), F.sum(toxic_freq).alias("toxic"))
        .filter(
            (doc_freq >= _MIN_DOC_FREQUENCY)
            & (toxic_freq >= max(_MIN_TOXIC_SHARE, base_rate) * doc_freq)
            & (llr >= math.log(num_tests))
        )
        .select(
            "term",
            llr,
            F.log(
                (toxic_freq + 0.5)
                / (doc_freq - toxic_freq + 0.5)
                * (1 - base_rate)
                / base_rate
            ),
        )
    )
    weights = _prune_redundant_terms(candidates.collect())
    benign_words = word_terms.filter(
        F.col("term").isin(list(weights)) & (2 * toxic_freq < doc_freq)
    )
    return Lexicon(
        weights, sorted(row.word for row in benign_words.select("word").collect())
    )


def _prune_redundant_terms(
    candidates: list[tuple[str, float, float]],
) -> dict[str, float]:
    """Among overlapping terms, keep the one with the highest log-likelihood ratio; ties go to the most specific."""
    weights: dict[str, float] = {}
    covered_stems: set[str] = set()
    for term, _, weight in sorted(
        candidates, key=lambda c: (-c[1], c[0].endswith("*"), -len(c[0]), c[0])
    ):
        stems = {term.rstrip("*")[:n] + "*" for n in _STEM_LENGTHS}
        if term not in covered_stems and not stems & weights.keys():
            weights[term] = weight
            covered_stems |= stems
    return weights
