"""Document quality scoring with a line-level conditional random field (CRF).

The CRF labels each line good or bad using surface features of that line and its two neighbours. A document's
score is the calibrated, length-weighted mean of its lines' forward-backward marginals. The features are
vocabulary-independent, so one model works for all languages that delimit their words.

The score depends only on the full text, so duplicate rows get the same score and other columns are ignored. Null,
empty and blank texts have no good lines and score 0. An empty table produces an empty result.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from segmill.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    splitmix64_mix,
    to_utf8_bytes,
    make_text_udf,
    hash_words,
)
from segmill.llm.crf import ChainCRF, ChainLayout
from segmill.llm.fitting import (
    Calibration,
    sample_labelled_docs,
    fit_logistic_regression,
)

MAX_TRAINING_ROWS = 8000

# Byte classes: uppercase, digits, punctuation, whitespace, other ASCII symbols, and letters. A non-ASCII
# character is counted as a letter via its UTF-8 leading byte.
_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PUNCTUATION.encode(),
    string.whitespace.encode(),
    bytes(ord(symbol) for symbol in string.punctuation if symbol not in _PUNCTUATION),
    string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(_BYTE_CLASSES) if byte in members),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
# Each line is represented by its length followed by this many features.
_NUM_LINE_FEATURES = 12


@dataclass(frozen=True)
class QualityModel:
    field: ChainCRF
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityModel":
        """Fit the model on the line features of at most ``max_rows`` labelled documents.

        Labels are per document, but a bad document can contain good lines. A line-level classifier is therefore
        fitted to the document labels first, and lines of bad documents that it predicts as good are relabelled
        for CRF training. If the sample lacks either class, return a constant model that passes all non-blank text.
        """

        def serialize_features(texts: pa.Array) -> pa.Array:
            line_counts, features = extract_line_features(texts)
            return pa.array(
                [
                    doc.tobytes()
                    for doc in RaggedArray(
                        sizes_to_offsets(line_counts), features
                    ).lists()
                ],
                pa.binary(),
            )

        sample = sample_labelled_docs(docs, labels, label, max_rows)
        sample = sample.select(
            "doc_id", "label", make_text_udf(serialize_features, "binary")("text")
        )
        rows = [
            (doc_label, np.frombuffer(data, np.float32))
            for _, doc_label, data in sorted(sample.collect())
            if data
        ]
        doc_labels = np.array([doc_label for doc_label, _ in rows])
        if len(set(doc_labels)) < 2:
            return cls(
                ChainCRF(np.zeros(3 * _NUM_LINE_FEATURES + 3), np.zeros((2, 2))),
                Calibration(0.0, 1.0),
            )

        features = np.concatenate([doc_features for _, doc_features in rows]).reshape(
            -1, 1 + _NUM_LINE_FEATURES
        )
        chains = ChainLayout(
            np.array(
                [len(doc_features) // features.shape[1] for _, doc_features in rows]
            )
        )
        line_labels = doc_labels[chains.owners]
        design_matrix = np.column_stack((features[:, 1:], np.ones(len(features))))
        line_weights = features[:, 0] / chains.totals(features[:, 0])[chains.owners]
        predicted_good = (
            design_matrix
            @ fit_logistic_regression(
                design_matrix, line_labels, line_weights, ridge=0.01
            )
            > 0
        )
        crf = ChainCRF.fit(
            _add_context_features(features, chains),
            line_labels | predicted_good,
            chains,
        )
        return cls(
            crf,
            Calibration.fit(_good_text_fractions(crf, features, chains), doc_labels),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that the text is of good quality."""
        crf, calibration = self.field, self.calibration

        def score_batch(texts: pa.Array) -> pa.Array:
            line_counts, features = extract_line_features(texts)
            return pa.array(
                np.where(
                    line_counts > 0,
                    calibration(
                        _good_text_fractions(crf, features, ChainLayout(line_counts))
                    ),
                    0.0,
                )
            )

        return make_text_udf(score_batch, "double")(text)

    def line_marginals(self, text: Column | str = "text") -> Column:
        """Return the probability that each non-blank line is good."""
        crf = self.field

        def compute_marginals(texts: pa.Array) -> pa.Array:
            line_counts, features = extract_line_features(texts)
            chains = ChainLayout(line_counts)
            marginals = crf.marginals(_add_context_features(features, chains), chains)
            return pa.ListArray.from_arrays(
                sizes_to_offsets(line_counts).astype(np.int32), marginals
            )

        return make_text_udf(compute_marginals, "array<double>")(text)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-blank line count per text, and a matrix with each such line's length and features."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_blank)

    line_bytes = to_utf8_bytes(lines)
    words = hash_words(lines)
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        line_bytes.owners * num_classes + _CLASS_OF_BYTE[line_bytes.values],
        minlength=len(lines) * num_classes,
    )
    lengths = pc.utf8_length(lines).to_numpy()
    class_ratios = class_counts.reshape(-1, num_classes)[:, :5] / lengths[:, None]

    line_indices = words.owners
    has_previous = line_indices[1:] == line_indices[:-1]
    repeated_word_lines = line_indices[1:][
        has_previous & (words.values[1:] == words.values[:-1])
    ]
    bigrams = (
        splitmix64_mix(words.values[:-1]) + words.values[1:] >> np.uint64(32)
    ).astype(np.int64)
    bigrams = np.sort((line_indices[1:] << 32 | bigrams)[has_previous])
    repeated_bigram_lines = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32

    # Scale the ratios so that all features have a similar spread, as the shared ridge penalty assumes.
    features = np.column_stack(
        (
            lengths,
            5 * class_ratios,
            5 * np.bincount(repeated_word_lines, minlength=len(lines)) / words.sizes,
            5 * np.bincount(repeated_bigram_lines, minlength=len(lines)) / words.sizes,
            np.log(lengths / words.sizes / 6),
            np.log(words.sizes / 20) / 2,
            1 / words.sizes,
            np.isin(line_bytes.values[line_bytes.offsets[1:] - 1], list(b'.?"')),
            np.isin(
                line_bytes.values[line_bytes.offsets[:-1]],
                list(string.ascii_lowercase.encode()),
            ),
        )
    )
    return np.diff(
        sizes_to_offsets(is_non_blank)[split_texts.offsets.to_numpy()]
    ), features.astype(np.float32)


def _add_context_features(features: np.ndarray, chains: ChainLayout) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines in the same document."""
    current = features[:, 1:]
    previous = np.roll(current, 1, axis=0) * ~chains.is_first[:, None]
    following = np.roll(current, -1, axis=0) * ~chains.is_last[:, None]
    return np.column_stack(
        (
            current,
            previous,
            following,
            chains.is_first,
            chains.is_last,
            np.ones(len(current)),
        )
    )


def _good_text_fractions(
    crf: ChainCRF, features: np.ndarray, chains: ChainLayout
) -> np.ndarray:
    marginals = crf.marginals(_add_context_features(features, chains), chains)
    return chains.totals(features[:, 0] * marginals) / np.maximum(
        chains.totals(features[:, 0]), 1
    )
