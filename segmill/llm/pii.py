"""PII detection and redaction by gradient boosting over candidate spans, using only DataFrame operations.

High-recall generators produce overlapping candidate spans (see ``pii_candidates``). Well-formed email addresses,
IPv4 addresses, card numbers and international phone numbers are marked ``certain`` and always accepted. Boosted
trees score the other candidates on format and context, and those whose calibrated probability reaches their kind's
threshold are accepted too. All processing is per row, so there is no shuffle.

Spans depend only on the full text, so duplicate rows give identical results and other columns are ignored. Null
and empty texts have no spans. Among candidates with the same offsets, the most probable is kept, with ties broken
by the order of ``PII_KINDS``. Empty input gives an empty result.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true
from segmill.llm.boosting import BoostedTrees
from segmill.llm.columns import typed_literal, eval_once, coalesce_empty, prefix_scan
from segmill.llm.fitting import Calibration
from segmill.llm.pii_candidates import PII_KINDS, find_candidate_spans

MAX_TRAINING_CANDIDATES = 50_000


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        false_positive_cost: float = 2.0,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> "PiiModel":
        """Train on at most ``max_candidates`` candidates from texts with labelled ``spans`` (``start``, ``end``).

        Candidates that cover only part of a span are excluded. Two thirds of the others train the trees. The
        rest are held out to calibrate them and select each kind's threshold: the probability, at least 0.5, that
        minimises the total error cost, where a false negative costs 1.
        """
        candidates = examples.select(
            "text", "spans", F.inline(find_candidate_spans(coalesce_empty("text")))
        ).filter(~F.col("certain"))
        start, end = F.col("start"), F.col("end")
        covers = is_true(
            F.exists(
                "spans", lambda span: (start <= span["start"]) & (span["end"] <= end)
            )
        )
        overlaps = is_true(
            F.exists(
                "spans", lambda span: (span["start"] < end) & (start < span["end"])
            )
        )
        labelled = candidates.filter(covers | ~overlaps).select(
            F.xxhash64("text").alias("draw"), "kind", "features", covers.alias("label")
        )
        rows = labelled.orderBy(labelled.columns).limit(max_candidates).collect()
        if len({(row.draw % 3 == 0, row.label) for row in rows}) < 4:
            raise ValueError(
                "the examples hold too few candidates that are personal, or too few that are not"
            )
        text_hashes, kinds, features, labels = map(np.array, zip(*rows))
        is_holdout = text_hashes % 3 == 0
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins, kinds, labels = (
            trees.margins(features[is_holdout]),
            kinds[is_holdout],
            labels[is_holdout],
        )
        calibration = Calibration.fit(margins, labels, ridge=1.0)
        probs = calibration(margins)
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], false_positive_cost
            )
            for kind in PII_KINDS
        }
        return cls(trees, calibration, thresholds)

    def spans(self, text: Column | str = "text") -> Column:
        """Return the PII spans in a text, sorted by start offset and then in ``PII_KINDS`` order.

        Fields: ``kind``, ``start`` and ``end`` in code points, ``certain`` and ``probability``. A model-scored span
        contained in another span is dropped.
        """
        kinds = typed_literal(PII_KINDS, "array<string>")
        thresholds = typed_literal(dict(self.thresholds), "map<string, double>")

        def score_span(span: Column) -> Column:
            log_odds = (
                self.calibration.slope * self.trees.margin(span["features"])
                + self.calibration.intercept
            )
            probability = F.when(span["certain"], 1.0).otherwise(
                1 / (1 + F.exp(-log_odds))
            )
            fields = (
                span[name].alias(name) for name in ("kind", "start", "end", "certain")
            )
            return F.struct(*fields, probability.alias("probability"))

        def build_sort_key(span: Column) -> Column:
            kind_rank = F.array_position(kinds, span["kind"])
            return F.struct(
                span["start"],
                -span["end"],
                ~span["certain"],
                -span["probability"],
                kind_rank,
            )

        def drop_nested_spans(sorted_spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    sorted_spans,
                    lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
                )

            return eval_once(_running_max_end(sorted_spans), filter_spans)

        scored = F.transform(find_candidate_spans(coalesce_empty(text)), score_span)
        accepted = F.filter(
            scored, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        selected = eval_once(_sort_by_key(accepted, build_sort_key), drop_nested_spans)
        return _sort_by_key(
            selected,
            lambda span: F.struct(span["start"], F.array_position(kinds, span["kind"])),
        )


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans merge into the first."""

    def replace_spans(
        pii_spans: Column, characters: Column, max_ends: Column
    ) -> Column:
        def get_substring(start: Column, end: Column) -> Column:
            # Index the characters individually, because a slice would copy the whole array each time.
            positions = F.sequence(start, F.greatest(start, end - 1))
            return F.array_join(
                F.transform(
                    positions,
                    lambda position: F.when(position < end, characters[position]),
                ),
                "",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                get_substring(max_ends[i], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = get_substring(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(pii_spans, redact_segment), ""), suffix
        )

    def redact_text(pii_spans: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            _running_max_end(pii_spans).alias("reach"),
        )
        redacted = eval_once(
            inputs,
            lambda fields: replace_spans(
                pii_spans, fields["characters"], fields["reach"]
            ),
        )
        return F.coalesce(F.when(F.size(pii_spans) > 0, redacted), text)

    return eval_once(spans, redact_text)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _sort_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    keyed = F.transform(
        values, lambda value: F.struct(key(value).alias("key"), value.alias("value"))
    )
    return F.sort_array(keyed)["value"]


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, false_positive_cost: float
) -> float:
    thresholds = np.arange(50, 100) / 100
    predictions = probs >= thresholds[:, None]
    costs = false_positive_cost * (predictions & ~labels).sum(axis=1) + (
        ~predictions & labels
    ).sum(axis=1)
    return float(thresholds[costs.argmin()])
