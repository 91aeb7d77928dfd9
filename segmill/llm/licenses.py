"""License notice detection using only DataFrame operations.

Texts are split into sliding windows of word shingles. MinHash LSH retrieves candidate templates for each window,
and a match is confirmed if the window contains enough of the template's shingles. Templates of similar length
share a window size, and each size uses enough bands for its lowest-similarity match to collide with probability
at least ``1 - miss_probability``. Windows with too few template shingles to match are pruned before MinHashing.
Only the templates are broadcast, and only matches are shuffled.

Matching ignores case, punctuation and line breaks. Texts are never truncated; null and empty texts match
nothing. Rows with the same ``doc_id``, including null, are reported as one document. Empty input produces empty
output, and other columns are ignored.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.llm.columns import (
    typed_literal,
    create_literal_table,
    eval_once,
    coalesce_empty,
)
from segmill.llm.license_notices import NOTICES, Notice

SHINGLE_WORDS = 3

# A notice is guaranteed to fit in one window if inserted words lengthen it by no more than this factor.
_WINDOW_SCALE_FACTOR = 1.25
_BAND_ROWS = 2


@dataclass(frozen=True)
class WindowSize:
    """Sliding window settings: ``width`` and ``stride`` in shingles. A match needs ``least`` template shingles."""

    width: int
    stride: int
    least: int
    bands: int

    @classmethod
    def for_templates(
        cls,
        shingle_counts: Sequence[tuple[int, int]],
        percent: int,
        miss_probability: float,
    ) -> "WindowSize":
        """Compute window settings from each template's ``(total, distinct)`` shingle counts."""
        span = math.ceil(
            _WINDOW_SCALE_FACTOR * max(length for length, _ in shingle_counts)
        )
        stride = math.ceil(span / 2)
        width = span + stride - 1
        min_overlaps = {
            distinct: -(-percent * distinct // 100) for _, distinct in shingle_counts
        }
        min_jaccard = min(
            overlap / (width + distinct - overlap)
            for distinct, overlap in min_overlaps.items()
        )
        bands = math.ceil(
            math.log(miss_probability) / math.log1p(-(min_jaccard**_BAND_ROWS))
        )
        return cls(width, stride, min(min_overlaps.values()), bands)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    percent: int = 80,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return one row per document and license where the document contains at least ``percent`` of a notice.

    Columns: ``doc_id``, ``license``, ``terms``, the highest ``containment`` (0 to 1), and ``first_word``, the
    zero-based word offset of that match. Ties are broken by the earliest offset.
    """
    if not notices or not 0 < percent <= 100:
        raise ValueError("give at least one notice, and a percent from 1 to 100")
    spark = docs.sparkSession
    rows = [
        {"template": template_id, **asdict(notice)}
        for template_id, notice in enumerate(notices)
    ]
    templates = create_literal_table(
        spark, rows, "template: int, license: string, terms: string, text: string"
    ).select(
        "template", "license", "terms", _hash_shingles(F.col("text")).alias("wanted")
    )
    shingles_by_id = dict(templates.select("template", "wanted").collect())
    if not all(shingles_by_id.values()):
        raise ValueError(f"every notice needs at least {SHINGLE_WORDS} words")
    window_sizes = _compute_window_sizes(shingles_by_id, percent, miss_probability)

    templates = templates.withColumn("wanted", F.array_distinct("wanted"))
    settings = [
        {"template": template_id, **asdict(size)}
        for template_id, size in window_sizes.items()
    ]
    buckets = templates.join(
        create_literal_table(spark, settings, "template: int, width: int, bands: int"),
        "template",
    )
    buckets = buckets.select(
        "template", F.explode(_lsh_buckets(F.col("wanted"))).alias("bucket")
    )

    template_shingles = sorted(
        {shingle for shingles in shingles_by_id.values() for shingle in shingles}
    )
    sizes = sorted(set(window_sizes.values()), key=lambda size: size.width)
    windows = docs.select(
        "doc_id",
        F.inline(
            eval_once(
                _hash_shingles(coalesce_empty("text")),
                lambda s: _candidate_windows(s, sizes, template_shingles),
            )
        ),
    )
    overlap = F.array_intersect("shingles", "wanted")
    matches = (
        windows.select(
            "doc_id",
            "start",
            "shingles",
            F.explode(_lsh_buckets(F.col("shingles"))).alias("bucket"),
        )
        .join(F.broadcast(buckets), "bucket")
        .join(F.broadcast(templates), "template")
        .filter(100 * F.size(overlap) >= percent * F.size("wanted"))
        .withColumn("containment", F.size(overlap) / F.size("wanted"))
        .withColumn(
            "first_word", F.col("start") + F.array_position("shingles", overlap[0]) - 1
        )
    )
    return matches.groupBy("doc_id", "license", "terms").agg(
        F.max("containment").alias("containment"),
        F.min_by("first_word", F.struct(-F.col("containment"), "first_word")).alias(
            "first_word"
        ),
    )


def _compute_window_sizes(
    shingles_by_id: dict[int, list[int]], percent: int, miss_probability: float
) -> dict[int, WindowSize]:
    """Return each template's window size. Templates whose shingle counts have the same bit length share a size."""
    window_sizes = {}
    sorted_ids = sorted(
        shingles_by_id, key=lambda template_id: len(shingles_by_id[template_id])
    )
    for _, group in groupby(
        sorted_ids,
        key=lambda template_id: len(shingles_by_id[template_id]).bit_length(),
    ):
        counts = {
            template_id: (
                len(shingles_by_id[template_id]),
                len(set(shingles_by_id[template_id])),
            )
            for template_id in group
        }
        window_sizes |= dict.fromkeys(
            counts,
            WindowSize.for_templates(list(counts.values()), percent, miss_probability),
        )
    return window_sizes


def _hash_shingles(text: Column) -> Column:
    """Return the 64-bit hash of each shingle of ``SHINGLE_WORDS`` words, in text order."""

    def hash_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
        hashes = F.transform(
            starts,
            lambda i: F.xxhash64(
                *(words[i + offset] for offset in range(SHINGLE_WORDS))
            ),
        )
        return F.when(F.size(words) >= SHINGLE_WORDS, hashes).otherwise(F.array())

    return eval_once(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), hash_ngrams
    )


def _candidate_windows(
    shingles: Column, sizes: Sequence[WindowSize], template_shingles: list[int]
) -> Column:
    """Return the windows of each size that contain enough ``template_shingles`` for a match to be possible."""

    def build_windows_for_size(size: Column, hits: Column) -> Column:
        def get_window_starts(hit: Column) -> Column:
            min_start = F.greatest(hit - size["width"] + 1, F.lit(0))
            return F.sequence(hit - hit % size["stride"], min_start, -size["stride"])

        def build_window(start: Column) -> Column:
            window_shingles = F.slice(shingles, start + 1, size["width"]).alias(
                "shingles"
            )
            return F.struct(
                size["width"].alias("width"),
                size["bands"].alias("bands"),
                start.alias("start"),
                window_shingles,
            )

        def filter_by_min_hits(starts: Column) -> Column:
            # The array is sorted, and each start offset appears once per hit in its window.
            return F.array_distinct(
                F.filter(
                    starts,
                    lambda start, i: start == F.get(starts, i + size["least"] - 1),
                )
            )

        return F.transform(
            eval_once(
                F.sort_array(F.flatten(F.transform(hits, get_window_starts))),
                filter_by_min_hits,
            ),
            build_window,
        )

    settings = typed_literal(
        list(map(asdict, sizes)),
        "array<struct<width: int, stride: int, least: int, bands: int>>",
    )
    hit_positions = F.array_compact(
        F.transform(
            shingles, lambda shingle, i: F.when(shingle.isin(template_shingles), i)
        )
    )
    return eval_once(
        hit_positions,
        lambda hits: F.flatten(
            F.transform(settings, lambda size: build_windows_for_size(size, hits))
        ),
    )


def _lsh_buckets(shingles: Column) -> Column:
    """Return the MinHash LSH bucket for each band, using the row's ``width`` and ``bands`` columns."""

    def compute_minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                shingles, lambda shingle: F.xxhash64(band * _BAND_ROWS + row, shingle)
            )
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            "width", band, *(compute_minhash(band, row) for row in range(_BAND_ROWS))
        )

    return F.transform(F.sequence(F.lit(1), "bands"), hash_band)
