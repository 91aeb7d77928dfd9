"""Weighted mixing of potentially overlapping data sources.

Word counts are aggregated by membership pattern, the set of sources a document belongs to. A min-cost flow
allocates each pattern's words to the source quotas (see ``quotas``). Each pattern's documents are then sampled in
a seeded order, over repeated passes, until its allocation is met. This reduces to one cutoff per route, so a
document's copy count follows from its hash and no text is shuffled. Only one row per pattern is collected.

Documents are never split, so a route deviates from its allocation by at most one document. Null is treated as a
separate source. Documents with no words or an empty source list are never selected. Rows with the same ``doc_id``
and text are counted individually but selected together; null ids get no special handling. Empty input produces an
empty mix, and other columns do not affect selection.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.llm.columns import WORD_PATTERN, coalesce_empty, word_count
from segmill.llm.quotas import Source, compute_capped_targets, route_words
from segmill.sources.scratch import materialize, create_local_relation

Weights = Mapping[Source, float]

# "draw" is a 62-bit hash whose top 14 bits are the bucket id. Only buckets that contain a cutoff are sorted.
_BUCKET_SHIFT = 48


@dataclass(frozen=True)
class MixPlan:
    """The result of planning a data mix.

    ``quotas``: one row per ``source``, with ``source_size``, ``target`` and the allocated word count (``routed``).
    The allocation falls short of the target only when sources compete for the same documents.
    ``selection``: one row per document, with ``doc_id``, ``sources``, ``size``, ``copies``, the selected word count
    (``taken``) and the source each copy is attributed to (``credited``).
    ``documents``: the input rows with all columns, repeated once per selected copy.
    """

    quotas: DataFrame
    selection: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget_share: float = 1.0,
    max_repeats: int = 3,
    source: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, with at most ``max_repeats`` copies per document.

    The ``source`` column holds a name or an array of names. If ``weights`` is callable, it receives the sources
    found in the data, sorted by code point with null last. Sources without a weight get no allocation.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats must be at least 1"
        )
    spark = docs.sparkSession
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        _source_pattern(docs, source).alias("pattern"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2).alias(
            "draw"
        ),
    )
    doc_sizes = materialize(
        keyed_docs.select(
            "row.doc_id", "pattern", "draw", word_count("row.text").alias("size")
        )
    )
    pattern_sizes = sorted(doc_sizes.groupBy("pattern").agg(F.sum("size")).collect())
    patterns = {key: tuple(json.loads(key)) for key, _ in pattern_sizes}

    source_sizes: Counter[Source] = Counter()
    for key, size in pattern_sizes:
        source_sizes.update(dict.fromkeys(patterns[key], size))
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("weights must not be negative")
    targets = compute_capped_targets(
        {name: source_weights.get(name, 0) for name in names},
        {name: max_repeats * source_sizes[name] for name in names},
        budget_share * sum(size for _, size in pattern_sizes),
    )
    flow = route_words(
        {patterns[key]: size for key, size in pattern_sizes},
        {name: round(targets[name]) for name in names},
        max_repeats,
    )

    route_ends = []
    for key, size in pattern_sizes:
        cumulative_words = 0
        for name in patterns[key]:
            cumulative_words += flow[name][patterns[key]]
            route_ends.append(
                (len(route_ends), key, name, *divmod(cumulative_words, size or 1))
            )
    routes = _add_route_cutoffs(
        create_local_relation(
            spark,
            route_ends,
            "route long, pattern string, source string, passes long, rest long",
        ),
        doc_sizes,
    )
    quotas = [
        (name, source_sizes[name], targets[name], flow[name].total()) for name in names
    ]
    return MixPlan(
        create_local_relation(
            spark, quotas, "source string, source_size long, target double, routed long"
        ),
        _attribute_copies_to_sources(doc_sizes, routes, F.col("size") > 0).select(
            "doc_id",
            F.from_json("pattern", "array<string>").alias("sources"),
            "size",
            F.size("credited").alias("copies"),
            (F.size("credited") * F.col("size")).alias("taken"),
            "credited",
        ),
        _attribute_copies_to_sources(
            keyed_docs, routes, coalesce_empty("row.text").rlike(WORD_PATTERN)
        )
        .select("row", F.explode("credited"))
        .select("row.*"),
    )


def _source_pattern(docs: DataFrame, source: str) -> Column:
    """Return the document's distinct sources as a sorted JSON array."""
    names = (
        F.col(source)
        if dict(docs.dtypes)[source].startswith("array")
        else F.array(source)
    )
    names = F.coalesce(names.cast("array<string>"), F.array(F.lit(None).cast("string")))
    return F.to_json(F.sort_array(F.array_distinct(names)))


def _add_route_cutoffs(route_ends: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Return one row per pattern with its ``routes``, each ending at hash cutoff ``cut`` after ``passes`` full passes.

    The cutoff is where the pattern's cumulative word count is closest to ``rest``, the remainder after full passes.
    """
    bucketed = doc_sizes.withColumn("bucket", F.shiftright("draw", _BUCKET_SHIFT))
    pattern_window = Window.partitionBy("pattern").orderBy("bucket")
    cutoff_buckets = (
        bucketed.groupBy("pattern", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(pattern_window) - F.col("words"))
        .join(route_ends, "pattern")
        .filter(
            F.col("rest").between(F.col("before"), F.col("before") + F.col("words") - 1)
        )
        .select(
            "pattern",
            "bucket",
            "route",
            (F.col("rest") - F.col("before")).alias("missing"),
        )
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("route").orderBy("draw"))
        - F.col("words") / 2
    )
    prev_bucket_end = F.shiftleft("bucket", _BUCKET_SHIFT) - 1
    cutoffs = (
        bucketed.join(materialize(cutoff_buckets), ["pattern", "bucket"])
        .groupBy("route", "bucket", "missing", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "cut",
            F.when(midpoint < F.col("missing"), F.col("draw")).otherwise(
                prev_bucket_end
            ),
        )
        .groupBy("route")
        .agg(F.max("cut").alias("cut"))
    )
    routes = F.sort_array(F.collect_list(F.struct("route", "source", "passes", "cut")))
    return materialize(
        route_ends.join(cutoffs, "route").groupBy("pattern").agg(routes.alias("routes"))
    )


def _attribute_copies_to_sources(
    docs: DataFrame, routes: DataFrame, has_words: Column
) -> DataFrame:
    """Add a ``credited`` column listing the source that each copy of the row is attributed to."""

    def count_cumulative_copies(route: Column) -> Column:
        return F.coalesce(
            route["passes"] + (F.col("draw") <= route["cut"]).cast("int"), F.lit(0)
        ).cast("int")

    def repeat_source(route: Column, index: Column) -> Column:
        return F.array_repeat(
            route["source"],
            count_cumulative_copies(route)
            - count_cumulative_copies(F.get("routes", index - 1)),
        )

    attributed_sources = F.when(
        has_words, F.flatten(F.transform("routes", repeat_source))
    )
    return docs.join(routes, "pattern", "left").withColumn(
        "credited", F.coalesce(attributed_sources, F.array())
    )
