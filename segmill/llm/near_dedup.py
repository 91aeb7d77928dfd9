"""Near-duplicate detection with banded one-permutation MinHash and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated.
2. Each LSH bucket becomes a star graph around its smallest id, the hub, so a bucket of size n needs n edges.
3. Each star is joined to its texts and its edges are verified on the full shingle sets. Leaves that don't match
   the hub are compared with the other leaves, so no match within a bucket is missed.
   A star too large for one task is split into blocks, each with a copy of the hub.
4. Connected components are computed from the verified edges.
5. Leaves of a split star that are still in different components are compared unless an exact filter rules out a
   match. A large group of near-duplicates is already one component by then, so it is not compared with itself again.

Null, empty and blank texts have no shingles and never match. Texts are never truncated. Rows that share a
``doc_id`` count as one document, and rows with a null ``doc_id`` never match and are retained. Empty input
gives an empty result, and other columns are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.llm.batches import small_batches, text_slices
from segmill.llm.columns import WORD_PATTERN
from segmill.llm.components import find_component_roots
from segmill.llm.minhash import MinHash, build_shingle_sets
from segmill.operators.joins import lookup_join, prefilter_by_keys
from segmill.sources.scratch import materialize

BLOCK_SHINGLES = 2**19

# Per-document overhead in a task, measured in shingles. It limits the row count of blocks of very short texts.
_ROW_OVERHEAD = 64


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with small_batches(docs.sparkSession):
        sketches = materialize(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sketches = materialize(
        valid_sketches.groupBy("fingerprint", "n_shingles", "buckets").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    representatives = unique_sketches.filter(F.col("copies") > 1).select(
        "fingerprint", "node"
    )
    exact_duplicates = lookup_join(
        valid_sketches.select("doc_id", "fingerprint"), representatives, ["fingerprint"]
    )
    verified = materialize(
        _verify_within_blocks(
            _build_star_blocks(unique_sketches, block_shingles), texts, minhash
        )
    )
    roots = find_component_roots(
        exact_duplicates.select("doc_id", "node").union(verified.select("node", "root"))
    )
    split_stars = verified.filter("split")
    if not split_stars.filter(F.col("root") != F.col("hub")).isEmpty():
        leaves = (
            split_stars.filter(F.col("node") != F.col("hub"))
            .drop("root")
            .join(roots, "node", "left")
        )
        leaves = materialize(leaves.withColumn("root", F.coalesce("root", "node")))
        cross_block_edges = materialize(
            _verify_across_blocks(leaves, minhash, block_shingles)
        )
        roots = (
            roots
            if cross_block_edges.isEmpty()
            else find_component_roots(roots.union(cross_block_edges))
        )

    return sketches.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per component, the one with the smallest ``doc_id``, with all columns unchanged."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .filter(F.col("doc_id").isNotNull() & (~F.col("kept") | (F.col("count") > 1)))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        canonical_row = F.min_by("row", F.xxhash64("row.text"))
        deduplicated = deduplicated.union(
            rows.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(canonical_row)
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in text_slices(batch["text"]):
                sets = build_shingle_sets(chunk, minhash.shingle_words)
                bucket_offsets = (
                    np.arange(len(chunk) + 1, dtype=np.int32) * minhash.bands
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(chunk)),
                        "n_shingles": sets.sizes,
                        "fingerprint": pa.array(
                            map(xxhash.xxh3_128_digest, sets.lists()), pa.binary()
                        ),
                        "buckets": pa.ListArray.from_arrays(
                            bucket_offsets, minhash.buckets(sets).ravel()
                        ),
                    }
                )
                row_offset += len(chunk)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _build_star_blocks(unique_sketches: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each ``hub``'s nodes to blocks. ``split`` marks stars that span multiple blocks."""
    members = unique_sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    hubs = materialize(buckets.filter(F.col("size") > 1).drop("size"))
    candidates = materialize(prefilter_by_keys(members, hubs, ["bucket"]))
    stars = materialize(
        lookup_join(candidates, hubs, ["bucket"])
        .select("hub", "node", "n_shingles")
        .distinct()
    )
    required_blocks = F.least(
        F.ceil(F.sum(F.col("n_shingles") + _ROW_OVERHEAD) / block_shingles),
        F.count("*") - 1,
    )
    large_stars = materialize(
        stars.groupBy("hub")
        .agg(required_blocks.alias("blocks"))
        .filter(F.col("blocks") > 1)
    )

    n_blocks = F.coalesce("blocks", F.lit(1))
    leaf_block = F.array(F.pmod(F.xxhash64("node"), n_blocks))
    block = F.explode(
        F.when(
            F.col("node") == F.col("hub"), F.sequence(F.lit(0), n_blocks - 1)
        ).otherwise(leaf_block)
    )
    return lookup_join(stars, large_stars, ["hub"], "left").select(
        "hub", "node", (n_blocks > 1).alias("split"), block.alias("block")
    )


def _verify_within_blocks(
    blocks: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find each node's ``root`` within its block. Split stars keep their shingles for cross-block verification."""

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        sets = [
            s
            for chunk in text_slices(block["text"])
            for s in build_shingle_sets(chunk, minhash.shingle_words).lists()
        ]
        shingles = witnesses = [None] * len(sets)
        if block["split"][0].as_py():
            hub_shingles = np.concatenate(sets[: np.count_nonzero(nodes == nodes[0])])
            shingles = [s.tobytes() for s in sets]
            witnesses = [
                minhash.witnesses(s, hub_shingles).view(np.int64) for s in sets
            ]
        return (
            block.select(["hub", "block", "split", "node"])
            .append_column("root", pa.array(nodes[minhash.linked_groups(sets)]))
            .append_column("shingles", pa.array(shingles, pa.binary()))
            .append_column("witnesses", pa.array(witnesses, pa.list_(pa.int64())))
        )

    candidate_texts = prefilter_by_keys(
        texts.withColumnRenamed("doc_id", "node"), blocks, ["node"]
    ).distinct()
    blocks_with_text = blocks.join(
        candidate_texts.filter(F.col("text").rlike(WORD_PATTERN)), "node"
    )
    schema = "hub long, block long, split boolean, node long, root long, shingles binary, witnesses array<long>"
    return blocks_with_text.groupBy("hub", "block").applyInArrow(verify_block, schema)


def _verify_across_blocks(
    leaves: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Find edges between the ``root``s of the leaves of split stars. Each task processes at most two blocks.

    Leaves outside their star's largest component are reassigned to separate blocks. For each pair of blocks,
    only leaves that share a witness with a different component are compared.
    """

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        roots = block_pair["root"].to_numpy()
        sets = [
            np.frombuffer(buffer, np.uint64)
            for buffer in block_pair["shingles"].to_pylist()
        ]
        return pa.table({"node": roots, "root": roots[minhash.linked_groups(sets)]})

    root, load = F.col("root"), F.col("load")
    components = leaves.groupBy("hub", root).agg(
        F.sum(F.length("shingles") / 8 + _ROW_OVERHEAD).alias("load")
    )
    stars = components.groupBy("hub").agg(
        F.max_by(root, F.struct(load, root)).alias("largest"),
        F.ceil((F.sum(load) - F.max(load)) / block_shingles).alias("stray_blocks"),
    )
    reassigned_block = -1 - F.pmod(F.xxhash64("node"), "stray_blocks")
    leaf_witnesses = materialize(
        leaves.join(materialize(stars.filter(F.col("stray_blocks") > 0)), "hub")
        .withColumn(
            "block",
            F.when(root == F.col("largest"), F.col("block")).otherwise(
                reassigned_block
            ),
        )
        .select("hub", "block", "node", root, F.explode("witnesses").alias("witness"))
    )
    root_ranges = leaf_witnesses.groupBy(
        "hub", "witness", F.col("block").alias("other")
    ).agg(F.min(root).alias("lowest"), F.max(root).alias("highest"))
    pair_assignments = (
        leaf_witnesses.join(materialize(root_ranges), ["hub", "witness"])
        .filter((root != F.col("lowest")) | (root != F.col("highest")))
        .select(
            "hub",
            "node",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .distinct()
    )
    candidates = pair_assignments.join(
        leaves.select("hub", "node", root, "shingles"), ["hub", "node"]
    )
    return (
        candidates.groupBy("hub", "low", "high")
        .applyInArrow(verify_block_pair, "node long, root long")
        .filter("node != root")
    )
