"""Best-fit bin packing of token pieces into training sequences, with large-item matching.

At most two pieces longer than a third of the capacity fit in one sequence, so those are paired first: the largest
with the largest that fits in the remaining space. The smaller pieces are then packed best-fit decreasing.

Pieces are hash-partitioned into shards regardless of source, and each shard is packed independently. A shard
holds thousands of sequences, so sharding wastes well under 0.1% of the space.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmill.llm.batches import small_batches
from segmill.sources.scratch import materialize

SHARD_TOKENS = 2**24

# Per-piece overhead in a task, measured in tokens. It limits the row count of shards of very short pieces.
_PIECE_OVERHEAD = 64


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and its ``offset`` in that sequence.

    Every row, including duplicates, is placed exactly once, and sequences have no gaps. Ties are broken by a hash
    of the row. Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved. Empty
    input gives an empty result. Raises ``ValueError`` if a length is null, below 1 or above the capacity.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hash_columns = [f"`{name}`" for name, dtype in pieces.dtypes if "map<" not in dtype]
    with small_batches(pieces.sparkSession):
        staged = materialize(
            pieces.select(
                F.struct("*").alias("row"),
                "length",
                F.xxhash64(*hash_columns).alias("draw"),
            )
        )
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    total_size, n_invalid = staged.agg(
        F.sum(F.col("length") + _PIECE_OVERHEAD), F.count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")
    n_shards = math.ceil((total_size or 1) / shard_tokens)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        sequences, offsets = zip(*place(shard["length"].to_pylist(), capacity))
        shard_id = key[0].as_py()
        sequence_ids = [shard_id + n_shards * sequence for sequence in sequences]
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Salt with the row index in the materialized file: it spreads duplicate rows and is stable across task retries.
    sharded = staged.withColumn(
        "shard", F.pmod(F.xxhash64("draw", "_metadata.row_index"), F.lit(n_shards))
    )
    schema = (
        StructType([staged.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", "sequence_id", "offset")
    )


def pack_token_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack token pieces with ``pack_pieces``, moving ``ids`` to the last column.

    Packing only needs the lengths, so the token ids are materialized and joined back on their digest. This avoids
    loading a whole shard's token ids into a Python worker.
    """
    with small_batches(pieces.sparkSession):
        staged = materialize(
            pieces.withColumn("ids_sha256", F.unhex(F.sha2("ids", 256)))
        )
    ids_by_digest = staged.select("ids_sha256", "ids").dropDuplicates(["ids_sha256"])
    return (
        pack_pieces(staged.drop("ids"), capacity)
        .join(ids_by_digest, "ids_sha256")
        .drop("ids_sha256")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``length``, ``ids`` and ``pieces`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )


def place(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the sequence and offset assigned to each item. ``lengths`` must be in descending order."""
    placements: dict[int, tuple[int, int]] = {}
    sequence_lengths: list[int] = []

    def assign_item(item: int, sequence: int | None) -> int:
        if sequence is None:
            sequence = len(sequence_lengths)
            sequence_lengths.append(0)
        placements[item] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[item]
        return sequence

    n_large = sum(3 * length > capacity for length in lengths)
    unmatched, free_space = _SizeIndex(), _SizeIndex()
    for item in range(n_large):
        unmatched.add(lengths[item], item)
    while (item := unmatched.pop_at_most(capacity)) is not None:
        sequence = assign_item(item, None)
        if (paired_item := unmatched.pop_at_most(capacity - lengths[item])) is not None:
            assign_item(paired_item, sequence)
        free_space.add(capacity - sequence_lengths[sequence], sequence)
    for item in range(n_large, len(lengths)):
        sequence = assign_item(item, free_space.pop_at_least(lengths[item]))
        free_space.add(capacity - sequence_lengths[sequence], sequence)
    return [placements[item] for item in range(len(lengths))]


class _SizeIndex:
    """A sorted multimap from sizes to integer entries that supports popping by nearest size."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._entries: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, entry: int) -> None:
        if not self._entries[size]:
            insort(self._sizes, size)
        self._entries[size].append(entry)

    def pop_at_most(self, size: int) -> int | None:
        return self._pop(bisect_right(self._sizes, size) - 1)

    def pop_at_least(self, size: int) -> int | None:
        return self._pop(bisect_left(self._sizes, size))

    def _pop(self, position: int) -> int | None:
        if not 0 <= position < len(self._sizes):
            return None
        entries = self._entries[self._sizes[position]]
        if len(entries) == 1:
            del self._sizes[position]
        return entries.pop()
