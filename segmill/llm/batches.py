"""Vectorised helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20

_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length numeric lists in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers that avalanches every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes to bound a task's memory use.

    Individual texts are never split. Nulls become empty strings.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    bounds = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end].fill_null("")
    if len(bounds) > 2:
        release_memory()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size for jobs run in this context, unless the session already sets it.

    Spark's default is 64 MB, and several copies of a batch are held during transfer. Texts are never split.
    """
    if spark.conf.get(_BATCH_SIZE_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SIZE_CONF_KEY, _BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SIZE_CONF_KEY)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # PyArrow releases the current pool regardless of which one is called, so switch to the system pool first.
    with shared_heap():
        pa.system_memory_pool().release_unused()


@contextmanager
def shared_heap() -> Iterator[None]:
    """Temporarily make Arrow allocate from the C heap, like NumPy, so each can reuse memory freed by the other."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def make_text_udf(
    slice_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF of SQL type ``return_type`` from a function that returns one value per text in a slice."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [slice_fn(text_slice) for text_slice in text_slices(texts)]
        )

    return F.arrow_udf(process_batch, return_type)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. Texts must not be null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and return a 64-bit hash per word, grouped by text."""
    words = pc.ascii_split_whitespace(texts)
    word_bytes = to_utf8_bytes(words.flatten())
    is_nonempty = word_bytes.sizes > 0
    offsets = sizes_to_offsets(is_nonempty)[words.offsets.to_numpy()]
    starts = word_bytes.offsets[:-1][is_nonempty]
    lengths = word_bytes.sizes[is_nonempty]

    # Read each word in 8-byte chunks through a strided view with a uint64 starting at every byte offset.
    padded = np.concatenate((word_bytes.values, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * ragged_arange(chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = splitmix64_mix(
        splitmix64_mix(chunks) + remaining_bytes.astype(np.uint64)
    )
    return RaggedArray(
        offsets, np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1])
    )
