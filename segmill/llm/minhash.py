"""Shingling and one-permutation MinHash LSH, computed over batches of texts."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmill.llm.batches import (
    RaggedArray,
    ragged_arange,
    sizes_to_offsets,
    splitmix64_mix,
    hash_words,
)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. A text with no words yields none.
    """
    words = hash_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    starts = np.repeat(words.offsets[:-1], shingle_counts) + ragged_arange(
        shingle_counts
    )
    word_counts = np.repeat(words.sizes, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = splitmix64_mix(
            hashes
            + words.values.take(starts + offset, mode="clip") * (offset < word_counts)
        )
    shingles = RaggedArray(sizes_to_offsets(shingle_counts), hashes)
    for doc_shingles in shingles.lists():
        doc_shingles.sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[shingles.offsets[:-1][shingle_counts > 0]] = True
    return RaggedArray(sizes_to_offsets(is_new)[shingles.offsets], hashes[is_new])


@dataclass(frozen=True)
class MinHash:
    """Matches sets of ``shingle_words``-word shingles whose Jaccard similarity is at least ``percent``.

    Uses enough bands of ``band_rows`` bins that a pair exactly at the threshold shares no bucket with
    probability at most ``miss_probability``. The false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be at least 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @property
    def bins(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _probes(self) -> np.ndarray:
        """Densification probe table. Column ``b`` is the pseudorandom probe order of bin ``b``, shared by all sets."""
        seeds = np.arange(1, self.bins**2 + 1, dtype=np.uint64)
        return np.argsort(splitmix64_mix(seeds).reshape(self.bins, self.bins), axis=0)

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature per set, holding its minimum hash in each of ``bins`` equal ranges.

        An empty bin is filled from the first non-empty bin in its probe order (Shrivastava, "Optimal
        Densification for Fast and Accurate Minwise Hashing", 2017).
        """
        bin_ids = (sets.values >> np.uint64(32)).astype(np.int64) * self.bins >> 32
        flat_indices = sets.owners * self.bins + bin_ids
        bin_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        min_hashes = np.zeros((len(sets.sizes), self.bins), np.uint64)
        is_filled = np.zeros(min_hashes.shape, bool)
        min_hashes.ravel()[flat_indices[bin_starts]] = sets.values[bin_starts]
        is_filled.ravel()[flat_indices[bin_starts]] = True
        rows, empty_bins = np.nonzero(~is_filled & (sets.sizes > 0)[:, None])
        for probe in self._probes:
            if not len(rows):
                break
            found = is_filled[rows, probe[empty_bins]]
            min_hashes[rows[found], empty_bins[found]] = min_hashes[
                rows[found], probe[empty_bins[found]]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return min_hashes

    def buckets(self, sets: RaggedArray) -> np.ndarray:
        """Return one row per set with its LSH bucket for each band."""
        bin_hashes = splitmix64_mix(
            self.signatures(sets)
            + splitmix64_mix(np.arange(1, self.bins + 1, dtype=np.uint64))
        )
        return (
            bin_hashes.reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def linked_groups(self, sets: list[np.ndarray]) -> np.ndarray:
        """Label each non-empty set with the lowest index in its connected component, using exact Jaccard similarity.

        The traversal compares one set at a time against all unvisited sets. A cluster of near-duplicates is
        therefore resolved in one step, and sets with too many unique shingles are pruned without any comparison.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        encoded_sets = RaggedArray(sizes_to_offsets(sizes), shingle_ids)
        is_shared = frequencies[shingle_ids] > 1
        set_ids = encoded_sets.owners[is_shared]
        shingle_ids = shingle_ids[is_shared]
        unvisited = (
            100 * np.bincount(set_ids, minlength=len(sets)) >= self.percent * sizes
        )
        roots = np.arange(len(sets))
        in_current = np.zeros(len(frequencies), bool)
        shingles_by_set = encoded_sets.lists()
        num_indexed = len(sets)
        for root in range(len(sets)):
            stack = [root] if unvisited[root] else []
            unvisited[root] = False
            while stack and (num_unvisited := np.count_nonzero(unvisited)):
                if 4 * num_unvisited < 3 * num_indexed:
                    keep_mask = unvisited[set_ids]
                    set_ids = set_ids[keep_mask]
                    shingle_ids = shingle_ids[keep_mask]
                    num_indexed = num_unvisited
                current = stack.pop()
                in_current[shingles_by_set[current]] = True
                overlap = np.bincount(
                    set_ids[in_current[shingle_ids]], minlength=len(sets)
                )
                in_current[shingles_by_set[current]] = False
                neighbours = np.flatnonzero(
                    unvisited
                    & (
                        100 * overlap
                        >= self.percent * (sizes + sizes[current] - overlap)
                    )
                )
                roots[neighbours], unvisited[neighbours] = root, False
                stack.extend(neighbours.tolist())
        return roots

    def witnesses(
        self, shingles: np.ndarray, common_shingles: np.ndarray
    ) -> np.ndarray:
        """Return a set's prefix for prefix filtering, avoiding ``common_shingles`` where possible.

        The prefix is long enough that any two matching sets must share a prefix shingle.
        """
        prefix_length = len(shingles) * (100 - self.percent) // 100 + 1
        return shingles[
            np.argsort(np.isin(shingles, common_shingles), kind="stable")[
                :prefix_length
            ]
        ]
