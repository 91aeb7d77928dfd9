"""Document tokenization and splitting into length-limited pieces."""

import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmill.llm.batches import (
    RaggedArray,
    ragged_arange,
    sizes_to_offsets,
    release_memory,
    shared_heap,
    text_slices,
)

_REMEMBERED_WORDS = 2**20
_MOST_CHUNKS = 64
_ID_LISTS = pa.large_list(pa.uint32())
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[.,;:!?#$%&*)]*)$"
_PROBE = f"It's 12 o'clock,\tsaid  Zoë .\n\n'tis \u0301a (b)\r\n!? Well... ÉTÉ!! {_LETTERS}.,;:!?#$%&*)"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is tokenized in full and terminated with ``end_id``, so a null or empty text yields only that id.
    Documents longer than ``max_length`` are split into full-length pieces and a remainder. Each input row is a
    separate document, even if its ``doc_id`` is null or duplicated. Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            offset = 0
            for texts in text_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"].slice(offset, len(texts)),
                    encoder.encode(texts),
                    max_length,
                    end_id,
                )
                offset += len(texts)
        del encoder
        release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = tokens.sizes + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ragged_arange(piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(piece_lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
        }
    )


class Encoder:
    """A per-task tokenizer that caches encodings when doing so produces the same token ids.

    In ``by_word`` mode, each distinct word is encoded once. Plain words (Latin letters with optional trailing
    punctuation) also bypass the expensive normaliser: their letters are mapped through a translation table and
    passed directly to the model. A probe text checks that the tokenizer supports these optimisations; otherwise
    the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._words = _EncodingCache()
        self._runs = _EncodingCache()
        self._others = _EncodingCache()
        probe = pa.array([_PROBE])
        self.by_word = np.array_equal(
            self._encode_by_word(probe).values, self._encode_whole(probe).values
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode non-null texts as token ids, without adding special tokens."""
        if self.by_word:
            with shared_heap():
                return self._encode_by_word(texts)
        id_lists = self._encode_whole(texts)
        return RaggedArray(id_lists.offsets.to_numpy(), id_lists.values.to_numpy())

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        id_lists = self._words.ids_of(words.flatten(), self._encode_words)
        return RaggedArray(
            id_lists.offsets.to_numpy()[words.offsets.to_numpy()],
            id_lists.values.to_numpy(),
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        normalised = " ".join(letters.fill_null("").to_pylist()).translate(
            self._spelling
        )
        letter_runs = pc.split_pattern(pa.array([normalised]), " ").values[: len(words)]
        prefix_ids = self._runs.ids_of(letter_runs, self._encode_respelled)
        part_ids = pa.concat_arrays(
            [
                prefix_ids,
                self._others.ids_of(
                    pc.coalesce(punctuation, words), self._encode_whole
                ),
            ]
        )
        interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        return pa.LargeListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )

    def _encode_respelled(self, letter_runs: pa.Array) -> pa.LargeListArray:
        tokenize = self._tokenizer.model.tokenize
        id_lists = (
            [token.id for token in tokenize(run)] if run else []
            for run in letter_runs.to_pylist()
        )
        return pa.array(id_lists, _ID_LISTS, size=len(letter_runs))

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()],
            _ID_LISTS,
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalised
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalised))
        )


class _EncodingCache:
    """A cache of token ids per distinct string, cleared when it exceeds its size limit.

    The hash table is built from the requested strings and probed with the much larger set of cached strings.
    """

    def __init__(self) -> None:
        self._forget()

    def ids_of(
        self, strings: pa.Array, encode: Callable[[pa.Array], pa.LargeListArray]
    ) -> pa.LargeListArray:
        if len(self._known) > _REMEMBERED_WORDS:
            self._forget()
        dict_array = strings.dictionary_encode()
        match_indices = pc.index_in(self._known["string"], dict_array.dictionary)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        new_strings = dict_array.dictionary.take(miss_indices)
        new_ids = encode(new_strings)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        positions = np.empty(len(ids), np.int32)
        positions[np.concatenate((hit_indices, miss_indices))] = np.arange(len(ids))
        self._remember(new_strings, new_ids)
        return ids.take(positions[dict_array.indices.to_numpy()])

    def _remember(self, strings: pa.Array, ids: pa.LargeListArray) -> None:
        self._known = pa.concat_tables(
            [self._known, pa.table({"string": strings, "ids": ids})]
        )
        if self._known["ids"].num_chunks > _MOST_CHUNKS:
            self._known = self._known.combine_chunks()

    def _forget(self) -> None:
        self._known = pa.table(
            {"string": pa.array([], pa.string()), "ids": pa.array([], _ID_LISTS)}
        )
