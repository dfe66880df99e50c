"""Encode full texts as token IDs using a `tokenizers` definition file.

A small set of words makes up most of a corpus. With a byte-level tokenizer, no token crosses a
boundary where letters end or whitespace begins, so texts are pre-split there and each distinct
piece is tokenized once and cached. The IDs are identical to those from encoding each text in a
single call, which is the fallback for all other tokenizers.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staycast.llm.arrays import (
    binary_array,
    concat_texts,
    lengths_to_offsets,
    iter_batch_slices,
)

ID_TYPE = np.dtype("<u4")

_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.large_binary()})
_REMEMBERED_BYTES = 32 << 20
_PIECES_PER_CALL = 128
_RUN_BYTES = 4 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes texts and appends `end_id` to each.

    Nulls are treated as empty strings and special tokens as plain text. The encoder is about the
    size of the tokenizer file. When broadcast, each worker reuses its piece cache across tasks.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._cuts_at_spaces = _is_plain_byte_level(json.loads(self._definition))
        self._remembered = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, concatenated token IDs, token count per text) for each batch of rows."""
        encode_batch = (
            self._encode_by_piece if self._cuts_at_spaces else self._encode_whole
        )
        for row_slice in iter_batch_slices(texts, _RUN_BYTES):
            ids, offsets = encode_batch(texts[row_slice])
            yield row_slice, np.insert(ids, offsets[1:], self._end_id), np.diff(
                offsets
            ) + 1
        # Workers are reused and would otherwise hold this step's peak memory in all later steps.
        pa.default_memory_pool().release_unused()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.post_processor = None
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by ID. Byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _call(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._call(texts.fill_null("").to_pylist(), is_pretokenized=False)

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concat_texts(texts)
        if not data:
            return np.empty(0, ID_TYPE), text_offsets
        piece_offsets = _piece_offsets(np.frombuffer(data, np.uint8), text_offsets)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._places_of(pieces.dictionary)
        _, offsets, ids = (
            self._remembered["ids"].take(cache_indices).take(pieces.indices).buffers()
        )
        offsets = np.frombuffer(offsets, np.int64)[
            piece_offsets.searchsorted(text_offsets)
        ]
        offsets //= ID_TYPE.itemsize
        return np.frombuffer(ids, ID_TYPE, offsets[-1]), offsets

    def _places_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct pieces, encoding and caching any misses."""
        while self._remembered.nbytes > _REMEMBERED_BYTES:
            # Frequent pieces tend to be cached early, so evict the newest entries first.
            self._remembered = self._remembered[: len(self._remembered) * 3 // 4]
        cache_indices = (
            pc.index_in(pieces, self._remembered["piece"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._remembered) + np.arange(is_miss.sum())
        self._remembered = pa.concat_batches(
            [self._remembered, self._learn(pieces.filter(is_miss))]
        )
        return cache_indices

    def _learn(self, pieces: pa.Array) -> pa.RecordBatch:
        words = pieces.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        ]
        ids, _ = self._call(chunks, is_pretokenized=True)
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        id_byte_offsets = (
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(piece_offsets)
            * ID_TYPE.itemsize
        )
        return pa.record_batch(
            [pieces, binary_array(ids, id_byte_offsets)], schema=_CACHE_SCHEMA
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of internal split points no token can cross."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = data[space_offsets - 1]
    is_boundary[space_offsets] = prev_bytes > ord(" ")
    after_multibyte = space_offsets[prev_bytes >= 0x80]
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
