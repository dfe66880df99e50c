"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

import numpy as np
import pyarrow as pa

from staycast.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    hash_spans,
    concat_texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def make_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the given ASCII bytes to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


class Words:
    """A flat word index over a batch of texts. Text i has `counts[i]` words starting at `first[i]`."""

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        data, offsets = concat_texts(texts, b" ")
        data = data.translate(table)
        self._bytes = np.frombuffer(data, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(self._bytes != _SPACE, prepend=False))
        self._starts = word_boundaries[0::2].copy()
        self._stops = word_boundaries[1::2].copy()
        text_word_offsets = self._starts.searchsorted(offsets)
        self.first = text_word_offsets[:-1]
        self.counts = np.diff(text_word_offsets)
        # Polynomial rolling hash: prefix sums give the hash of any phrase in constant time.
        hashes = hash_spans(data, self._starts, self._stops)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(hashes), _GOLDEN_RATIO_INVERSE).cumprod()

    def shingles(self, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles, in order, and each text's offset into them.

        `size` is either a scalar or an array with one value per text.
        """
        counts = np.maximum(self.counts - size + 1, 0)
        starts = concat_ranges(self.first, counts)
        stops = starts + (size if np.isscalar(size) else np.repeat(size, counts))
        hashes = mix64((self._sums[stops] - self._sums[starts]) * self._unshift[starts])
        return hashes, lengths_to_offsets(counts)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the words in each [start, stop) range, separated by one or more spaces."""
        lengths = self._stops[stops - 1] - self._starts[starts]
        data = self._bytes[concat_ranges(self._starts[starts], lengths)]
        return binary_array(data, lengths_to_offsets(lengths)).view(pa.string())
