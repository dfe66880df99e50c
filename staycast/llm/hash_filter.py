"""A Bloom filter for dropping rows with no possible join match before the shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 64 MB. Exceeding its capacity only raises the false positive rate.
_MAX_WORDS = 1 << 23
_WORDS_PER_KEY = 4
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class HashFilter:
    """Blocked Bloom filter. A key's low bits select a word; its high bits select four bits in it."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "HashFilter":
        """Build a filter from a single column of 64-bit hashes, aggregating the bits in Spark."""
        n_words = min(1 << (_WORDS_PER_KEY * keys.count()).bit_length(), _MAX_WORDS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        nonzero_words = (
            keys.toDF("key")
            .groupBy(F.col("key").bitwiseAND(n_words - 1))
            .agg(F.bit_or(F.expr(mask_expr)))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that pass the filter, which may include false positives."""
        words = self.words.take(keys & (len(self.words) - 1))
        indices = np.flatnonzero(words != 0)
        for shift in _BIT_SHIFTS:
            indices = indices[
                (words[indices] >> ((keys[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices
