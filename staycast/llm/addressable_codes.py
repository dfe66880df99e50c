"""Directly addressable codes (Brisaboa, Ladra and Navarro, Inf. Process. Manage. 2013).

Each id is replaced by its frequency rank, which is split into 4-bit chunks. Level 0 stores the
lowest chunk of every rank, level 1 the next chunk of those that have one, and so on. Each level
also has a continuation bitmap and a rank directory with the cumulative popcount at every 256th
bit. The number of set bits before a value is its position in the next level, so random access
takes a few lookups per level and decodes no neighbouring values.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CHUNK_BITS = 4
_CHUNK_MASK = (1 << _CHUNK_BITS) - 1
_WORDS_PER_ENTRY = 4


class Level(NamedTuple):
    """One level: chunks (two per byte), continuation bitmap (64-bit words) and rank directory."""

    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        chunks = np.pad(chunks, (0, len(chunks) % 2))
        bits = np.packbits(has_next, bitorder="little")
        bitmap = np.pad(bits, (0, -len(bits) % (8 * _WORDS_PER_ENTRY))).view("<u8")
        counts = np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_ENTRY).sum(axis=1)
        directory = (counts.cumsum() - counts).astype(np.uint32)
        return cls(chunks[0::2] | (chunks[1::2] << _CHUNK_BITS), bitmap, directory)

    def chunk_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.chunks[positions // 2] >> (positions % 2 * _CHUNK_BITS)
        ) & _CHUNK_MASK

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions // 64] >> (positions % 64).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        word_idx = positions // 64
        low_mask = (np.uint64(1) << (positions % 64).astype(np.uint64)) - 1
        ranks = self.directory[word_idx // _WORDS_PER_ENTRY].astype(np.int64)
        ranks += np.bitwise_count(self.bitmap[word_idx] & low_mask)
        for offset in range(1, _WORDS_PER_ENTRY):
            ranks += np.bitwise_count(self.bitmap[word_idx - offset]) * (
                word_idx % _WORDS_PER_ENTRY >= offset
            )
        return ranks


@dataclass(frozen=True)
class AddressableCodes:
    """An encoded sequence of fewer than 2**32 ids. `symbols` lists distinct ids by frequency."""

    length: int
    symbols: np.ndarray
    levels: list[Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "AddressableCodes":
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        rank_by_id = np.zeros(len(counts), np.min_scalar_type(len(symbols)))
        rank_by_id[symbols] = np.arange(len(symbols))
        values, levels = rank_by_id.take(ids), []
        while len(values):
            has_next = values > _CHUNK_MASK
            levels.append(Level.of((values & _CHUNK_MASK).astype(np.uint8), has_next))
            # Values carried to the next level are at least 1, so subtract 1 to avoid wasting a code.
            values = (values.compress(has_next) >> _CHUNK_BITS) - 1
        return cls(len(ids), symbols.astype("<u4"), levels)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        level_positions = np.asarray(positions, np.int64)
        if (
            len(level_positions)
            and not 0 <= level_positions.min() <= level_positions.max() < self.length
        ):
            raise IndexError(f"positions must lie between 0 and {self.length - 1}")
        values = np.zeros(len(level_positions), np.int64)
        pending = np.arange(len(level_positions))
        for depth, level in enumerate(self.levels):
            values[pending] += (level.chunk_at(level_positions) + (depth > 0)) << (
                depth * _CHUNK_BITS
            )
            has_next = level.continues_at(level_positions)
            pending = pending[has_next]
            level_positions = level.rank(level_positions[has_next])
        return self.symbols[values]

    def decode(self) -> np.ndarray:
        """Decode all ids in order. A full scan does not need the rank directory."""
        values = np.empty(0, np.min_scalar_type(len(self.symbols)))
        for level in reversed(self.levels):
            chunks = np.empty(2 * len(level.chunks), values.dtype)
            chunks[0::2], chunks[1::2] = (
                level.chunks & _CHUNK_MASK,
                level.chunks >> _CHUNK_BITS,
            )
            bits = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
            continuation_idx = np.flatnonzero(bits.view(bool))
            chunks[continuation_idx] += (
                values[: len(continuation_idx)] + 1
            ) << _CHUNK_BITS
            values = chunks
        return self.symbols.take(values[: self.length])
