"""NumPy steps that tasks apply to a batch of texts at once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = 1 << 19, max_rows: int = 2048
) -> Iterator[slice]:
    """Consecutive rows that are small enough to work on together. No text is ever cut."""
    ends = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(ends.searchsorted(ends[start] + max_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """The UTF-8 of all texts, each followed by the terminator, and their offsets. Null is empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return terminator.join([*encoded, b""]), lengths_to_offsets(
        lengths + len(terminator)
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The spans between consecutive byte offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where spans of these lengths start when laid end to end, and where the last one stops."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit digest of all bytes of each span, read eight at a time."""
    eight_from = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = stops - starts
    digests = mix64(eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        counts = (lengths[longer] - 1) // 8
        span = np.repeat(longer, counts)
        block = concat_ranges(1, counts)
        values = eight_from[starts[span] + 8 * block]
        values &= _LOW_BYTE_MASKS[np.minimum(lengths[span] - 8 * block, 8)]
        values = mix64(mix64(values) + block.view(np.uint64) * GOLDEN_RATIO_64)
        digests[longer] += np.add.reduceat(values, lengths_to_offsets(counts)[:-1])
    return mix64(digests + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
