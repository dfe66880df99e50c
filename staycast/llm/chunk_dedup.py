"""Removes repeated passages by content-defined chunking.

A gear hash rolls over each text's bytes (Xia et al., "FastCDC", ATC 2016). A chunk ends at each
line end and wherever the hash is the lowest within `radius` bytes (Bjorner et al., JCSS 2010). A
cut thus depends only on the few dozen bytes around it, and an insertion moves no other cut.

Only digests are shuffled to find the first document of every chunk. A chunk is a repeat if an
earlier document has it, or the same document at an earlier place. Runs of repeats are removed
when they are long enough to be a passage, so common phrases stay, as does every first occurrence.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from staycast.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    concat_texts,
    mix64,
    iter_batch_slices,
)
from staycast.llm.frames import select_id_and_text, join_aggregate, with_struct_fields

# Each step shifts the hash by one bit, so a 16-bit hash forgets a byte after 16 steps.
_WINDOW = 16
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(np.uint16)
_MAX_HASH = np.iinfo(np.uint16).max

# A removed span gives up this many bytes at most, at each end, to spare a word from being cut.
_MAX_WORD_BYTES = 32
_SPACE = re.compile(rb"\s")

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_chunks": pa.int64(),
        "removed_bytes": pa.int64(),
        "spans": _SPANS_TYPE,
    }
)


def deduplicate_passages(
    documents: DataFrame, min_bytes: int = 160, radius: int = 16
) -> DataFrame:
    """The documents with repeated passages of at least `min_bytes` cut out of `text`.

    Adds, or replaces, `n_chunks`, `removed_bytes` and `spans`, the removed byte ranges of the
    original UTF-8. Chunks average twice the radius. A passage made of whole lines goes entirely;
    one that starts or ends within a line leaves its outermost chunks, which its neighbours change.

    Every row comes back, with its other columns. Null and empty texts stay as they are. The
    smallest `doc_id` keeps a passage. Rows that share an id take nothing from each other, and a
    row without an id only loses what it repeats itself. No documents give no rows.
    """

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in iter_batch_slices(batch["text"]):
                chunks = Chunks.of(batch["text"][run], radius)
                is_first = ~chunks.repeats_within_text()
                doc_ids = batch["doc_id"][run].take(chunks.text_no[is_first])
                yield pa.record_batch(
                    [doc_ids, chunks.digests[is_first]], ["doc_id", "digest"]
                )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def rewrite(texts: pa.Array, seen_earlier: pa.Array) -> pa.Array:
        parts = [
            pa.array(
                _remove_duplicate_spans(
                    texts[run], seen_earlier[run], radius, min_bytes
                ),
                _RESULT_TYPE,
            )
            for run in iter_batch_slices(texts)
        ]
        return pa.concat_arrays(parts)

    identified = select_id_and_text(documents).dropna()
    chunks = identified.mapInArrow(list_chunks, "doc_id long, digest long")
    owners = (
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.count("*").alias("n_documents"))
        .where("n_documents > 1")
        .drop("n_documents")
    )
    repeats = (
        join_aggregate(chunks, owners, "digest")
        .where("doc_id > owner")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("spans"))
    )
    marked = documents.drop("spans").join(
        repeats.hint("shuffle_hash"), "doc_id", "left"
    )
    # Marked so, the function is not evaluated a second time for a filter on its result.
    return with_struct_fields(marked, rewrite.asNondeterministic()("text", "spans"))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """`hash = (hash << 1) + GEAR[byte]` after each byte, computed by doubling the window."""
    hashes, width = _GEAR.take(data), 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """The chunks of some texts, which lie end to end in `data` with a line feed after each."""

    data: bytes
    text_offsets: np.ndarray
    cuts: np.ndarray
    text_no: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, radius: int) -> "Chunks":
        data, text_offsets = concat_texts(texts, b"\n")
        cuts = _find_chunk_boundaries(np.frombuffer(data, np.uint8), radius)
        text_no = np.repeat(
            np.arange(len(texts)), np.diff(cuts.searchsorted(text_offsets))
        )
        digests = hash_spans(data, cuts[:-1], cuts[1:]).view(np.int64)
        return cls(data, text_offsets, cuts, text_no, digests)

    def repeats_within_text(self) -> np.ndarray:
        repeats = np.ones(len(self.digests), bool)
        repeats[
            np.unique(
                _per_text_chunk_keys(self.digests, self.text_no), return_index=True
            )[1]
        ] = False
        return repeats

    def are_listed(self, digests_by_text: pa.Array) -> np.ndarray:
        counts = digests_by_text.value_lengths().fill_null(0).to_numpy()
        text_no = np.repeat(np.arange(len(counts)), counts)
        listed = _per_text_chunk_keys(digests_by_text.flatten().to_numpy(), text_no)
        return np.isin(_per_text_chunk_keys(self.digests, self.text_no), listed)


def _per_text_chunk_keys(digests: np.ndarray, text_no: np.ndarray) -> np.ndarray:
    """Keys that are equal for equal chunks of the same text."""
    return digests.view(np.uint64) + text_no.astype(np.uint64) * GOLDEN_RATIO_64


def _find_chunk_boundaries(data: np.ndarray, radius: int) -> np.ndarray:
    """The offsets at which chunks start or stop. No line's cuts depend on another line."""
    line_ends = np.flatnonzero(data == ord("\n"))
    hashes = np.maximum(gear_hashes(data), 1)
    reaching_back = (np.append(-1, line_ends)[:, None] + np.arange(1, _WINDOW)).ravel()
    hashes[reaching_back[reaching_back < len(data)]] = _MAX_HASH
    hashes[line_ends] = 0
    lowest, width = np.pad(hashes, radius), 1
    while width < radius:
        step = min(width, radius - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width = width + step
    # Equal minima all cut, so a stuttering text falls into its periods. A run of one byte does not.
    is_last = hashes <= np.minimum(lowest[: len(data)], lowest[radius + 1 :])
    is_last[1:] &= hashes[1:] != hashes[:-1]
    is_last[line_ends] = True
    return np.append(0, np.flatnonzero(is_last) + 1)


def _find_duplicate_spans(
    chunks: Chunks, is_repeat: np.ndarray, radius: int, min_bytes: int
) -> list[list]:
    """The text number, start and stop of each run of repeats that is long enough."""
    goes_on = is_repeat[:-1] & is_repeat[1:] & (np.diff(chunks.text_no) == 0)
    firsts = np.flatnonzero(is_repeat & ~np.append(False, goes_on))
    lasts = np.flatnonzero(is_repeat & ~np.append(goes_on, False))
    repeats = np.column_stack(
        [chunks.text_no[firsts], chunks.cuts[firsts], chunks.cuts[lasts + 1]]
    )
    # A cut within a line recurs because the bytes around it do, so these count to the passage.
    inner_cuts = (
        np.frombuffer(chunks.data, np.uint8)[repeats[:, 1:] - 1] != ord("\n")
    ).sum(axis=1)
    lengths = repeats[:, 2] - repeats[:, 1] + inner_cuts * (_WINDOW + radius)
    return repeats[lengths >= min_bytes].tolist()


def _remove_duplicate_spans(
    texts: pa.Array, seen_earlier: pa.Array, radius: int, min_bytes: int
) -> list[tuple]:
    chunks = Chunks.of(texts, radius)
    data = chunks.data
    offsets = chunks.text_offsets.tolist()
    is_repeat = chunks.repeats_within_text() | chunks.are_listed(seen_earlier)
    spans = [[] for _ in range(len(texts))]
    for text_no, start, stop in _find_duplicate_spans(
        chunks, is_repeat, radius, min_bytes
    ):
        start, stop = _trim_to_word_boundaries(data, start, stop)
        stop = min(stop, offsets[text_no + 1] - 1)
        if start < stop:
            spans[text_no].append((start - offsets[text_no], stop - offsets[text_no]))

    results = []
    n_chunks = np.bincount(chunks.text_no).tolist()
    for text_no, is_null in enumerate(texts.is_null().to_pylist()):
        text = data[offsets[text_no] : offsets[text_no + 1] - 1]
        edges = [0, *(edge for span in spans[text_no] for edge in span), len(text)]
        rest = b"".join(
            text[start:stop] for start, stop in zip(edges[0::2], edges[1::2])
        )
        count = n_chunks[text_no] if text else 0
        results.append(
            (None if is_null else rest, count, len(text) - len(rest), spans[text_no])
        )
    return results


def _trim_to_word_boundaries(data: bytes, start: int, stop: int) -> tuple[int, int]:
    """Narrow a span to lie after white space at both ends, or at least between characters."""
    if start and (space := _SPACE.search(data, start - 1, start + _MAX_WORD_BYTES)):
        start = space.end()
    if space := _SPACE.search(data[max(start, stop - _MAX_WORD_BYTES) : stop][::-1]):
        stop -= space.start()
    while start < stop and data[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop -= 1
    # The part of a line that stays also keeps its line feed.
    starts_line = start == 0 or data[start - 1] == ord("\n")
    return start, stop - (data[stop - 1] == ord("\n") and not starts_line)
