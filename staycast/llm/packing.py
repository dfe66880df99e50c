"""Packs tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
batches of a few thousand, regardless of source or text, and each batch is partitioned into the
minimum number of bins its token count requires. Differencing balances the bin loads. If any bins
still exceed the capacity, their pieces are partitioned again into more bins.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from staycast.llm.frames import select_id_and_text, join_aggregate, broadcast_with_code
from staycast.llm.tokenization import ID_TYPE, Encoder
from staycast.session import get_shuffle_partitions
from staycast.sources.scratch import materialize

PIECES_PER_BATCH = 4096

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, doc_ids array<long>, starts array<long>, "
    "lengths array<long>, ids binary"
)

# A bin during packing: its load and the indices of its items.
_Bin = tuple[int, list[int]]


def tokenize_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenize each full `text` and split it every `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, and
    `ids` as little-endian uint32 bytes. A null or empty text yields one piece containing only the
    end token. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored.
    """
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, counts in broadcast_encoder.value.encode(batch["text"]):
                n_pieces = -(-counts // capacity)
                doc_indices = np.repeat(np.arange(len(counts)), n_pieces)
                starts = concat_ranges(0, n_pieces) * capacity
                lengths = np.minimum(counts[doc_indices] - starts, capacity)
                piece_tokens = binary_array(
                    ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"][rows].take(doc_indices),
                        starts,
                        lengths,
                        counts[doc_indices],
                        piece_tokens,
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return select_id_and_text(documents).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, pieces_per_batch: int = PIECES_PER_BATCH
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and its `offset` in that sequence.

    Requires `doc_id`, `start` and `length`, which also break ties, so the result is independent of
    row order. The exception is when more than `pieces_per_batch` pieces share all three values:
    those are distributed by row position. Sequence ids may have gaps. Empty input returns an empty
    result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def add_sequence_columns(
        batch: pa.Table, sequence_ids: np.ndarray, bounds: np.ndarray
    ) -> pa.Table:
        token_offsets = lengths_to_offsets(batch["length"].to_numpy())
        counts = np.diff(bounds)
        batch = batch.append_column(
            "sequence_id", pa.array(np.repeat(sequence_ids, counts))
        )
        offsets = token_offsets[:-1] - np.repeat(token_offsets[bounds[:-1]], counts)
        return batch.append_column("offset", pa.array(offsets))

    return _pack_batches(
        pieces, capacity, pieces_per_batch, add_sequence_columns, schema
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    pad_id: int,
    pieces_per_batch: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Build one training sequence per row, using the same packing as `assign_pieces_to_sequences`.

    `ids` holds `n_tokens` tokens, right-padded to `capacity`. `doc_ids`, `starts` and `lengths`
    list the pieces in order and can be used to derive attention masks.
    """
    padding = np.array([pad_id], ID_TYPE).tobytes()

    def build_sequences(
        batch: pa.Table, sequence_ids: np.ndarray, bounds: np.ndarray
    ) -> pa.Table:
        token_counts = np.diff(lengths_to_offsets(batch["length"].to_numpy())[bounds])
        ids = batch["ids"].to_pylist()
        columns = {"sequence_id": sequence_ids, "n_tokens": token_counts}
        for name in ("doc_id", "start", "length"):
            columns[f"{name}s"] = pa.ListArray.from_arrays(
                bounds, batch[name].combine_chunks()
            )
        columns["ids"] = [
            b"".join(ids[start:stop]) + padding * (capacity - n_tokens)
            for start, stop, n_tokens in zip(bounds, bounds[1:], token_counts.tolist())
        ]
        return pa.table(columns)

    projected = pieces.select("doc_id", "start", "length", "ids")
    return _pack_batches(
        projected, capacity, pieces_per_batch, build_sequences, _SEQUENCE_SCHEMA
    )


def pack_into_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into few, balanced bins of at most `capacity` and return each bin's item indices."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    packed = [[index] for index, length in enumerate(lengths) if length == capacity]
    remaining, overfull = [
        index for index, length in enumerate(lengths) if length < capacity
    ], []
    while remaining:
        items = [(lengths[index], index) for index in remaining]
        min_bins = math.ceil(sum(length for length, _ in items) / capacity)
        bins = partition_by_differencing(items, max(min_bins, len(overfull) + 1))
        packed += [indices for load, indices in bins if load <= capacity]
        overfull = [indices for load, indices in bins if load > capacity]
        remaining = [index for indices in overfull for index in indices]
    return packed


def partition_by_differencing(
    items: Sequence[tuple[int, int]], n_bins: int
) -> list[_Bin]:
    """Partition (length, index) items using the largest differencing method.

    Each item starts as its own partial partition. The two with the largest difference between
    maximum and minimum bin load are merged, pairing the fullest bins with the emptiest, until one
    remains. A partial partition is stored as a heap of its non-empty bins.
    """
    partials = [
        (-length, index, length, [(length, [index])]) for length, index in items
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tie_breaker, max_load, bins = heapq.heappop(partials)
        _, _, other_max_load, other_bins = heapq.heappop(partials)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        n_empty = min(n_bins - len(bins), len(other_bins))
        least_loaded = [(0, [])] * n_empty + [
            heapq.heappop(bins) for _ in other_bins[n_empty:]
        ]
        max_load = max(max_load, other_max_load)
        for (load, indices), (other_load, other_indices) in zip(
            least_loaded, sorted(other_bins, reverse=True)
        ):
            heapq.heappush(bins, (load + other_load, indices + other_indices))
            max_load = max(max_load, load + other_load)
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(partials, (min_load - max_load, tie_breaker, max_load, bins))
    return partials[0][3]


def _pack_batches(
    pieces: DataFrame,
    capacity: int,
    pieces_per_batch: int,
    build_output: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call `build_output` with each batch in packed order, its sequence ids and their row offsets."""
    pieces = materialize(pieces, "pieces")
    n_batches = max(1, math.ceil(pieces.count() / pieces_per_batch))

    def pack_batch(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        batch = pa.Table.from_struct_array(group["piece"])
        batch = batch.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        bins = pack_into_bins(batch["length"].to_pylist(), capacity)
        sequence_ids = np.arange(len(bins)) * n_batches + key[0].as_py()
        bounds = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
        return build_output(batch.take(np.concatenate(bins)), sequence_ids, bounds)

    return (
        _assign_batches(pieces, n_batches, pieces_per_batch)
        .groupBy("batch")
        .applyInArrow(pack_batch, schema)
    )


def _assign_batches(
    pieces: DataFrame, n_batches: int, pieces_per_batch: int
) -> DataFrame:
    """Assign each materialized `piece` to a `batch`, salting skewed keys across all batches."""
    key_hash = F.xxhash64("doc_id", "start", "length").alias("draw")
    skewed_keys = (
        pieces.groupBy(key_hash).count().filter(F.col("count") > pieces_per_batch)
    )
    # These ids are stable across retries because a retried task reads the same files in the same order.
    row_id = F.monotonically_increasing_id().alias("place")
    hashed = pieces.select(F.struct("*").alias("piece"), key_hash, row_id)
    salted_key = F.when(F.isnull("count"), F.col("draw")).otherwise(F.xxhash64("place"))
    batch = F.pmod(salted_key, F.lit(n_batches)).cast("int").alias("batch")
    batched = join_aggregate(hashed, skewed_keys, "draw", "left").select("piece", batch)
    # Assign batches round-robin. Hash partitioning would give some tasks several times their share.
    return batched.repartitionById(
        min(n_batches, get_shuffle_partitions(pieces.sparkSession)), "batch"
    )
