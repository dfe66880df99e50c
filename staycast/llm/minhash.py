"""Near-duplicate document detection with one-permutation MinHash.

1. Hash each shingle once into a bin and keep the minimum per bin. Fill empty bins from other bins
   (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
2. Deduplicate documents with identical shingle sets, keeping one representative for later steps.
3. Hash bands of bins into LSH buckets. Each bucket generates candidate pairs as a star graph, with
   its smallest id as the centre, so n members need n - 1 comparisons. Buckets with the same centre
   are merged into one star. Every candidate is verified against the full shingle sets.
4. A star misses members that are similar to each other but not to the centre. If a star still
   spans multiple connected components, each member becomes the centre of a new star over its
   remaining candidates in other components. These stars grow until no candidates remain. Parity
   bitmaps prune the other pairs with no false negatives (Sandes et al., "Bitmap Filter", 2020).

Bucket sizes and candidate counts are not capped. A pair is missed only if it shares no band or its
signature agreement is five standard deviations too low: about one in a million at a similarity of
0.85, and 1 in 15,000 at 0.8.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import binary_array, mix64, iter_batch_slices
from staycast.llm.components import connected_components
from staycast.llm.frames import select_id_and_text, join_aggregate
from staycast.llm.tiles import assign_candidate_tiles
from staycast.llm.words import Words, make_translation_table
from staycast.sources.scratch import materialize

_WHITESPACE_TRANSLATION = make_translation_table(b" \t\n\x0b\x0c\r")
_TOLERATED_DEVIATIONS = 5
_BITMAP_BITS = 2048
_PAIRS_PER_BATCH = 4096
_FIRST_STAR_WIDTH, _STAR_GROWTH = 16, 32

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, signature binary, bitmap binary"
)


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity threshold and signature parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    bins_per_band: int = 6
    block_size: int = 512

    @property
    def bins(self) -> int:
        return self.bands * self.bins_per_band

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. Too few words yield one shingle."""
        words = Words(texts, _WHITESPACE_TRANSLATION)
        hashes, offsets = words.shingles(words.counts.clip(1, self.shingle_words))
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return np.split(
            hashes[unique_indices], unique_indices.searchsorted(offsets[1:-1])
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the low byte of each bin's minimum hash (set x bin). Empty sets get zeros."""
        hashes = np.concatenate(sets)
        sizes = np.fromiter(map(len, sets), np.int64)
        bin_indices = ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        bin_indices += np.repeat(np.arange(len(sets)) * self.bins, sizes)
        # The high bits select the bin and the sets are sorted, so a bin's first hash is its minimum.
        min_indices = np.flatnonzero(np.diff(bin_indices, prepend=-1))
        values = np.zeros(len(sets) * self.bins, np.uint8)
        is_filled = np.zeros(len(values), bool)
        values[bin_indices[min_indices]], is_filled[bin_indices[min_indices]] = (
            hashes[min_indices].astype(np.uint8),
            True,
        )
        empty_bins = np.flatnonzero(~is_filled & np.repeat(sizes > 0, self.bins))
        for offsets in self._donor_steps:
            source_bins = empty_bins + offsets[empty_bins % self.bins]
            values[empty_bins] = values[source_bins]
            empty_bins = empty_bins[~is_filled[source_bins]]
            if not len(empty_bins):
                break
        return values.reshape(-1, self.bins)

    def reaches_threshold(
        self, numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        """Check whether numerator / denominator >= threshold, using exact integer arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    @cached_property
    def fewest_equal_bins(self) -> float:
        std_dev = math.sqrt(self.bins * self.threshold * (1 - self.threshold))
        return self.bins * self.threshold - _TOLERATED_DEVIATIONS * std_dev

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def _donor_steps(self) -> np.ndarray:
        """Probe offsets for densifying empty bins (attempt x bin), shared by all sets."""
        hashes = mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64)).reshape(
            self.bins, -1
        )
        return hashes.argsort(axis=0) - np.arange(self.bins)


def parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap per set (set x byte) by flipping one bit for each shingle.

    Shared shingles cancel, so the Hamming distance is a lower bound on the symmetric difference size.
    """
    bit_indices = (np.concatenate(sets) >> 8).view(np.int64) % _BITMAP_BITS
    bit_indices += np.repeat(np.arange(len(sets)) * _BITMAP_BITS, list(map(len, sets)))
    flips = np.bincount(bit_indices, minlength=len(sets) * _BITMAP_BITS).astype(
        np.uint8
    )
    return np.packbits(flips & 1).reshape(len(sets), -1)


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. `component_id` is the smallest id in
    the component. Null texts, texts with no words and rows with a null id never match. Rows that
    share an id are all returned but count as one graph node. Empty input returns an empty result.
    Other columns are ignored.
    """
    documents = select_id_and_text(documents)
    sketches = materialize(_compute_sketches(documents, minhash), "sketches")
    roots = _find_duplicate_components(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), documents, minhash
    )
    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as `kept`, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(documents, minhash).filter("NOT kept").select("doc_id")
    )
    return documents.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "anti")


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                sets = minhash.shingle_sets(batch["text"][rows])
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": list(map(len, sets)),
                    "set_digest": list(map(xxhash.xxh3_128_digest, sets)),
                    "signature": _matrix_to_binary_array(minhash.signatures(sets)),
                    "bitmap": _matrix_to_binary_array(parity_bitmaps(sets)),
                }
                yield pa.record_batch(columns)

    return documents.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _find_duplicate_components(
    sketches: DataFrame, documents: DataFrame, minhash: MinHash
) -> DataFrame:
    exact_duplicates = _build_star_edges(sketches, "set_digest").filter(
        "doc_id != centre"
    )
    stars = _build_star_edges(
        _assign_lsh_buckets(sketches.join(exact_duplicates, "doc_id", "anti"), minhash),
        "bucket",
    )
    # This is the only shuffle of all texts. Later steps read only the texts that share a bucket.
    candidate_ids = stars.select("doc_id").distinct().hint("shuffle_hash")
    texts = materialize(documents.join(candidate_ids, "doc_id", "semi"), "texts")
    edges = _verify_pairs(stars.filter("doc_id != centre"), texts, minhash)
    roots = connected_components(edges.union(exact_duplicates))

    pending = stars.withColumnRenamed("centre", "star")
    max_neighbours = _FIRST_STAR_WIDTH
    while True:
        members = pending.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
            "star", "doc_id", F.coalesce("root", "doc_id").alias("group")
        )
        tiles = assign_candidate_tiles(
            members, "star", "doc_id", minhash.block_size
        ).join(sketches, "doc_id")
        candidates = materialize(
            _next_candidate_stars(tiles.drop("set_digest"), minhash, max_neighbours),
            "stars",
        )
        n_pairs, has_more = candidates.agg(F.count("*"), F.bool_or("has_more")).first()
        if n_pairs:
            edges = _verify_pairs(
                candidates.select("doc_id", "centre").distinct(), texts, minhash
            )
            roots = connected_components(roots.union(edges))
        if not has_more:
            return roots
        truncated_stars = candidates.filter("has_more").select("star").distinct()
        pending = join_aggregate(pending, truncated_stars, "star")
        max_neighbours = max_neighbours * _STAR_GROWTH


def _build_star_edges(members: DataFrame, key: str) -> DataFrame:
    """For each key with multiple documents, pair every `doc_id` with the smallest as `centre`."""
    centres = (
        members.groupBy(key)
        .agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
        .filter("centre < last")
        .drop("last")
    )
    edges = join_aggregate(members, centres, key).select("doc_id", "centre")
    return materialize(edges.distinct(), "stars")


def _assign_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bins = F.substring(
        "signature", F.col("band") * minhash.bins_per_band + 1, minhash.bins_per_band
    )
    return bands.select(F.xxhash64("band", bins).alias("bucket"), "doc_id")


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the (`doc_id`, `centre`) pairs whose exact Jaccard similarity meets the threshold."""

    def compute_shingle_sets(column: pa.Array) -> list[np.ndarray]:
        encoded = column.dictionary_encode(null_encoding="encode")
        sets = minhash.shingle_sets(encoded.dictionary)
        return [sets[index] for index in encoded.indices.to_numpy()]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                set_pairs = list(
                    zip(
                        compute_shingle_sets(batch["text"][rows]),
                        compute_shingle_sets(batch["centre_text"][rows]),
                    )
                )
                total_sizes = np.array(
                    [len(left) + len(right) for left, right in set_pairs]
                )
                overlap = np.array(
                    [
                        len(np.intersect1d(*pair, assume_unique=True))
                        for pair in set_pairs
                    ]
                )
                is_match = (overlap > 0) & minhash.reaches_threshold(
                    overlap, total_sizes - overlap
                )
                yield batch[rows].select(["doc_id", "centre"]).filter(is_match)

    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    return materialize(
        text_pairs.mapInArrow(verify_batches, "doc_id long, centre long"), "links"
    )


def _next_candidate_stars(
    tiles: DataFrame, minhash: MinHash, max_neighbours: int
) -> DataFrame:
    """Return each member's top candidates in other components. `has_more` flags truncated tiles."""

    def generate_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        centres, neighbours = _find_candidate_pairs(tile, minhash)
        is_within_limit = (
            np.arange(len(centres)) - centres.searchsorted(centres) < max_neighbours
        )
        edges = tile.select(["star", "doc_id"]).take(neighbours[is_within_limit])
        edges = edges.append_column(
            "centre", tile["doc_id"].take(centres[is_within_limit])
        )
        return edges.append_column(
            "has_more", pa.repeat(not is_within_limit.all(), len(edges))
        )

    schema = "star long, doc_id long, centre long, has_more boolean"
    return tiles.groupBy("star", "low_block", "high_block").applyInArrow(
        generate_candidates, schema
    )


def _find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that pass all filters, sorted by left row, then most similar first.

    Compares the tile's first block against its last, which may be the same block.
    """
    components, sizes, blocks = (
        tile[c].to_numpy() for c in ("group", "n_shingles", "block")
    )
    left_rows = np.flatnonzero(blocks == blocks[0])[:, None]
    right_rows = np.flatnonzero(blocks == blocks[-1])
    bitmaps = _binary_array_to_matrix(tile["bitmap"]).view(np.uint64).T
    min_diff = np.zeros((len(left_rows), len(right_rows)), np.int16)
    total_sizes = sizes[left_rows] + sizes[right_rows]
    for words in np.array_split(
        bitmaps, min(len(bitmaps), 1 + min_diff.size // _PAIRS_PER_BATCH)
    ):
        diff_bits = words.take(left_rows, axis=1) ^ words.take(right_rows[None], axis=1)
        min_diff += np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int16)
    min_diff = np.maximum(min_diff, abs(sizes[left_rows] - sizes[right_rows]))
    is_candidate = (left_rows < right_rows) & (
        components[left_rows] != components[right_rows]
    )
    is_candidate &= minhash.reaches_threshold(
        total_sizes - min_diff, total_sizes + min_diff
    )
    left, right = np.nonzero(is_candidate)
    right = right_rows[right]

    signatures = _binary_array_to_matrix(tile["signature"])
    equal_bins = np.zeros(len(left), np.int64)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        equal_bins[batch] = (signatures[left[batch]] == signatures[right[batch]]).sum(
            axis=1
        )
    order = np.lexsort((-equal_bins, left))
    order = order[equal_bins[order] >= minhash.fewest_equal_bins]
    return left[order], right[order]


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_array_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8).reshape(len(column), -1)
