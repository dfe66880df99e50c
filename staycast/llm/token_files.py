"""Store a tokenized corpus as binary files with random access to tokens.

Documents form a single stream of token IDs in ascending `doc_id` order. Each task splits its
partition into segments and writes each one as an uncompressed, single-row Arrow IPC file that a
trainer can memory-map. A file holds the document IDs, offsets and `addressable_codes` levels.

A Parquet manifest, committed by Spark, lists the segments and their stream offsets. Every task
attempt uses unique file names, so orphaned files from a lost executor never enter the manifest.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.addressable_codes import AddressableCodes, Level
from staycast.llm.arrays import binary_array, lengths_to_offsets
from staycast.llm.frames import select_id_and_text, broadcast_with_code
from staycast.llm.tokenization import ID_TYPE, Encoder
from staycast.operators.joins import lookup_join
from staycast.session import get_shuffle_partitions
from staycast.sources.location import Location
from staycast.sources.scratch import materialize, create_small_dataframe

SEGMENT_TOKENS = 1 << 21

_SEGMENT_METADATA_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_tokens long, segment_no int"
)


class Segment(NamedTuple):
    """The contents of one file. Document i spans tokens `offsets[i]:offsets[i + 1]`."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    codes: AddressableCodes

    def write(self, uri: str) -> None:
        arrays = {
            "doc_ids": self.doc_ids,
            "offsets": self.offsets,
            "symbols": self.codes.symbols,
        }
        for depth, level in enumerate(self.codes.levels):
            arrays |= {
                f"{name}_{depth}": array for name, array in level._asdict().items()
            }
        table = pa.table(
            {k: pa.ListArray.from_arrays([0, len(a)], a) for k, a in arrays.items()}
        )
        filesystem, path = _file_system(uri)
        with filesystem.open_output_stream(path) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write_table(table)

    @classmethod
    def open(cls, uri: str) -> "Segment":
        """Memory-map a local file or fetch a remote one, without decoding the tokens."""
        filesystem, path = _file_system(uri)
        with filesystem.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        doc_ids, offsets, symbols, *level_arrays = (
            column.values.to_numpy() for column in batch.columns
        )
        n_fields = len(Level._fields)
        levels = [
            Level(*level_arrays[i : i + n_fields])
            for i in range(0, len(level_arrays), n_fields)
        ]
        return cls(
            doc_ids, offsets, AddressableCodes(int(offsets[-1]), symbols, levels)
        )


@dataclass(frozen=True)
class TokenFiles:
    """A directory of segments on a file system accessible to both Spark and PyArrow."""

    folder: Location

    def write(
        self,
        documents: DataFrame,
        encoder: Encoder,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> "TokenFiles":
        """Tokenize and write each document's full `text`. Raises if a corpus already exists.

        Null or empty text encodes to just the end token. A segment ends with the document that
        brings it to at least `segment_tokens`; documents are never split. Rows with a null `doc_id`
        cannot be ordered and are dropped. Rows with duplicate IDs are all written, ordered by text
        hash. Empty input produces an empty manifest. Other columns are ignored.
        """
        if (self.folder / "manifest").exists():
            raise FileExistsError(f"{self.folder.uri} already holds a corpus")
        broadcast_encoder = broadcast_with_code(self.folder.spark, encoder)
        segments_uri = (self.folder / "segments").create().uri

        def write_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_no, segment in enumerate(
                _encode_segments(batches, broadcast_encoder.value, segment_tokens)
            ):
                first_id, last_id = segment.doc_ids[[0, -1]]
                filename = f"{first_id:020d}-{uuid.uuid4().hex}.dac"
                segment.write(f"{segments_uri}/{filename}")
                yield pa.record_batch(
                    [
                        [filename],
                        [first_id],
                        [last_id],
                        [segment.codes.length],
                        np.int32([segment_no]),
                    ],
                    ["file", "first_doc_id", "last_doc_id", "n_tokens", "segment_no"],
                )

        segments_df = (
            select_id_and_text(documents)
            .dropna(subset="doc_id")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", F.xxhash64("text"))
            .mapInArrow(write_segments, _SEGMENT_METADATA_SCHEMA)
            .withColumn("part", F.spark_partition_id())
        )
        with (self.folder / "manifest").publishing() as staging_dir:
            staging_dir.write_table(
                _with_start_offsets(materialize(segments_df, "segments"))
            )
        return self

    def manifest(self) -> DataFrame:
        """Return each segment's `file`, `first_doc_id`, `last_doc_id`, `n_tokens` and `start`."""
        return (self.folder / "manifest").read_table()

    def read(self) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 bytes)."""
        segments_uri = (self.folder / "segments").uri

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                doc_ids, offsets, codes = Segment.open(
                    f"{segments_uri}/{entry['file']}"
                )
                token_ids = binary_array(codes.decode(), offsets * ID_TYPE.itemsize)
                yield pa.record_batch(
                    [
                        doc_ids,
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

        return (
            self.manifest()
            .select("file", "start")
            .repartition(get_shuffle_partitions(self.folder.spark))
            .mapInArrow(
                read_segments, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return `position` and `token_id` for each distinct `position` within the stream."""
        segments_uri = (self.folder / "segments").uri

        def read_tokens(lookups: pa.Table) -> pa.Table:
            codes = Segment.open(f"{segments_uri}/{lookups['file'][0]}").codes
            token_ids = codes.at(
                lookups["position"].to_numpy() - lookups["start"].to_numpy()
            )
            return pa.table(
                {
                    "position": lookups["position"],
                    "token_id": token_ids.astype(np.int64),
                }
            )

        # Bin positions into fixed-size pages to turn the segment range join into an equi-join.
        pages_expr = f"sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS})"
        segments_by_page = (
            self.manifest()
            .withColumn("page", F.explode(F.expr(pages_expr)))
            .groupBy("page")
            .agg(
                F.collect_list(F.struct("file", "start", "n_tokens")).alias("segments")
            )
        )
        lookups_df = positions.select(F.col("position").cast("long")).distinct()
        lookups_df = lookups_df.withColumn(
            "page", F.expr(f"position DIV {SEGMENT_TOKENS}")
        )
        return (
            lookup_join(lookups_df, segments_by_page, ["page"])
            .select("position", F.inline("segments"))
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("file")
            .applyInArrow(read_tokens, "position long, token_id long")
        )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, segment_tokens: int
) -> Iterator[Segment]:
    doc_ids = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    token_ids = np.empty(0, ID_TYPE)
    for batch in batches:
        for row_slice, new_token_ids, new_counts in encoder.encode(batch["text"]):
            doc_ids = np.concatenate([doc_ids, batch["doc_id"][row_slice].to_numpy()])
            counts = np.concatenate([counts, new_counts])
            token_ids = np.concatenate([token_ids, new_token_ids])
            while len(token_ids) >= segment_tokens:
                offsets = lengths_to_offsets(counts)
                n_docs = offsets.searchsorted(segment_tokens)
                codes = AddressableCodes.encode(token_ids[: offsets[n_docs]])
                yield Segment(doc_ids[:n_docs], offsets[: n_docs + 1], codes)
                doc_ids = doc_ids[n_docs:]
                counts = counts[n_docs:]
                token_ids = token_ids[offsets[n_docs] :]
    if len(token_ids):
        yield Segment(
            doc_ids, lengths_to_offsets(counts), AddressableCodes.encode(token_ids)
        )


def _with_start_offsets(segments_df: DataFrame) -> DataFrame:
    """Add each segment's stream offset as `start`. Collects only one total per write partition."""
    totals_df = segments_df.groupBy("part").agg(F.sum("n_tokens").alias("before"))
    partition_totals = sorted(totals_df.collect())
    starts = lengths_to_offsets(
        np.array([row.before for row in partition_totals], np.int64)
    ).tolist()
    records = [
        {"part": row.part, "before": start}
        for row, start in zip(partition_totals, starts)
    ]
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("segment_no")
    )
    return (
        segments_df.join(
            create_small_dataframe(segments_df.sparkSession, records, totals_df.schema),
            "part",
        )
        .withColumn("start", F.col("before") + running_total - F.col("n_tokens"))
        .drop("part", "segment_no", "before")
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
