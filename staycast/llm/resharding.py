"""Change the number or size of a corpus's shards with minimal data movement.

A shard is a list of Parquet files, so no task has to hold an entire shard. A manifest lists the
files in order. Resharding plans block transfers from shard sizes alone, takes outgoing blocks from
the end of each shard, and rewrites only the files that overlap those blocks. The new manifest
references all other files in place, and the old layout remains readable.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.transfers import Transfer, plan_transfers
from staycast.sources.location import Location
from staycast.sources.scratch import materialize, create_small_dataframe

# Placeholder shard ID for rows with a null shard, until resharding assigns them one.
UNASSIGNED = -1

ROWS_PER_CHUNK = 4096

_DERIVED_COLUMNS = ("size", "shard", "slot")
_BLOCK_SCHEMA = "file string, target int, from_byte long, to_byte long"
_PLACEMENT_SCHEMA = "file string, shard int, first_slot long"
_SHARD_IN_PATH = re.compile(r"shard=(-?\d+)/[^/]*$")


class ShardFile(NamedTuple):
    """A manifest entry. `file` is percent-encoded, as in Spark's `_metadata.file_path`."""

    shard: int
    file: str
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. Like Spark's own file index, it holds one entry per file."""

    folder: Location
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def write(cls, documents: DataFrame, folder: Location) -> "Shards":
        """Write documents with all their columns, partitioned by `shard`.

        Null shards map to `UNASSIGNED`. IDs are not used and rows are not deduplicated. Empty
        input produces no shard files.
        """
        shard = F.coalesce(F.col("shard").cast("int"), F.lit(UNASSIGNED))
        sharded_df = documents.withColumn("shard", shard).drop("size", "slot")
        return cls(folder, sharded_df.drop("shard").schema, [])._extended(sharded_df)

    @classmethod
    def adopt(cls, table: Location, folder: Location) -> "Shards":
        """Register each file of an existing Parquet table as a shard, numbered in path order.

        Only the manifest is written; the table is not copied or modified. Empty files are
        skipped, and partition columns are not inferred from directory names.
        """
        empty_shards = cls(
            folder,
            _file_reader(table).parquet(table.uri).drop(*_DERIVED_COLUMNS).schema,
            [],
        )
        file_stats = empty_shards._count_files([table.uri])
        return empty_shards._published(
            [ShardFile(shard, *entry) for shard, entry in enumerate(file_stats)]
        )

    @classmethod
    def open(cls, folder: Location) -> "Shards":
        manifest = (folder / "manifest.json").read_json()
        files = [ShardFile(*entry) for entry in manifest["files"]]
        return cls(folder, StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> dict[int, int]:
        """Return the size of each shard in bytes."""
        sizes = Counter()
        for entry in self.files:
            sizes[entry.shard] += entry.n_bytes
        return dict(sizes)

    def read(self) -> DataFrame:
        """Read the documents, adding or replacing the `size`, `shard` and `slot` columns.

        `slot` is a contiguous, zero-based row index within the shard. `size` is the UTF-8 byte
        length of `text` plus 1, so null or empty text has size 1.
        """
        placements = [
            {"file": entry.file, "shard": entry.shard, "first_slot": row_offset}
            for entry, row_offset in self._with_totals_before("n_rows")
        ]
        return (
            self._scan([unquote(entry.file) for entry in self.files])
            .join(self._table(placements, _PLACEMENT_SCHEMA), "file")
            .selectExpr("document.*", "size", "shard", "first_slot + row_no AS slot")
        )

    def reshard(
        self,
        capacities: Mapping[int, int],
        folder: Location,
        zones: Mapping[int, str] | None = None,
        rows_per_stretch: int = ROWS_PER_CHUNK,
    ) -> "Shards":
        """Write a new layout with the given byte capacities, preferring same-zone transfers.

        Documents are never split. Each is assigned to the block containing its midpoint, so a
        shard can deviate from its capacity by half a document at either end of each of its blocks.
        """
        blocks = list(self._blocks(plan_transfers(self.sizes(), capacities, zones)))
        affected_files = {block["file"] for block in blocks}
        affected_df = self._scan(sorted(map(unquote, affected_files)))
        # Convert byte ranges to row ranges using only the sizes, to avoid sorting the text column.
        row_ranges_df = (
            _compute_row_midpoints(affected_df, rows_per_stretch)
            .join(self._table(blocks, _BLOCK_SCHEMA), "file")
            .filter("middle >= 2 * from_byte AND middle < 2 * to_byte")
            .groupBy("file", "target", "from_byte")
            .agg(F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))
        )
        reassigned_df = (
            affected_df.join(
                materialize(row_ranges_df.hint("rebalance"), "row-ranges"), "file"
            )
            .filter("row_no BETWEEN first_row AND last_row")
            .selectExpr("document.*", "target AS shard")
        )
        unchanged_files = [
            entry for entry in self.files if entry.file not in affected_files
        ]
        return Shards(folder, self.schema, unchanged_files)._extended(reassigned_df)

    def _blocks(self, transfers: Sequence[Transfer]) -> Iterator[dict]:
        """Yield the byte ranges and their target shards for each file with outgoing data."""
        ranges = defaultdict(list)
        for source, target, n_bytes in transfers:
            start = ranges[source][-1][2] if ranges[source] else 0
            ranges[source].append((target, start, start + n_bytes))
        for entry, offset in self._with_totals_before("n_bytes"):
            blocks = [
                dict(
                    file=entry.file,
                    target=target,
                    from_byte=low - offset,
                    to_byte=high - offset,
                )
                for target, low, high in ranges[entry.shard]
                if low < offset + entry.n_bytes and high > offset
            ]
            if any(block["target"] != entry.shard for block in blocks):
                yield from blocks

    def _extended(self, df: DataFrame) -> "Shards":
        """Append the rows as new files, then commit them by writing the manifest."""
        data_dir = self.folder.new_child("data")
        data_dir.write_table(df, "shard")
        file_stats = self._count_files(
            [partition.uri for partition in data_dir.glob("shard=*")]
        )
        new_files = [
            ShardFile(int(_SHARD_IN_PATH.search(entry[0])[1]), *entry)
            for entry in file_stats
        ]
        return self._published(self.files + sorted(new_files))

    def _count_files(self, paths: Sequence[str]) -> list[tuple[str, int, int]]:
        """Return (path, row count, byte count) for each file, sorted by path."""
        stats_df = self._scan(paths).groupBy("file").agg(F.count("*"), F.sum("size"))
        return sorted(map(tuple, stats_df.collect()))

    def _published(self, files: list[ShardFile]) -> "Shards":
        manifest = {"schema": self.schema.jsonValue(), "files": files}
        (self.folder / "manifest.json").write_json(manifest)
        return Shards(self.folder, self.schema, files)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read `file`, `row_no` and `size`, nesting the data in `document` to avoid name clashes."""
        if not paths:
            schema = StructType.fromDDL("file string, row_no long, size long")
            return create_small_dataframe(
                self.folder.spark, [], schema.add("document", self.schema)
            )
        df = _file_reader(self.folder).schema(self.schema).parquet(*paths)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row_no"),
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias(
                "size"
            ),
            F.struct("*").alias("document"),
        )

    def _with_totals_before(self, field: str) -> Iterator[tuple[ShardFile, int]]:
        running_totals = Counter()
        for entry in self.files:
            yield entry, running_totals[entry.shard]
            running_totals[entry.shard] += getattr(entry, field)

    def _table(self, records: Sequence[Mapping], schema: str) -> DataFrame:
        return create_small_dataframe(
            self.folder.spark, records, StructType.fromDDL(schema)
        )


def _file_reader(folder: Location) -> DataFrameReader:
    return folder.spark.read.option("recursiveFileLookup", True)


def _compute_row_midpoints(df: DataFrame, rows_per_stretch: int) -> DataFrame:
    """Return `file`, `row_no` and `middle`: twice the byte offset of the row's midpoint in its file.

    The cumulative sum runs in two stages, within row chunks and across chunk totals, so a single
    large file is not processed by one task.
    """
    chunk_expr = f"row_no DIV {rows_per_stretch} AS stretch"
    chunked_df = df.selectExpr("file", "row_no", "size", chunk_expr).repartition(
        "file", "stretch"
    )
    file_window = Window.partitionBy("file").orderBy("first_row")
    offsets_df = (
        chunked_df.groupBy("file", "stretch")
        .agg(F.min("row_no").alias("first_row"), F.sum("size").alias("n_bytes"))
        .withColumn("before", F.sum("n_bytes").over(file_window) - F.col("n_bytes"))
    )
    chunk_window = Window.partitionBy("file", "stretch").orderBy("row_no")
    doubled_midpoint = 2 * (F.col("before") + F.sum("size").over(chunk_window)) - F.col(
        "size"
    )
    return chunked_df.join(offsets_df, ["file", "stretch"]).select(
        "file", "row_no", doubled_midpoint.alias("middle")
    )
