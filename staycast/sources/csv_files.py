"""CSV files with headers, read from a folder or restored from an archive of their lines."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.functions.sql_text import quote_identifier
from staycast.operators.csv_lines import (
    filter_data_lines,
    parse_header_names,
    infer_schema,
    parse_lines,
)
from staycast.operators.joins import lookup_join
from staycast.operators.sizing import materialize_for_size_estimate
from staycast.schema import STRING, struct_of
from staycast.session import get_shuffle_partitions
from staycast.sources.location import Location
from staycast.sources.scratch import cached, materialize

MIN_PART_FILE_LINES = 10_000
MAX_PART_FILE_LINES = 1_000_000


@dataclass(frozen=True)
class CsvFolder:
    """Recursive reader for a folder of CSV files. Lines end in CR, LF or CRLF by default.

    Both parsing methods are context managers that yield each data line's `file_name` and the
    columns added by `parse_lines`. Only rejected lines keep their raw text. `archived_names` maps
    each `archived_file` written by `restore_files` to its original `file_name`.
    """

    location: Location
    line_separator: str | None = None
    archived_names: DataFrame | None = None

    def lines(self) -> DataFrame:
        """Read all lines. Large files are split across multiple tasks."""
        reader = self.location.spark.read.options(
            recursiveFileLookup=True, **self._options
        )
        return _with_file_metadata(reader.text(self.location.uri))

    def arriving_lines(self) -> DataFrame:
        """Return `lines` as a stream. Each micro-batch contains whole files."""
        return _with_file_metadata(
            self.location.watch(struct_of(value=STRING), "text", **self._options)
        )

    @contextmanager
    def by_position(
        self, schema: StructType, lines_df: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Parse the files, or a batch of their lines, matching fields to `schema` by position.

        The text is scanned once. Headers are parsed like any other line, then filtered out by hash.
        """
        lines_df = _with_line_position(self.lines() if lines_df is None else lines_df)
        parsed_df = parse_lines(
            lines_df.withColumn("_hash", F.xxhash64("line")), schema
        )
        with cached(_nullify_valid_line_text(parsed_df)) as cached_df:
            joined_df = lookup_join(
                cached_df, self._headers(cached_df, "_hash"), ["_path"]
            )
            yield joined_df.filter("_hash NOT IN (header, xxhash64(''))").select(
                "file_name",
                "line",
                "bad_column",
                "reason",
                *map(quote_identifier, schema.names),
            )

    @contextmanager
    def by_name(self) -> Iterator[DataFrame]:
        """Parse each file using its own header and a schema inferred from all files."""
        lines_df = self.lines()
        headers_df = self._headers(_with_line_position(lines_df), "line")
        schema = infer_schema(lines_df, headers_df, "_path")
        header_names_df = headers_df.withColumn(
            "_names", parse_header_names(F.col("header"))
        )
        data_df = filter_data_lines(lines_df, header_names_df, "_path").select(
            "file_name", "line", "_names"
        )
        parsed_df = parse_lines(data_df, schema, F.col("_names")).drop("_names")
        with cached(_nullify_valid_line_text(parsed_df)) as cached_df:
            yield cached_df

    def _headers(self, lines_df: DataFrame, column: str) -> DataFrame:
        """For each `_path`, return its `file_name` and the first line's `column` as `header`."""
        files_df = (
            lines_df.filter("_in_first_block")
            .groupBy("_path")
            .agg(F.min_by(column, "_position").alias("header"))
        )
        if self.archived_names is None:
            encoded_name = F.replace(
                F.substring_index("_path", "/", -1), F.lit("+"), F.lit("%2B")
            )
            return materialize(
                files_df.withColumn("file_name", F.url_decode(encoded_name)), "headers"
            )
        archived_file = F.regexp_extract("_path", "/archived_file=([0-9a-f]+)/", 1)
        joined_df = files_df.join(
            self.archived_names, archived_file == F.col("archived_file"), "left"
        )
        return materialize(joined_df.drop("archived_file"), "headers")

    @property
    def _options(self) -> dict[str, str]:
        return {"lineSep": self.line_separator} if self.line_separator else {}


def get_archived_headers(archive_df: DataFrame) -> DataFrame:
    """Return each file's `header` from an archive with `file_name`, `line_no` and `line`."""
    first_lines_df = archive_df.filter(F.col("line_no") == 1)
    return materialize_for_size_estimate(
        first_lines_df.select("file_name", F.col("line").alias("header"))
    )


def restore_files(
    archive_df: DataFrame, folder: Location, *partition_by: str
) -> CsvFolder:
    """Restore CSV files from archived lines, partitioned by the given columns.

    Each file becomes a folder of part files that all start with its header, so no single task has
    to write a large file. `CsvFolder` reads the part files under the original file name.
    """
    target_lines = archive_df.count() // (
        4 * get_shuffle_partitions(archive_df.sparkSession)
    )
    lines_per_part = min(max(target_lines, MIN_PART_FILE_LINES), MAX_PART_FILE_LINES)
    partition_cols = [*partition_by, "archived_file", "piece"]
    lines_df = archive_df.withColumns(
        {
            "archived_file": F.sha2("file_name", 256),
            "piece": F.floor(F.col("line_no") / lines_per_part),
        }
    )
    parts_df = materialize(
        lines_df.groupBy("file_name", *partition_cols).agg(
            F.expr("max(if(line_no = 1, line, NULL)) AS line")
        ),
        "pieces",
    )
    header = F.coalesce(F.max("line").over(Window.partitionBy("file_name")), F.lit(""))
    headers_df = parts_df.select(*partition_cols, header.alias("line"))
    (
        lines_df.filter(F.col("line_no") != 1)
        .select(*partition_cols, "line_no", "line")
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .mode("append")
        .text(folder.create().uri)
    )
    return CsvFolder(
        folder, "\n", parts_df.select("archived_file", "file_name").distinct()
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("_path"),
        (F.col("_metadata.file_block_start") == 0).alias("_in_first_block"),
        F.col("value").alias("line"),
    )


def _with_line_position(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("_position", F.monotonically_increasing_id())


def _nullify_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
