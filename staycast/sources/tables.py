"""Parquet tables in which each write adds a new folder.

A write goes to a hidden staging folder and is committed with a single rename, so a failed job
exposes no partial output. Data is never overwritten or deleted. A table supports one writer at a
time. A write can carry an idempotency token, which lets a restarted job detect that the write has
already been committed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.operators.columns import conform_to_schema, union_with_source
from staycast.schema import BIGINT, STRING, TIMESTAMP, struct_of, types_of
from staycast.sources.location import Location, safe_file_name


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with one subfolder per version: `<column>=0`, `<column>=1` and so on."""

    folder: Location
    column: str = "version"

    def __getitem__(self, version: int) -> Location:
        return self.folder / f"{self.column}={version}"

    def numbers(self) -> list[int]:
        return sorted(map(self._number, self.folder.glob(f"{self.column}=*")))

    def latest(self) -> int:
        """Return the latest version number, or -1 if there are no versions."""
        return max(self.numbers(), default=-1)

    def find(self, token: str) -> int | None:
        """Return the version marked with the idempotency token, if any."""
        markers = self.folder.glob(f"{self.column}=*/_token-{safe_file_name(token)}")
        return self._number(markers[0].parent) if markers else None

    def follow(self, schema: StructType, subfolder: str = "") -> DataFrame:
        """Stream the rows of each new version, optionally limited to one of its subfolders."""
        stream_df = (self.folder / f"{self.column}=*" / subfolder).watch(schema)
        version = F.regexp_extract(
            "_metadata.file_path", rf".*/{self.column}=(\d+)/", 1
        )
        return stream_df.withColumn(self.column, version.cast("bigint"))

    @staticmethod
    def mark(staging_dir: Location, token: str) -> None:
        (staging_dir / f"_token-{safe_file_name(token)}").write_json(token)

    @staticmethod
    def _number(version: Location) -> int:
        return int(version.name.partition("=")[2])


@dataclass(frozen=True)
class LogTable:
    """An append-only table, such as a quarantine table or the run log."""

    folder: Location

    def append(self, rows: DataFrame, token: str) -> DataFrame:
        """Append the rows unless the token was already used, and return the rows stored for it."""
        part_dir = self._part(token)
        if not part_dir.exists():
            with part_dir.publishing() as staging_dir:
                staging_dir.write_table(rows)
        return part_dir.read_table(rows.schema)

    def read(self, token: str | None = None) -> DataFrame:
        """Read all rows, or only those appended with the given token."""
        location = self.folder if token is None else self._part(token)
        return location.spark.read.parquet(location.uri, recursiveFileLookup=True)

    def _part(self, token: str) -> Location:
        return self.folder / f"part-{safe_file_name(token)}"


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully replaced on each write. Readers see the latest committed version."""

    folder: Location

    def replace(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write a new version and read it back."""
        versions = VersionedFolder(self.folder)
        with versions[versions.latest() + 1].publishing() as staging_dir:
            staging_dir.write_table(rows, *partition_by)
            (staging_dir / "_schema.json").write_json(rows.schema.jsonValue())
        return self.read()

    def read(self) -> DataFrame:
        versions = VersionedFolder(self.folder)
        latest_dir = versions[versions.latest()]
        schema = StructType.fromJson((latest_dir / "_schema.json").read_json())
        return latest_dir.read_table(schema).select(*schema.names)


class TrainTestTables:
    """The train and test tables, which each load appends to atomically.

    A load is the folder `load_id=<n>` with the partitions `split=train` and `split=test`, so a
    single rename commits it to both tables. The load id also serves as the table version.
    """

    def __init__(self, folder: Location, columns: StructType) -> None:
        self._loads = VersionedFolder(folder, "load_id")
        self._origin = folder / "_origin.json"
        self._delivered = struct_of(**types_of(columns), split=STRING)
        self._table = struct_of(
            row_id=BIGINT,
            **types_of(columns),
            update_timestamp_utc=TIMESTAMP,
            load_id=BIGINT,
        )
        self._both = struct_of(**types_of(self._table), split=STRING)

    def start_from(self, train: Location | str, test: Location | str) -> None:
        """Initialize from two existing, read-only base tables, given as folders or catalog names."""
        if self._origin.exists() or self._loads.numbers():
            raise FileExistsError(f"{self._loads.folder.uri} already holds tables")
        origins = {
            split: {"name": table} if isinstance(table, str) else {"uri": table.uri}
            for split, table in (("train", train), ("test", test))
        }
        self._inherited(origins)
        self._origin.write_json(origins)

    def starts_from_catalog(self) -> bool:
        origins = self._origin.read_json() if self._origin.exists() else {}
        return any("name" in origin for origin in origins.values())

    def rows(self) -> DataFrame:
        """Return the union of both tables, with a `split` column identifying each row's table."""
        appended_df = self._loads.folder.create().read_table(self._both)
        if not self._origin.exists():
            return appended_df
        return appended_df.unionByName(self._inherited(self._origin.read_json()))

    def read(self, split: str, version: int | None = None) -> DataFrame:
        """Read the train or test table, optionally as of the load id `version`."""
        split_df = self.rows().filter(F.col("split") == split).drop("split")
        return split_df if version is None else as_of_load(split_df, version)

    def inserts(self, load_id: int) -> DataFrame:
        """Return the rows that the given load inserted into either table."""
        return self.rows().filter(F.col("load_id") == load_id)

    def follow(self, split: str) -> DataFrame:
        """Stream the rows that `append` inserts into the train or test table."""
        return self._loads.follow(self._table, f"split={split}")

    def version(self, split: str) -> int:
        """Return the maximum load id in the train or test table, or -1 if it is empty."""
        return self.read(split).agg(F.coalesce(F.max("load_id"), F.lit(-1))).first()[0]

    def find(self, token: str) -> int | None:
        """Return the id of the load written with the idempotency token, if any."""
        return self._loads.find(token)

    def append(self, rows: DataFrame, token: str) -> int:
        """Add row ids and a timestamp, append the rows once per token and return the load id.

        The rows must have a `split` column.
        """
        existing_load_id = self.find(token)
        if existing_load_id is not None:
            return existing_load_id
        last_load_id, last_row_id = self._last_ids()
        load_df = conform_to_schema(rows, self._delivered).withColumns(
            {
                "row_id": F.monotonically_increasing_id() + (last_row_id + 1),
                "update_timestamp_utc": F.current_timestamp(),
            }
        )
        with self._loads[last_load_id + 1].publishing() as staging_dir:
            staging_dir.write_table(load_df, "split")
            VersionedFolder.mark(staging_dir, token)
        return last_load_id + 1

    def _inherited(self, origins: dict[str, dict]) -> DataFrame:
        """Read the base tables, raising an error if a table or a required column is missing."""

        def read_base_table(
            name: str | None = None, uri: str | None = None
        ) -> DataFrame:
            if name is None:
                return Location(self._origin.spark, uri).read_table(self._table)
            return conform_to_schema(self._origin.spark.table(name), self._table)

        return union_with_source(
            "split",
            **{split: read_base_table(**origin) for split, origin in origins.items()},
        )

    def _last_ids(self) -> tuple[int, int]:
        """Return the maximum load id and row id, taking the row id from the latest non-empty load."""
        load_ids = self._loads.numbers()
        for load_id in reversed(load_ids):
            last_row_id = (
                self._loads[load_id]
                .read_table(self._both)
                .agg(F.max("row_id"))
                .first()[0]
            )
            if last_row_id is not None:
                return load_ids[-1], last_row_id
        base_max_ids = self.rows().agg(F.max("load_id"), F.max("row_id")).first()
        last_load_id, last_row_id = [
            -1 if value is None else value for value in base_max_ids
        ]
        return max([last_load_id, *load_ids]), last_row_id


def as_of_load(df: DataFrame, load_id: int) -> DataFrame:
    """Return an append-only table as of the given load. Partition pruning skips later loads."""
    return df.filter(F.col("load_id") <= load_id)
