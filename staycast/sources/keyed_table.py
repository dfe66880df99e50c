"""Tables with one row per key, stored as Parquet files hash-bucketed by key.

A write joins its changes to the affected buckets and rewrites only those. A single rename commits
the new buckets, the manifest of bucket paths and the change feed entries.
A read is a plain scan of the files listed in the manifest.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.operators.changes import diff_snapshots, classify_change
from staycast.operators.columns import (
    cast_columns,
    conform_to_schema,
    union_with_source,
)
from staycast.operators.keys import require_unique_keys
from staycast.schema import BIGINT, STRING, struct_of, types_of
from staycast.sources.location import Location
from staycast.sources.scratch import cached, create_small_dataframe
from staycast.sources.tables import VersionedFolder

BUCKET_ROWS = 2_000_000
MIN_BUCKETS = 8


@dataclass(frozen=True)
class TableDefinition:
    """Schema, primary key and metadata of a keyed table.

    If `sequence` columns are set, a row is replaced only by one with an equal or higher sequence,
    and tombstones retain the sequence of deleted keys. Changes can then be applied out of order.
    """

    name: str
    schema: StructType
    keys: list[str]
    description: str = field(compare=False)
    sequence: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def save(self, folder: Location) -> None:
        (folder / "_table.json").write_json(
            {**vars(self), "schema": self.schema.jsonValue()}
        )

    @classmethod
    def load(cls, folder: Location) -> "TableDefinition":
        metadata = (folder / "_table.json").read_json()
        schema = StructType.fromJson(metadata["schema"])
        sequence = tuple(metadata["sequence"])
        return cls(**{**metadata, "schema": schema, "sequence": sequence})


class _BucketLayout(NamedTuple):
    """Manifest of each bucket's data (`rows`) and tombstone (`deleted`) paths, None if empty.

    `n_rows` is the cumulative insert count and determines when more buckets are needed.
    """

    n_rows: int
    rows: list[str | None]
    deleted: list[str | None]


_EMPTY_LAYOUT = _BucketLayout(0, [None], [None])


class KeyedTable:
    """A keyed table in a folder. Uses the stored definition if none is provided."""

    def __init__(
        self, folder: Location, definition: TableDefinition | None = None
    ) -> None:
        self._spark = folder.spark
        self._versions = VersionedFolder(folder)
        self.definition = definition or self._stored_definition()
        if self.definition is None:
            raise LookupError(f"there is no keyed table at {folder.uri}")
        self._change = struct_of(**types_of(self.definition.schema), change_type=STRING)
        self._versioned_change = struct_of(**types_of(self._change), version=BIGINT)

    def version(self) -> int:
        """Return the latest version number, or -1 before the first write."""
        return self._versions.latest()

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If `wanted` is given, use its keys to prune buckets."""
        layout = self._layout()
        return self._scan(
            layout.rows[bucket] for bucket in self._buckets_of(wanted, layout)
        )

    def changes(self) -> DataFrame:
        """Return the change feed: at most one row per key and `version`, with its `change_type`.

        The feed starts after `start_from`, and restarts when `replace` changes the definition or
        discards the stored `sequence` values.
        """
        folder = self._versions.folder
        paths = [partition.uri for partition in folder.glob("version=*/part=changes")]
        reader = self._spark.read.schema(self._versioned_change).option(
            "basePath", folder.uri
        )
        if not paths:
            return create_small_dataframe(self._spark, [], self._versioned_change)
        return reader.parquet(*paths).select(*self._versioned_change.names)

    def follow(self) -> DataFrame:
        """Return the change feed as a stream."""
        return self._versions.follow(self._versioned_change, "part=changes")

    def start_from(self, table: Location) -> None:
        """Initialize as a shallow clone of a table with unique keys, never modifying its files."""
        if self.version() >= 0:
            raise FileExistsError(f"{self.definition.name} already exists")
        with self._versions[0].publishing() as staging:
            self._describe(
                staging,
                _BucketLayout(self._scan([table.uri]).count(), [table.uri], [None]),
            )

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table, casting the rows to its schema and validating their keys."""
        keys = self.definition.keys
        with cached(conform_to_schema(rows, self.definition.schema)) as source_df:
            require_unique_keys(source_df, keys)
            if (
                self._stored_definition() == self.definition
                and not self.definition.sequence
            ):
                changes_df = diff_snapshots(self.read(), source_df, keys).select(
                    "*", "new.*"
                )
                self._write(changes_df, self._layout())
            else:
                self._write(
                    source_df.withColumn("change_type", F.lit("insert")), _EMPTY_LAYOUT
                )

    def merge(
        self, rows: DataFrame, delete: Column | None = None, token: str | None = None
    ) -> None:
        """Upsert rows by key, or delete them where `delete` is true. Idempotent per `token`.

        No-op changes and rows older than the stored ones are excluded from the change feed.
        """
        if token is not None and self._versions.find(token) is not None:
            return
        if self._stored_definition() not in (None, self.definition):
            raise ValueError(
                f"{self.definition.name} is stored with another definition"
            )
        keys = self.definition.keys
        sequence = self.definition.sequence
        layout = self._layout()
        values = F.struct(*self.definition.values)
        typed_df = cast_columns(rows, types_of(self.definition.schema))
        is_upsert = F.lit(True) if delete is None else ~delete
        with cached(
            typed_df.select(*keys, values.alias("new"), is_upsert.alias("kept"))
        ) as source_df:
            require_unique_keys(source_df, keys)
            target_df = self._stored(layout, self._buckets_of(source_df, layout))
            joined_df = source_df.join(
                target_df.select(*keys, values.alias("old"), "part"), keys, "left"
            )
            change_type = classify_change(
                F.when(F.col("part") == "rows", F.col("old")),
                F.when(F.col("kept"), F.col("new")),
            )
            if sequence:
                new_seq, old_seq = (
                    F.struct(*[f"{side}.{c}" for c in sequence])
                    for side in ("new", "old")
                )
                # Record a tombstone even for a missing key, so it supersedes a late-arriving insert.
                is_newer_delete = (new_seq > old_seq) & ~F.col("kept")
                change_type = F.when(is_newer_delete, "delete").when(
                    new_seq >= old_seq, change_type
                )
            changes_df = joined_df.select(
                *keys, "new.*", change_type.alias("change_type")
            )
            self._write(
                changes_df.filter(F.col("change_type").isNotNull()), layout, token
            )

    def _write(
        self, changes_df: DataFrame, old_layout: _BucketLayout, token: str | None = None
    ) -> None:
        """Commit the next version, rebucketing the table if it needs more buckets."""
        version_folder = self._versions[self.version() + 1]
        with version_folder.publishing() as staging:
            (staging / "part=changes").write_table(
                conform_to_schema(changes_df, self._change)
            )
            changes_df = (staging / "part=changes").read_table(self._change)
            n_inserts, affected_buckets = changes_df.agg(
                F.count_if(F.col("change_type") == "insert"),
                F.collect_set(self._bucket(len(old_layout.rows))),
            ).first()
            new_layout = _BucketLayout(
                old_layout.n_rows + n_inserts,
                list(old_layout.rows),
                list(old_layout.deleted),
            )
            if len(old_layout.rows) < max(MIN_BUCKETS, new_layout.n_rows / BUCKET_ROWS):
                n_buckets = max(
                    MIN_BUCKETS, 2 * math.ceil(new_layout.n_rows / BUCKET_ROWS)
                )
                new_layout = _BucketLayout(
                    new_layout.n_rows, [None] * n_buckets, [None] * n_buckets
                )
                affected_buckets = range(len(old_layout.rows))

            part = F.expr("if(change_type = 'delete', 'deleted', 'rows')")
            changed_rows_df = changes_df.withColumn("part", part).drop("change_type")
            if not self.definition.sequence:
                changed_rows_df = changed_rows_df.filter("part = 'rows'")
            merged_df = (
                self._stored(old_layout, affected_buckets)
                .join(changes_df, self.definition.keys, "anti")
                .unionByName(changed_rows_df)
                .withColumn("bucket", self._bucket(len(new_layout.rows)))
            )
            staging.write_table(
                merged_df.repartition(len(new_layout.rows), "bucket"), "part", "bucket"
            )
            for part_name, paths in (
                ("rows", new_layout.rows),
                ("deleted", new_layout.deleted),
            ):
                for bucket in affected_buckets:
                    paths[bucket] = None
                for bucket in VersionedFolder(
                    staging / f"part={part_name}", "bucket"
                ).numbers():
                    paths[bucket] = (
                        version_folder / f"part={part_name}" / f"bucket={bucket}"
                    ).uri
            self._describe(staging, new_layout)
            if token is not None:
                VersionedFolder.mark(staging, token)

    def _bucket(self, n_buckets: int) -> Column:
        schema = self.definition.schema
        keys = [
            F.col(key).try_cast(schema[key].dataType) for key in self.definition.keys
        ]
        return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))

    def _buckets_of(
        self, rows: DataFrame | None, layout: _BucketLayout
    ) -> Iterable[int]:
        if rows is None or len(layout.rows) == 1:
            return range(len(layout.rows))
        return rows.agg(F.collect_set(self._bucket(len(layout.rows)))).first()[0]

    def _stored(self, layout: _BucketLayout, buckets: Iterable[int]) -> DataFrame:
        """Union the buckets' rows and tombstones, with a `part` column identifying the source."""
        return union_with_source(
            "part",
            rows=self._scan(layout.rows[bucket] for bucket in buckets),
            deleted=self._scan(layout.deleted[bucket] for bucket in buckets),
        )

    def _scan(self, folders: Iterable[str | None]) -> DataFrame:
        if paths := list(filter(None, folders)):
            return self._spark.read.schema(self.definition.schema).parquet(*paths)
        return create_small_dataframe(self._spark, [], self.definition.schema)

    def _describe(self, staging: Location, layout: _BucketLayout) -> None:
        self.definition.save(staging)
        (staging / "_layout.json").write_json(layout._asdict())

    def _layout(self) -> _BucketLayout:
        if (version := self.version()) < 0:
            return _EMPTY_LAYOUT
        return _BucketLayout(**(self._versions[version] / "_layout.json").read_json())

    def _stored_definition(self) -> TableDefinition | None:
        version = self.version()
        return TableDefinition.load(self._versions[version]) if version >= 0 else None
