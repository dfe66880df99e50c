"""Paths on the cluster's shared file system."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Approximate micro-batch size limit. Streams process a backlog as whole files, oldest first.
MAX_BATCH_BYTES = 32 << 30


def safe_file_name(token: str) -> str:
    """Hash arbitrary text into a safe file name."""
    return hashlib.sha256(token.encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.uri.rstrip("/").rpartition("/")[0] or ".")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def create(self) -> "Location":
        fs, path = self._hadoop()
        fs.mkdirs(path)
        return self

    def new_child(self, prefix: str, temporary: bool = False) -> "Location":
        """Create a uniquely named subfolder. If `temporary`, it is deleted when Spark exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        if temporary:
            fs, path = child._hadoop()
            fs.deleteOnExit(path)
        return child

    def release(self) -> None:
        """Delete this folder now, but only if the current run created it as temporary."""
        fs, path = self._hadoop()
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)

    def glob(self, pattern: str) -> list["Location"]:
        fs, path = (self / pattern)._hadoop()
        matches = fs.globStatus(path) or []
        return [Location(self.spark, status.getPath().toString()) for status in matches]

    def move_to(self, target: "Location") -> None:
        """Rename to `target`. Raise if it already exists."""
        fs, path = self._hadoop()
        target.parent.create()
        if target.exists() or not fs.rename(path, target._hadoop()[1]):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a hidden staging folder and rename it to this location on success.

        The commit is atomic, so readers never see a partial write.
        """
        staging = (self.parent / "_drafts").new_child("draft")
        yield staging
        staging.move_to(self)

    def read_json(self) -> Any:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write `value` to a new JSON file. Raise if the file already exists."""
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        """Read as Parquet. An explicit schema skips an inference job and allows an empty folder."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.uri)

    def write_table(self, df: DataFrame, *partition_by: str) -> None:
        """Append `df` as Parquet files, leaving existing files unchanged."""
        df.write.parquet(
            self.uri, mode="append", partitionBy=list(partition_by) or None
        )

    def watch(
        self, schema: StructType, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Stream files from this folder recursively, regardless of file age."""
        reader = self.spark.readStream.options(
            maxFileAge="36500d",
            recursiveFileLookup=True,
            maxBytesPerTrigger=MAX_BATCH_BYTES,
        )
        return reader.load(self.uri, file_format, schema, **options)

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
