"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.session import session_defaults
from staycast.sources.location import Location

# Without this, a small cached DataFrame keeps all shuffle partitions and writes one file for each.
_COALESCE_CACHED_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scoped_folders: ContextVar[list[Location]] = ContextVar("made_in_scope")


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset, and gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = Location(spark, f"file:{tempfile.gettempdir()}")
        sc.setCheckpointDir(temp_folder.new_child("staycast", temporary=True).uri)
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def enable_checkpoints(spark: SparkSession) -> None:
    """Point `checkpoint()` at the shared folder, even if it was configured after startup."""
    folder = get_checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder.uri)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create a checkpoint subfolder, deleted when its `scratch_scope` or the application exits."""
    folder = get_checkpoint_folder(spark).new_child(prefix, temporary=True)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch folders created in the block. They must not be read afterwards."""
    created_folders: list[Location] = []
    reset_token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in created_folders:
            folder.release()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads from it."""
    folder = create_scratch_folder(rows.sparkSession, prefix)
    folder.write_table(rows)
    return folder.read_table(rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit."""
    with session_defaults(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid starting Python workers."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
