"""Storage layout for the tables, models and streaming checkpoints of one namespace."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.bookings import FEATURES_BY_MODEL
from staycast.ml.registry import Registry
from staycast.operators.features import FeatureSpec
from staycast.schema import BOOKING_SCHEMA
from staycast.session import get_shuffle_partitions
from staycast.settings import Settings
from staycast.sources.catalog import Namespace
from staycast.sources.keyed_table import KeyedTable, TableDefinition
from staycast.sources.location import Location
from staycast.sources.scratch import get_checkpoint_folder
from staycast.sources.tables import (
    TrainTestTables,
    LogTable,
    SnapshotTable,
    VersionedFolder,
)

_SPLIT_BY_TABLE = {"train_set": "train", "test_set": "test"}


class Warehouse:
    """Access to all job outputs, stored under `<root>/<catalog_name>/<schema_name>`."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self._root = root
        self.folder = (
            Location(spark, root) / settings.catalog_name / settings.schema_name
        )
        self.registry = Registry(self.folder / "models", FEATURES_BY_MODEL)

    @classmethod
    def fresh(
        cls, spark: SparkSession, settings: Settings | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in shared cluster storage, with default settings if omitted."""
        root = get_checkpoint_folder(spark).new_child("warehouse")
        return cls(spark, root.uri, settings or Settings.load())

    def in_new_session(self) -> "Warehouse":
        """Return this warehouse in a new session that shares only the cluster and the catalog."""
        session = self.spark.newSession()
        session.conf.set(
            "spark.sql.shuffle.partitions", get_shuffle_partitions(self.spark)
        )
        return Warehouse(session, self._root, self.settings)

    def namespace(self) -> Namespace:
        """Return the configured namespace, using the session catalog if its catalog is not set up."""
        catalog = self.settings.catalog_name
        schema = self.settings.schema_name
        has_catalog = (
            self.spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None
        )
        return Namespace(
            f"{catalog}.{schema}" if has_catalog else schema, self.folder / "catalog"
        )

    def loads(self, schema: StructType = BOOKING_SCHEMA) -> TrainTestTables:
        return TrainTestTables(self.folder / "loads", schema)

    def keyed(self, definition: TableDefinition) -> KeyedTable:
        return KeyedTable(self.folder / "keyed" / definition.name, definition)

    def log(self, name: str) -> LogTable:
        return LogTable(self.folder / "logs" / name)

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.folder / "snapshots" / name)

    def table(self, name: str, wanted: DataFrame | None = None) -> DataFrame:
        """Read the current rows of a table by name. Keyed tables may prune keys not in `wanted`."""
        if name in _SPLIT_BY_TABLE:
            return self.loads().read(_SPLIT_BY_TABLE[name])
        if (self.folder / "keyed" / name).exists():
            return KeyedTable(self.folder / "keyed" / name).read(wanted)
        for table in (self.log(name), self.snapshot(name)):
            if table.folder.exists():
                return table.read()
        raise LookupError(f"unknown table: {name}")

    def quarantine(self, name: str, rejected_df: DataFrame, token: str) -> DataFrame:
        """Append rows to the quarantine table `rejected_<name>`, once per token, and return them.

        The token identifies a run or an input batch and is stored in the `rejected_in` column.
        """
        tagged_df = rejected_df.withColumn("rejected_in", F.lit(token))
        return self.log(f"rejected_{name}").append(tagged_df, token).drop("rejected_in")

    def checkpoint(self, job_name: str) -> Location:
        return self.folder / "checkpoints" / job_name

    def save_spec(self, name: str, spec: FeatureSpec) -> None:
        """Validate a feature spec's table, key and feature names, then save it as a new version."""
        for lookup in spec.stored:
            lookup.read(self.table)
        versions = VersionedFolder(self.folder / "specs" / name)
        with versions[versions.latest() + 1].publishing() as staging_dir:
            (staging_dir / "spec.json").write_json(asdict(spec))

    def load_spec(self, name: str) -> FeatureSpec:
        versions = VersionedFolder(self.folder / "specs" / name)
        if versions.latest() < 0:
            raise LookupError(f"unknown lookup specification: {name}")
        return FeatureSpec.from_dict(
            (versions[versions.latest()] / "spec.json").read_json()
        )
