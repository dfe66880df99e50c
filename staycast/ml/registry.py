"""Versioned model registry backed by the `model_versions` and `model_trees` tables.

Any program that reads Parquet can score with these models. Model keys are `<name>/<version>`.
"""

import re
from collections.abc import Mapping
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.ml.forest import Forest, Node
from staycast.ml.model import Model
from staycast.ml.preprocessing import Preprocessor, Slot
from staycast.operators.features import FeatureSpec
from staycast.schema import MODEL_TREE_SCHEMA, MODEL_VERSION_SCHEMA
from staycast.settings import Hyperparameters
from staycast.sources.location import Location
from staycast.sources.scratch import create_small_dataframe
from staycast.sources.tables import VersionedFolder

_VERSIONS = "model_versions.parquet"
_TREES = "model_trees.parquet"
_DETAILS = "model.json"


class Registry:
    """A folder containing the two base tables and any versions registered afterwards.

    Each new version is a subfolder with its rows of both tables, so it is published atomically.
    The base tables cannot store feature lookups, so `features` supplies them by model name.
    """

    def __init__(
        self, folder: Location, features: Mapping[str, FeatureSpec] | None = None
    ) -> None:
        self._features = features or {}
        self._folder = folder
        self._origin = folder / "_origin.json"

    def start_from(self, source: Location) -> None:
        """Use the two tables in `source` as this registry's read-only base tables."""
        self._origin.write_json(source.uri)

    def versions(self) -> DataFrame:
        return self._table(_VERSIONS, MODEL_VERSION_SCHEMA)

    def trees(self) -> DataFrame:
        return self._table(_TREES, MODEL_TREE_SCHEMA)

    def describe(self, model_key: str) -> Row:
        """Return the model's row in `versions`, which includes its training table version."""
        version = self.versions().filter(F.col("model_key") == model_key).first()
        if version is None:
            raise LookupError(f"unknown model: {model_key}")
        return version

    def preprocessor(self, model_key: str) -> Preprocessor:
        """Load the model's preprocessor without reading its trees."""
        return _load_preprocessor(self.describe(model_key))

    def load(self, model_key: str) -> Model:
        return self._assemble([self.describe(model_key)])[model_key]

    def load_many(self, model_keys: list[str]) -> dict[str, Model]:
        """Return the requested models by key, skipping unknown keys."""
        return self._assemble(
            self.versions().filter(F.col("model_key").isin(model_keys)).collect()
        )

    def latest_version(self, name: str) -> int:
        """Return the highest version number for `name`, or 0 if none is registered."""
        version_number = F.substring("model_key", len(name) + 2, 18).try_cast("bigint")
        versions_df = self.versions().filter(F.col("model_key").startswith(f"{name}/"))
        return versions_df.agg(F.max(version_number)).first()[0] or 0

    def latest_key(self, name: str) -> str:
        return f"{name}/{self.latest_version(name)}"

    def find(self, name: str, run_id: str) -> str | None:
        """Return the key of the model that `run_id` registered under `name`, or None."""
        version = self._registered(name).find(run_id)
        return None if version is None else f"{name}/{version}"

    def register(
        self,
        name: str,
        model: Model,
        *,
        run_id: str,
        parameters: Hyperparameters,
        tags: Mapping[str, str],
        load_id: int,
    ) -> str:
        """Store the model as the next version of `name` and return its key. Idempotent per run."""
        if not re.fullmatch(r"[A-Za-z][\w.-]*", name, re.ASCII):
            raise ValueError(f"{name!r} cannot be the name of a model")
        existing_key = self.find(name, run_id)
        if existing_key is not None:
            return existing_key
        version_number = self.latest_version(name) + 1
        model_key = f"{name}/{version_number}"
        version = {
            **tags,
            **asdict(parameters),
            "model_key": model_key,
            "load_id": load_id,
            "base_margin": model.forest.base_margin,
            "slots": model.preprocessor.slots,
        }
        trees = [
            {"model_key": model_key, "tree_no": tree_no, "nodes": nodes}
            for tree_no, nodes in model.forest.trees.items()
        ]
        spark = self._folder.spark
        with self._registered(name)[version_number].publishing() as staging_dir:
            (staging_dir / _VERSIONS).write_table(
                create_small_dataframe(spark, [version], MODEL_VERSION_SCHEMA)
            )
            (staging_dir / _TREES).write_table(
                create_small_dataframe(spark, trees, MODEL_TREE_SCHEMA)
            )
            (staging_dir / _DETAILS).write_json(model.details())
            VersionedFolder.mark(staging_dir, run_id)
        return model_key

    def _registered(self, name: str) -> VersionedFolder:
        return VersionedFolder(self._folder / "registered" / name)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        spark = self._folder.spark
        base_dir = (
            Location(spark, self._origin.read_json())
            if self._origin.exists()
            else self._folder
        )
        paths = [base_dir / name] if (base_dir / name).exists() else []
        paths += self._folder.glob(f"registered/*/version=*/{name}")
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*[path.uri for path in paths])

    def _assemble(self, versions: list[Row]) -> dict[str, Model]:
        trees = {version.model_key: {} for version in versions}
        trees_table = (
            self.trees().filter(F.col("model_key").isin(list(trees))).toArrow()
        )
        for model_key, tree_no, nodes in _unpack_trees(trees_table.sort_by("tree_no")):
            trees[model_key][tree_no] = nodes
        return {
            row.model_key: self._model(row, trees[row.model_key]) for row in versions
        }

    def _model(self, version: Row, trees: dict[int, list[Node]]) -> Model:
        name, _, version_number = version.model_key.rpartition("/")
        forest = Forest(version.base_margin, trees)
        model = Model(
            _load_preprocessor(version), forest, features=self._features.get(name)
        )
        details_path = self._registered(name)[version_number] / _DETAILS
        return (
            model.with_details(details_path.read_json())
            if details_path.exists()
            else model
        )


def _load_preprocessor(version: Row) -> Preprocessor:
    return Preprocessor(tuple(Slot(*slot) for slot in version.slots))


def _unpack_trees(trees: pa.Table) -> list[tuple[str, int, list[Node]]]:
    """Convert `model_trees` rows to tuples. Columnar conversion is much faster than row by row."""
    node_lists = trees["nodes"].combine_chunks()
    columns = [column.to_numpy().tolist() for column in node_lists.flatten().flatten()]
    nodes = list(map(Node._make, zip(*columns)))
    end_offsets = node_lists.value_lengths().to_numpy().cumsum().tolist()
    nodes_per_tree = [
        nodes[start:end] for start, end in zip([0, *end_offsets], end_offsets)
    ]
    return list(
        zip(
            trees["model_key"].to_pylist(), trees["tree_no"].to_pylist(), nodes_per_tree
        )
    )
