"""Declarative feature definitions: feature table lookups and on-demand features.

A `FeatureSpec` is plain data. It is saved with a model or under a name, so that training and
serving derive their features in the same way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.columns import (
    drop_columns,
    check_name_collisions,
    require_columns,
)
from staycast.operators.joins import lookup_join

TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class SqlFunction:
    """A named, typed scalar SQL UDF. Spark inlines its body, so there is no call overhead."""

    name: str
    parameters: dict[str, str]
    returns: str
    body: str

    def register(self, spark: SparkSession, qualified_name: str | None = None) -> None:
        """Register the function, replacing any existing function with the same name.

        With `qualified_name` it is persisted in the catalog; otherwise it is session-scoped.
        """
        parameters = ", ".join(
            f"{name} {dtype}" for name, dtype in self.parameters.items()
        )
        function_type = "FUNCTION" if qualified_name else "TEMPORARY FUNCTION"
        spark.sql(
            f"CREATE OR REPLACE {function_type} {qualified_name or self.name}({parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )


@dataclass(frozen=True)
class DerivedFeature:
    """A feature computed by a SQL function. `bindings` maps each parameter to an input column."""

    function: SqlFunction
    output: str
    bindings: dict[str, str]

    def add_to(self, df: DataFrame) -> DataFrame:
        parameters = self.function.parameters
        if set(self.bindings) != set(parameters):
            raise ValueError(
                f"{self.function.name} needs bindings for exactly {list(parameters)}"
            )
        require_columns(df, self.bindings.values())
        check_name_collisions(df, [self.output])
        self.function.register(df.sparkSession)
        args = [
            F.col(self.bindings[name]).cast(dtype) for name, dtype in parameters.items()
        ]
        return df.withColumn(self.output, F.call_function(self.function.name, *args))


@dataclass(frozen=True)
class StoredFeatures:
    """Features looked up by key from a feature table. Unmatched rows get nulls.

    If `found` is set, a boolean column with that name indicates whether the key matched.
    """

    table: str
    keys: Sequence[str]
    features: Sequence[str]
    found: str | None = None

    @property
    def outputs(self) -> list[str]:
        return [self.found, *self.features] if self.found else list(self.features)

    def read(self, resolve_table: TableResolver) -> DataFrame:
        """Read the table's key and output columns, raising if a key or feature column is missing."""
        features_df = resolve_table(self.table)
        require_columns(features_df, [*self.keys, *self.features])
        if self.found:
            features_df = features_df.withColumn(self.found, F.lit(True))
        return features_df.select(*self.keys, *self.outputs)

    def add_to(self, df: DataFrame, resolve_table: TableResolver) -> DataFrame:
        require_columns(df, self.keys)
        check_name_collisions(df, self.outputs)
        joined_df = lookup_join(df, self.read(resolve_table), self.keys).select(
            *df.columns, *self.outputs
        )
        return joined_df.fillna({self.found: False}) if self.found else joined_df


@dataclass(frozen=True)
class FeatureSpec:
    """The features to add to a base DataFrame, its label column and the columns to exclude."""

    stored: Sequence[StoredFeatures] = field(default_factory=list)
    derived: Sequence[DerivedFeature] = field(default_factory=list)
    label: str | None = None
    exclude: Sequence[str] = field(default_factory=list)

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureSpec":
        """Deserialize a spec from the output of `dataclasses.asdict`."""
        stored = [StoredFeatures(**entry) for entry in data["stored"]]
        derived = [
            DerivedFeature(
                SqlFunction(**entry["function"]), entry["output"], entry["bindings"]
            )
            for entry in data["derived"]
        ]
        return cls(stored, derived, data["label"], data["exclude"])

    @property
    def inputs(self) -> list[str]:
        """The columns that the lookups and functions read."""
        keys = [key for lookup in self.stored for key in lookup.keys]
        return keys + [
            name for feature in self.derived for name in feature.bindings.values()
        ]

    @property
    def outputs(self) -> list[str]:
        stored_cols = [name for lookup in self.stored for name in lookup.outputs]
        return stored_cols + [feature.output for feature in self.derived]

    def add_to(self, df: DataFrame, resolve_table: TableResolver) -> DataFrame:
        """Add the stored features, then the derived features, which may depend on them."""
        for feature in self.stored:
            df = feature.add_to(df, resolve_table)
        for feature in self.derived:
            df = feature.add_to(df)
        return df

    def training_set(self, df: DataFrame, resolve_table: TableResolver) -> DataFrame:
        """Add all features to a labelled DataFrame and drop the excluded columns."""
        if self.label is None or self.label in self.exclude:
            raise ValueError("a training set needs a label that is not excluded")
        require_columns(df, [self.label])
        return drop_columns(self.add_to(df, resolve_table), *self.exclude)
