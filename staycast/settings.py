"""Validated settings: namespace, column roles, train/test split and model hyperparameters."""

import json
import re
import tomllib
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql.types import NumericType, StringType, StructType

try:
    import yaml
except ImportError:
    yaml = None

DEFAULT_SETTINGS_FILE = Path(__file__).with_name("default_settings.toml")

_VARIANT_KEYS = {"eta_a", "eta_b", "n_estimators", "max_depth_a", "max_depth_b"}


class SettingsError(ValueError):
    """Raised when settings are incomplete, inconsistent or incompatible with a table schema."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _is_number(value: object) -> bool:
    return type(value) in (int, float)


def _is_name_list(values: object) -> bool:
    return isinstance(values, (list, tuple)) and all(
        isinstance(v, str) and v for v in values
    )


@dataclass(frozen=True)
class Hyperparameters:
    """Training hyperparameters for the gradient-boosted tree classifier.

    `eta` is the learning rate, `reg_lambda` the L2 penalty on leaf values, `min_child_weight` the
    minimum Hessian sum per leaf, and `max_bins` the maximum number of bins per numeric feature.
    """

    eta: float
    n_estimators: int
    max_depth: int
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 256

    def __post_init__(self) -> None:
        _require(
            _is_number(self.eta) and 0 < self.eta <= 1,
            "eta must be above 0 and at most 1",
        )
        for name in ("n_estimators", "max_depth", "max_bins"):
            value = getattr(self, name)
            _require(
                type(value) is int and value > 0, f"{name} must be a positive integer"
            )
        for name in ("reg_lambda", "min_child_weight"):
            value = getattr(self, name)
            _require(
                _is_number(value) and value > 0, f"{name} must be a positive number"
            )


@dataclass(frozen=True)
class Settings:
    """Deployment-specific settings. See `default_settings.toml` for a description of each key."""

    catalog_name: str
    schema_name: str
    target: str
    cat_features: list[str]
    num_features: list[str]
    parameters: Hyperparameters
    ab_test: dict[str, float] | None = None
    test_size: float = 0.2
    seed: int = 42
    tags: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in (self.catalog_name, self.schema_name):
            valid = isinstance(name, str) and re.fullmatch(
                r"[A-Za-z]\w*", name, re.ASCII
            )
            _require(bool(valid), f"{name!r} cannot be part of a namespace")
        _require(_is_name_list([self.target]), "target must be a column name")
        _require(
            _is_name_list(self.cat_features),
            "cat_features must be a list of column names",
        )
        _require(
            _is_name_list(self.num_features),
            "num_features must be a list of column names",
        )
        _require(bool(self.features), "at least one feature is needed")
        columns = [*self.features, self.target]
        _require(len(set(columns)) == len(columns), "a column can have only one role")
        _require(_is_number(self.test_size), "test_size must be a number")
        _require(0 < self.test_size < 1, "test_size must lie between 0 and 1")
        _require(type(self.seed) is int, "seed must be an integer")
        _require(isinstance(self.tags, dict), "tags must map names to text")
        _require(
            _is_name_list([*self.tags, *self.tags.values()]),
            "tags must map names to text",
        )
        if self.ab_test is not None:
            self.variants()

    @classmethod
    def load(cls, path: str | Path = DEFAULT_SETTINGS_FILE) -> "Settings":
        """Read and validate a TOML, JSON or YAML file."""
        values = _parse_settings_file(Path(path))
        try:
            return cls(
                **{**values, "parameters": Hyperparameters(**values["parameters"])}
            )
        except (KeyError, TypeError) as error:
            raise SettingsError(
                f"{path} has missing or unknown settings: {error}"
            ) from error

    @property
    def features(self) -> list[str]:
        return [*self.cat_features, *self.num_features]

    def variants(self) -> dict[str, Hyperparameters]:
        """Return the hyperparameters for each A/B test variant."""
        is_complete = (
            isinstance(self.ab_test, dict) and set(self.ab_test) == _VARIANT_KEYS
        )
        _require(
            is_complete, f"ab_test must have exactly the keys {sorted(_VARIANT_KEYS)}"
        )
        return {
            variant.upper(): replace(
                self.parameters,
                eta=self.ab_test[f"eta_{variant}"],
                n_estimators=self.ab_test["n_estimators"],
                max_depth=self.ab_test[f"max_depth_{variant}"],
            )
            for variant in "ab"
        }

    def with_numeric(self, *engineered_features: str) -> "Settings":
        """Return a copy with engineered features appended to the scaled numeric features."""
        return replace(self, num_features=[*self.num_features, *engineered_features])

    def check_columns(self, schema: StructType) -> None:
        """Validate that the feature and target columns exist and have the expected types."""
        missing = [
            name for name in [*self.features, self.target] if name not in schema.names
        ]
        _require(not missing, f"unknown columns in settings: {missing}")
        for name in self.num_features:
            _require(
                isinstance(schema[name].dataType, NumericType), f"{name} is not numeric"
            )
        _require(
            isinstance(schema[self.target].dataType, StringType),
            "the target must be text",
        )


def _parse_settings_file(path: Path) -> dict:
    parsers = {".toml": tomllib.loads, ".json": json.loads}
    error_types = (OSError, ValueError)
    if yaml is not None:
        parsers |= {".yml": yaml.safe_load, ".yaml": yaml.safe_load}
        error_types += (yaml.YAMLError,)
    _require(
        path.suffix in parsers,
        f"{path} is not TOML, JSON or, with PyYAML installed, YAML",
    )
    try:
        return parsers[path.suffix](path.read_text(encoding="utf-8"))
    except error_types as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
