from dataclasses import replace

import pytest

from staycast.bookings import FEATURE_TABLE, MODEL_FEATURES, build_lookup_spec
from staycast.operators.features import (
    DerivedFeature,
    FeatureSpec,
    SqlFunction,
    StoredFeatures,
)
from tests.comparison import assert_same_rows, to_comparable_tuples

MINUS = SqlFunction("minus_for_test", {"a": "int", "b": "int"}, "int", "a - b")
PRICE_FEATURES = StoredFeatures("prices", ["k"], ["price"], found="found")


@pytest.fixture
def rows(spark):
    values = [
        ("a", "5", 1),
        ("a", "6", 0),
        ("b", "7", 1),
        ("z", "8", 0),
        (None, "9", 1),
    ]
    return spark.createDataFrame(values, "k string, paid string, y int")


@pytest.fixture
def tables(spark):
    return {
        "prices": spark.createDataFrame([("a", 1), ("b", None)], "k string, price int")
    }.get


def test_training_set_preserves_input_rows(rows, tables):
    margin = DerivedFeature(MINUS, "margin", {"b": "price", "a": "paid"})
    spec = FeatureSpec([PRICE_FEATURES], [margin], label="y", exclude=["paid"])
    assert_same_rows(
        spec.training_set(rows, tables),
        [
            ("a", 1, True, 1, 4),
            ("a", 0, True, 1, 5),
            ("b", 1, True, None, None),
            ("z", 0, False, None, None),
            (None, 1, False, None, None),
        ],
    )


def test_register_replaces_existing_function(spark):
    replace(MINUS, body="a + b").register(spark)
    MINUS.register(spark)
    assert to_comparable_tuples(spark.sql("SELECT minus_for_test(5, 2)")) == [(3,)]


@pytest.mark.parametrize(
    "spec",
    [
        FeatureSpec([replace(PRICE_FEATURES, features=["cost"])], label="y"),
        FeatureSpec([replace(PRICE_FEATURES, keys=["paid"])], label="y"),
        FeatureSpec([PRICE_FEATURES, PRICE_FEATURES], label="y"),
        FeatureSpec(
            [], [DerivedFeature(MINUS, "PAID", {"a": "y", "b": "y"})], label="y"
        ),
        FeatureSpec(
            [], [DerivedFeature(MINUS, "out", {"a": "y", "b": "nowhere"})], label="y"
        ),
        FeatureSpec([], [DerivedFeature(MINUS, "out", {"a": "y"})], label="y"),
        FeatureSpec(label="nowhere"),
        FeatureSpec(label="y", exclude=["y"]),
    ],
)
def test_rejects_invalid_feature_specs(rows, tables, spec):
    with pytest.raises(ValueError):
        spec.training_set(rows, tables)


def test_save_spec_validates_against_feature_tables(spark, warehouse):
    with pytest.raises(LookupError, match="unknown table"):
        warehouse.save_spec("features", build_lookup_spec(FEATURE_TABLE))
    warehouse.keyed(FEATURE_TABLE).replace(
        spark.createDataFrame([], FEATURE_TABLE.schema)
    )
    invalid_lookup = StoredFeatures(FEATURE_TABLE.name, FEATURE_TABLE.keys, ["price"])
    with pytest.raises(ValueError, match="price"):
        warehouse.save_spec("features", FeatureSpec([invalid_lookup]))
    with pytest.raises(LookupError, match="specification"):
        warehouse.load_spec("features")
    warehouse.save_spec("features", MODEL_FEATURES)
    assert warehouse.load_spec("features") == MODEL_FEATURES
