"""Booking-specific table definitions, feature specs and latest-record selection."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.features import (
    DerivedFeature,
    FeatureSpec,
    SqlFunction,
    StoredFeatures,
)
from staycast.operators.keys import get_latest_per_key
from staycast.schema import (
    FEATURE_ROW_SCHEMA,
    KEY,
    NIGHTS,
    PREDICTION_ROW_SCHEMA,
    STATUS,
    STORED_FEATURES,
    WEEK_NIGHTS,
    WEEKEND_NIGHTS,
)
from staycast.sources.keyed_table import TableDefinition

# Registered model names.
BASIC_MODEL, FEATURE_MODEL = "basic", "features"

# Model versions used for the prediction table, request scoring and feature lookups, respectively.
PUBLISHED_VERSION = "basic/3"
SERVED_VERSION = "basic/9"
LOOKUP_VERSION = "features/1"

FEATURE_TABLE = TableDefinition(
    "booking_features",
    FEATURE_ROW_SCHEMA,
    [KEY],
    "Cancellation history and price of each booking",
)

PREDICTION_TABLE = TableDefinition(
    "booking_predictions",
    PREDICTION_ROW_SCHEMA,
    [KEY],
    "Predicted status of each loaded booking",
)

SERVED_PREDICTIONS = replace(
    PREDICTION_TABLE,
    name="served_predictions",
    description="Serving copy of the predictions",
)

STAY_LENGTH = DerivedFeature(
    SqlFunction(
        name="stay_length",
        parameters={"week_nights": "int", "weekend_nights": "int"},
        returns="int",
        body="try_add(week_nights, weekend_nights)",
    ),
    output=NIGHTS,
    bindings={"week_nights": WEEK_NIGHTS, "weekend_nights": WEEKEND_NIGHTS},
)

# Features added to each booking by models that use the feature table.
MODEL_FEATURES = FeatureSpec(
    stored=[
        StoredFeatures(FEATURE_TABLE.name, [KEY], list(STORED_FEATURES), found="found")
    ],
    derived=[STAY_LENGTH],
    label=STATUS,
    exclude=["found", "update_timestamp_utc", "load_id"],
)

# Feature specs for externally registered models, keyed by model name.
FEATURES_BY_MODEL = {FEATURE_MODEL: MODEL_FEATURES}


def build_lookup_spec(table: TableDefinition) -> FeatureSpec:
    """Build a spec that looks up a key and returns a `found` flag and all value columns."""
    return FeatureSpec(
        [StoredFeatures(table.name, table.keys, table.values, found="found")]
    )


def get_latest_bookings(bookings_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest row per key across the train and test tables.

    The row with the highest `row_id` is the latest. Ties are resolved in favour of the test table.
    """
    required_columns = dict.fromkeys([KEY, "row_id", "split", *columns])
    keyed_df = bookings_df.filter(F.col(KEY).isNotNull()).select(*required_columns)
    latest_df = get_latest_per_key(keyed_df, [KEY], "row_id", F.col("split") == "test")
    return latest_df.select(*dict.fromkeys([KEY, *columns]))
