"""Queries that rebuild and upsert the feature table and build training sets from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.bookings import (
    FEATURE_TABLE,
    MODEL_FEATURES,
    STAY_LENGTH,
    get_latest_bookings,
)
from staycast.jobs.feature_store import rebuild_features, upsert_features
from staycast.operators.audits import reconcile_stored_features
from staycast.operators.changes import diff_snapshots
from staycast.operators.columns import conform_to_schema, drop_columns
from staycast.plans.common import (
    RUN_ID,
    create_feature_warehouse,
    create_loaded_warehouse,
    read_table,
)
from staycast.schema import (
    BOOKING_SCHEMA,
    CANCELLATIONS,
    FEATURE_ROW_SCHEMA,
    KEY,
    NIGHTS,
    PRICE,
    STORED_FEATURES,
    WEEK_NIGHTS,
    WEEKEND_NIGHTS,
)
from staycast.sources.dataset import Dataset


def feature_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the feature table with each booking's latest loaded values and return it."""
    return rebuild_features(create_loaded_warehouse(spark, data_dir), RUN_ID).read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new bookings into the feature table and return it with each key's `outcome`."""
    new_bookings = read_table(spark, data_dir, "new_bookings")
    table = upsert_features(
        create_feature_warehouse(spark, data_dir), new_bookings, RUN_ID
    )
    change_type = F.col("change_type")
    outcome = F.when(change_type == "insert", "inserted").when(
        change_type == "update", "updated"
    )
    changed_keys = table.changes().select(KEY, outcome.alias("outcome"))
    return table.read().join(changed_keys, KEY, "left").fillna({"outcome": "kept"})


def feature_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that a rebuild would apply to the feature table."""
    dataset = Dataset(spark, data_dir)
    rebuilt = conform_to_schema(
        get_latest_bookings(dataset.loaded(), *STORED_FEATURES), FEATURE_ROW_SCHEMA
    )
    value_columns = [
        F.col(side)[feature].alias(f"{side}_{suffix}")
        for side in ("old", "new")
        for feature, suffix in ((CANCELLATIONS, "cancellations"), (PRICE, "price"))
    ]
    changes = diff_snapshots(dataset.table(FEATURE_TABLE.name), rebuilt, [KEY])
    return changes.select(KEY, "change_type", *value_columns)


def stay_length_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new booking's stay length with the registered feature function."""
    new_bookings = read_table(spark, data_dir, "new_bookings")
    return STAY_LENGTH.add_to(new_bookings.select(KEY, WEEK_NIGHTS, WEEKEND_NIGHTS))


def training_set_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set by looking up stored features and deriving the stay length."""
    dataset = Dataset(spark, data_dir)
    base_df = drop_columns(dataset.table("train_set"), *STORED_FEATURES)
    return MODEL_FEATURES.training_set(base_df, dataset.table).select(
        "row_id", *BOOKING_SCHEMA.names, NIGHTS
    )


def feature_store_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored features (used in training) with source row values (used in testing)."""
    dataset = Dataset(spark, data_dir)
    return reconcile_stored_features(
        dataset.loaded(), dataset.table(FEATURE_TABLE.name), KEY
    )
