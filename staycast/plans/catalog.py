"""Queries that read and write tables, functions and models by name in the Spark catalog.

These queries use the configured namespace and replace any external tables of the same name in it.
Replacing a table does not delete its data files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast import bookings
from staycast.bookings import (
    FEATURE_TABLE,
    PREDICTION_TABLE,
    PUBLISHED_VERSION,
    get_latest_bookings,
)
from staycast.jobs import catalog_export, publishing, training
from staycast.ml.model import Model
from staycast.operators.columns import union_with_source, with_label
from staycast.plans.common import RUN_ID, read_table, load_stored_model
from staycast.schema import KEY
from staycast.sources.dataset import Dataset
from staycast.warehouse import Warehouse

# The queries share catalog names, so they must not run concurrently.
_NAMESPACE_LOCK = Lock()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the train and test sets to a new catalog table and read it back by name."""
    with _catalog_warehouse(spark, data_dir) as warehouse:
        namespace = warehouse.namespace()
        namespace.detach("bookings")
        for split in ("train", "test"):
            split_df = read_table(spark, data_dir, f"{split}_set")
            namespace.append(
                "bookings", union_with_source("split", **{split: split_df})
            )
        return namespace.read("bookings")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the feature table in the catalog, insert rows cast to its schema, and return it."""
    features_df = get_latest_bookings(
        Dataset(spark, data_dir).loaded(), *FEATURE_TABLE.values
    )
    with _catalog_warehouse(spark, data_dir) as warehouse:
        namespace = warehouse.namespace()
        table = FEATURE_TABLE
        namespace.replace(table.name, table.schema, table.keys, table.description)
        namespace.insert(table.name, features_df)
        return namespace.read(table.name)


def feature_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a catalog table of published predictions, with keys and a description."""
    model = load_stored_model(spark, data_dir, PUBLISHED_VERSION)
    table = PREDICTION_TABLE
    predictions_df = publishing.prediction_rows(
        Dataset(spark, data_dir).loaded(), model, table
    )
    with _catalog_warehouse(spark, data_dir) as warehouse:
        namespace = warehouse.namespace()
        namespace.create(table.name, predictions_df, table.keys, table.description)
        return namespace.read(table.name)


def share_features_through_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table and stay length, then assemble model inputs in another session."""
    with _catalog_warehouse(spark, data_dir, "train_set", "test_set") as warehouse:
        catalog_export.publish_features(warehouse.namespace())
        consumer_warehouse = warehouse.in_new_session()
        namespace = consumer_warehouse.namespace()
        inputs_df = catalog_export.assemble_features_from_catalog(
            consumer_warehouse.spark, namespace.name
        )
        namespace.create("model_inputs", inputs_df)
        return warehouse.namespace().read("model_inputs")


def republish_with_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch to the feature lookup model and return the serving table with a `changed` flag."""
    with _catalog_warehouse(
        spark, data_dir, "train_set", "test_set", FEATURE_TABLE.name
    ) as warehouse:
        catalog_export.import_catalog_tables(warehouse)
        for model_key in (PUBLISHED_VERSION, bookings.LOOKUP_VERSION):
            model = load_stored_model(spark, data_dir, model_key)
            publishing.publish_predictions(
                warehouse, model, RUN_ID, warehouse.namespace().read
            )
            catalog_export.export_keyed_table(warehouse, PREDICTION_TABLE)
            publishing.expose_predictions(warehouse)
    serving_table = warehouse.keyed(bookings.SERVED_PREDICTIONS)
    updates_df = (
        serving_table.changes()
        .filter("change_type = 'update'")
        .selectExpr(KEY, "true AS changed")
    )
    return serving_table.read().join(updates_df, KEY, "left").fillna({"changed": False})


def hand_over_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new bookings with a newly fitted model, and again after reloading it in another session."""
    with _catalog_warehouse(spark, data_dir, "train_set") as warehouse:
        train_df = warehouse.namespace().read("train_set")
    model = training.fit_signed(train_df, warehouse.settings)
    model.save(warehouse.folder / "saved_model")
    new_bookings_df = with_label(
        read_table(spark, data_dir, "new_bookings"), warehouse.settings.target
    )
    warehouse.snapshot("delivery").replace(model.score(new_bookings_df, "fitted_"))

    consumer_warehouse = warehouse.in_new_session()
    loaded_model = Model.load(consumer_warehouse.folder / "saved_model")
    scored_df = loaded_model.score_checked(consumer_warehouse.table("delivery")).select(
        KEY,
        "label",
        "fitted_probability",
        "probability",
        "prediction",
        F.lit(len(loaded_model.signature.fields)).alias("n_inputs"),
        F.lit(loaded_model.signature.output.field_type).alias("output_type"),
    )
    consumer_warehouse.snapshot("scored_delivery").replace(scored_df)
    return warehouse.table("scored_delivery")


@contextmanager
def _catalog_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[Warehouse]:
    """Lock the namespace, register the input tables in place, and yield a fresh warehouse."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    with _NAMESPACE_LOCK:
        for name in tables:
            warehouse.namespace().attach(
                name, dataset.location(name), dataset.table(name).schema
            )
        yield warehouse
