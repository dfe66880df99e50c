"""Import and export tables and functions through the Spark catalog, using the configured names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.bookings import (
    FEATURE_TABLE,
    PREDICTION_TABLE,
    STAY_LENGTH,
    get_latest_bookings,
)
from staycast.operators.columns import conform_to_schema, union_with_source
from staycast.operators.joins import lookup_join
from staycast.schema import KEY, NIGHTS, STATUS, WEEK_NIGHTS, WEEKEND_NIGHTS
from staycast.sources.catalog import Namespace
from staycast.sources.keyed_table import TableDefinition
from staycast.warehouse import Warehouse


def import_catalog_tables(warehouse: Warehouse) -> None:
    """Bootstrap an empty warehouse from the catalog's train and test tables, whoever wrote them."""
    namespace = warehouse.namespace()
    warehouse.loads().start_from(
        namespace.qualified("train_set"), namespace.qualified("test_set")
    )


def export_tables(warehouse: Warehouse) -> None:
    """Overwrite the catalog's train, test, feature and prediction tables with the current data."""
    namespace = warehouse.namespace()
    if warehouse.loads().starts_from_catalog():
        raise ValueError(
            "the catalog's train and test tables are this warehouse's own source"
        )
    for table_name in ("train_set", "test_set"):
        namespace.create(table_name, warehouse.table(table_name))
    for keyed_table in (FEATURE_TABLE, PREDICTION_TABLE):
        export_keyed_table(warehouse, keyed_table)


def export_keyed_table(warehouse: Warehouse, table: TableDefinition) -> None:
    """Overwrite a keyed table in the catalog. On failure, the previous version remains readable."""
    df = warehouse.keyed(table).read()
    warehouse.namespace().create(table.name, df, table.keys, table.description)


def publish_features(namespace: Namespace) -> None:
    """Publish the feature table and stay length function alongside the train and test tables."""
    table = FEATURE_TABLE
    function = STAY_LENGTH.function
    bookings_df = union_with_source(
        "split", train=namespace.read("train_set"), test=namespace.read("test_set")
    )
    features_df = conform_to_schema(
        get_latest_bookings(bookings_df, *table.values), table.schema
    )
    namespace.create(table.name, features_df, table.keys, table.description)
    function.register(bookings_df.sparkSession, namespace.qualified(function.name))


def assemble_features_from_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Build model inputs from the output of `publish_features`, in any session using the catalog."""
    train_df, test_df, features_df = (
        spark.table(f"{namespace}.{name}")
        for name in ("train_set", "test_set", FEATURE_TABLE.name)
    )
    nights = F.expr(
        f"{namespace}.{STAY_LENGTH.function.name}({WEEK_NIGHTS}, {WEEKEND_NIGHTS})"
    )
    base_columns = ["split", "row_id", KEY, STATUS]
    bookings_df = union_with_source("split", train=train_df, test=test_df).select(
        *base_columns, nights.alias(NIGHTS)
    )
    return lookup_join(bookings_df, features_df, [KEY]).select(
        *base_columns, *FEATURE_TABLE.values, NIGHTS
    )
