"""Shared input and setup helpers for queries."""

from pyspark.sql import DataFrame, SparkSession

from staycast.bookings import FEATURE_TABLE, FEATURES_BY_MODEL
from staycast.ml.model import Model
from staycast.ml.registry import Registry
from staycast.sources.csv_files import CsvFolder, restore_files
from staycast.sources.dataset import Dataset
from staycast.sources.scratch import create_scratch_folder
from staycast.warehouse import Warehouse

# Each query uses its own warehouse, so all queries can share one run ID.
RUN_ID = "query"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).table(name)


def open_model_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(Dataset(spark, data_dir).folder, FEATURES_BY_MODEL)


def load_stored_model(spark: SparkSession, data_dir: str, model_key: str) -> Model:
    return open_model_registry(spark, data_dir).load(model_key)


def restore_export_folder(
    spark: SparkSession, data_dir: str, archive_table: str = "export_lines"
) -> CsvFolder:
    """Restore archived CSV files to a scratch folder."""
    return restore_files(
        read_table(spark, data_dir, archive_table),
        create_scratch_folder(spark, "export"),
    )


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse initialized from the input train and test tables and model registry."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.loads().start_from(
        dataset.location("train_set"), dataset.location("test_set")
    )
    warehouse.registry.start_from(dataset.folder)
    return warehouse


def create_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse initialized from the input feature table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.keyed(FEATURE_TABLE).start_from(dataset.location(FEATURE_TABLE.name))
    return warehouse
