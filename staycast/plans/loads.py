"""Queries that split and append incoming bookings and audit the train and test tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.bookings import PUBLISHED_VERSION
from staycast.jobs import preparation
from staycast.operators import audits
from staycast.operators.columns import drop_columns, with_label
from staycast.operators.splitting import split_by_key, split_exactly
from staycast.plans.common import (
    RUN_ID,
    restore_export_folder,
    create_loaded_warehouse,
    read_table,
    open_model_registry,
)
from staycast.schema import BOOKING_SCHEMA, KEY, LOAD_COLUMNS, STATUS
from staycast.settings import Settings
from staycast.sources.dataset import Dataset
from staycast.sources.tables import as_of_load
from staycast.warehouse import Warehouse


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming row a `split`. The test set is deterministic and has an exact size."""
    settings = Settings.load()
    new_bookings = read_table(spark, data_dir, "new_bookings")
    return split_exactly(new_bookings, settings.test_size, settings.seed)


def stable_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming key with its row count and a split that is stable across resends."""
    warehouse = Warehouse.fresh(spark)
    settings = warehouse.settings
    loads = warehouse.loads()
    new_bookings = read_table(spark, data_dir, "new_bookings")
    loads.append(
        split_by_key(new_bookings, [KEY], settings.test_size, settings.seed), RUN_ID
    )
    key_counts = loads.rows().groupBy(KEY, "split").agg(F.count("*").alias("n_rows"))
    return key_counts.select(KEY, "n_rows", "split")


def prepare_train_test_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export into the train and test tables; return the appended rows."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    load_id = preparation.split_export(
        warehouse, restore_export_folder(spark, data_dir), RUN_ID
    )
    return (
        warehouse.loads()
        .inserts(load_id)
        .select("split", "load_id", *BOOKING_SCHEMA.names)
    )


def append_unseen_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the incoming rows that are not yet in the train or test table."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    new_bookings = read_table(spark, data_dir, "new_bookings")
    load_id = preparation.append_unseen(warehouse, new_bookings, RUN_ID)
    return (
        warehouse.loads()
        .inserts(load_id)
        .select("split", "load_id", *BOOKING_SCHEMA.names)
    )


def training_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of the train table that the published model was trained on."""
    model_metadata = open_model_registry(spark, data_dir).describe(PUBLISHED_VERSION)
    return as_of_load(read_table(spark, data_dir, "train_set"), model_metadata.load_id)


def split_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column, distinct key and label counts for each split, even if it is empty."""
    dataset = Dataset(spark, data_dir)
    n_train_columns, n_test_columns = (
        len(drop_columns(dataset.location(name).read_table(), *LOAD_COLUMNS).columns)
        for name in ("train_set", "test_set")
    )
    return audits.split_sizes(with_label(dataset.loaded(), STATUS), KEY).selectExpr(
        "split",
        "n_rows",
        f"if(split = 'train', {n_train_columns}, {n_test_columns}) AS n_columns",
        "* EXCEPT (split, n_rows)",
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the loaded rows that would violate a primary key."""
    return audits.key_violations(
        Dataset(spark, data_dir).loaded(), KEY, BOOKING_SCHEMA.names
    )


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings present in both splits. This leakage inflates the holdout metrics."""
    labelled = with_label(Dataset(spark, data_dir).loaded(), STATUS)
    return audits.split_overlap(labelled, KEY, BOOKING_SCHEMA.names)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, unchanged and changed rows per load, which helps detect duplicate loads."""
    return audits.count_resends_per_load(
        Dataset(spark, data_dir).loaded(), KEY, BOOKING_SCHEMA.names
    )
