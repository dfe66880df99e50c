"""Queries that run the streaming jobs over a replay of the input tables.

Each job restarts from its checkpoint after every input batch to simulate scheduled runs.
Each query returns the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from staycast.bookings import (
    FEATURE_TABLE,
    LOOKUP_VERSION,
    PREDICTION_TABLE,
    PUBLISHED_VERSION,
    SERVED_VERSION,
    build_lookup_spec,
)
from staycast.plans.common import (
    create_feature_warehouse,
    read_table,
    load_stored_model,
)
from staycast.schema import BOOKING_SCHEMA, KEY, STORED_FEATURES
from staycast.sources.dataset import Dataset
from staycast.sources.replay import ArchiveReplay
from staycast.streaming import loads, requests, sync
from staycast.warehouse import Warehouse

_LOADED_AT = "update_timestamp_utc"
_RESPONSE_COLUMNS = ("request_id", "record_no", KEY, "status")


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the serving copy of the feature table and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    replay = ArchiveReplay(spark)
    change_feed = replay.table(dataset.table("feature_changes"), "delivered_at")
    for _ in replay.deliveries():
        sync.sync_features(warehouse, dataset.location(FEATURE_TABLE.name), change_feed)
    return warehouse.table(sync.SERVED_FEATURES.name).select(KEY, *STORED_FEATURES)


def stream_csv_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and append each incoming CSV file; return the train and test rows."""
    warehouse = Warehouse.fresh(spark)
    replay = ArchiveReplay(spark)
    input_dir = replay.csv_files(
        read_table(spark, data_dir, "export_lines"), "delivered_at"
    )
    for _ in replay.deliveries():
        loads.ingest_csv_stream(warehouse, input_dir)
    return (
        warehouse.loads(loads.BOOKING_WITH_FILE_SCHEMA)
        .rows()
        .select("file_name", "split", *BOOKING_SCHEMA.names)
    )


def stream_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows appended to the train and test tables; return the prediction table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    replay = ArchiveReplay(spark)
    model = load_stored_model(spark, data_dir, PUBLISHED_VERSION)
    train_source = replay.table(dataset.table("train_set"), _LOADED_AT)
    test_source = replay.table(dataset.table("test_set"), _LOADED_AT)
    for _ in replay.deliveries():
        loads.score_appended_rows(warehouse, train_source, test_source, model)
    predictions = warehouse.keyed(loads.LIVE_PREDICTIONS).read()
    return predictions.select(KEY, "row_id", "load_id", *PREDICTION_TABLE.values)


def stream_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's metrics per load, updated as test rows are appended."""
    warehouse = Warehouse.fresh(spark)
    replay = ArchiveReplay(spark)
    model = load_stored_model(spark, data_dir, SERVED_VERSION)
    test_source = replay.table(read_table(spark, data_dir, "test_set"), _LOADED_AT)
    for _ in replay.deliveries():
        loads.track_holdout_metrics(warehouse, test_source, model)
    return warehouse.table("hold_out_metrics").drop("test_rows")


def stream_preprocessor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fitted preprocessor as training rows are appended; return its slots."""
    warehouse = Warehouse.fresh(spark)
    replay = ArchiveReplay(spark)
    train_source = replay.table(read_table(spark, data_dir, "train_set"), _LOADED_AT)
    for _ in replay.deliveries():
        loads.fit_preprocessor(warehouse, train_source)
    return warehouse.table("preprocessor")


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with the served model and return the responses."""
    warehouse = Warehouse.fresh(spark)
    replay = ArchiveReplay(spark)
    model = load_stored_model(spark, data_dir, SERVED_VERSION)
    request_log = replay.table(
        read_table(spark, data_dir, "scoring_requests"), "logged_at"
    )
    for _ in replay.deliveries():
        requests.score_request_stream(warehouse, request_log, model)
    return warehouse.table("scoring_answers").select(*_RESPONSE_COLUMNS, "prediction")


def serve_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with a model that looks up and derives its own features."""
    warehouse = create_feature_warehouse(spark, data_dir)
    replay = ArchiveReplay(spark)
    model = load_stored_model(spark, data_dir, LOOKUP_VERSION)
    request_log = replay.table(
        read_table(spark, data_dir, "scoring_requests"), "logged_at"
    )
    for _ in replay.deliveries():
        requests.score_request_stream(warehouse, request_log, model)
    responses = warehouse.table("scoring_answers")
    return responses.select(
        *_RESPONSE_COLUMNS, *model.features.outputs, "probability", "prediction"
    )


def stream_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored features for each incoming lookup request."""
    warehouse = create_feature_warehouse(spark, data_dir)
    replay = ArchiveReplay(spark)
    warehouse.save_spec("feature_lookup", build_lookup_spec(FEATURE_TABLE))
    request_log = replay.table(
        read_table(spark, data_dir, "lookup_requests"), "logged_at"
    )
    for _ in replay.deliveries():
        requests.serve_lookup_stream(warehouse, request_log, "feature_lookup")
    return warehouse.table("lookup_answers").select(
        *_RESPONSE_COLUMNS, *STORED_FEATURES
    )


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request volume, malformed request counts and latency for both endpoints."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    replay = ArchiveReplay(spark)
    scoring_log = replay.table(dataset.table("scoring_requests"), "logged_at")
    lookup_log = replay.table(dataset.table("lookup_requests"), "logged_at")
    for _ in replay.deliveries():
        requests.track_traffic(warehouse, scoring=scoring_log, lookup=lookup_log)
    return warehouse.table("request_traffic")
