"""Test streaming jobs with different batch boundaries and crashes between write and commit."""

import math
from collections import Counter

import pytest

from staycast.bookings import FEATURE_TABLE, PREDICTION_TABLE, build_lookup_spec
from staycast.ml.slot_table import SlotTable
from staycast.plans import streams_sql
from staycast.plans.common import (
    create_feature_warehouse,
    read_table,
    load_stored_model,
)
from staycast.plans.csv_export_sql import CSV_TYPED_SCAN
from staycast.plans.streams import stream_csv_preparation
from staycast.schema import BOOKING_SCHEMA, FEATURE_ROW_SCHEMA, KEY, STORED_FEATURES
from staycast.sources import location
from staycast.sources.replay import ArchiveReplay
from staycast.streaming import loads, requests
from tests.comparison import assert_matches_sql, assert_same_rows, to_comparable_tuples
from tests.conditions import crash_at


@pytest.fixture
def replay(spark):
    return ArchiveReplay(spark, periods=3)


def _run_with_crashes(replay, crash_path, run_job):
    """Replay all batches, crashing once before the first write and once after the second."""
    for period in replay.deliveries():
        if period < 2:
            with crash_at(crash_path, after_write=period == 1):
                run_job()
        run_job()


def test_csv_ingestion_recovers_from_crashes(spark, odd_dir, warehouse, replay):
    expected_df = stream_csv_preparation(spark, odd_dir)
    assert_matches_sql(expected_df.drop("split"), odd_dir, CSV_TYPED_SCAN)
    counts = Counter(to_comparable_tuples(expected_df.select("file_name", "split")))
    for name, _ in counts:
        assert counts[name, "test"] == math.ceil(
            (counts[name, "train"] + counts[name, "test"]) / 5
        )

    folder = replay.csv_files(
        read_table(spark, odd_dir, "export_lines"), "delivered_at"
    )
    _run_with_crashes(
        replay, "load_id=", lambda: loads.ingest_csv_stream(warehouse, folder)
    )
    loaded_df = warehouse.loads(loads.BOOKING_WITH_FILE_SCHEMA).rows()
    assert_same_rows(
        loaded_df.select("file_name", "split", *BOOKING_SCHEMA.names), expected_df
    )


def test_prediction_table_recovers_from_crashes(spark, odd_dir, warehouse, replay):
    model = load_stored_model(spark, odd_dir, "basic/3")
    train, test = (
        replay.table(read_table(spark, odd_dir, name), "update_timestamp_utc")
        for name in ("train_set", "test_set")
    )
    _run_with_crashes(
        replay,
        "live_predictions",
        lambda: loads.score_appended_rows(warehouse, train, test, model),
    )
    table = warehouse.keyed(loads.LIVE_PREDICTIONS)
    actual_df = table.read().select(KEY, "row_id", "load_id", *PREDICTION_TABLE.values)
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_PREDICTION_TABLE)
    assert_same_rows(
        table.changes().filter("change_type = 'insert'").select(KEY),
        actual_df.select(KEY),
    )
    assert not table.changes().filter("change_type = 'update'").isEmpty()


def test_preprocessor_matches_batch_fit_after_crashes(
    spark, odd_dir, warehouse, replay
):
    train = read_table(spark, odd_dir, "train_set")
    settings = warehouse.settings
    stream = replay.table(train, "update_timestamp_utc")
    _run_with_crashes(
        replay, "preprocessor/", lambda: loads.fit_preprocessor(warehouse, stream)
    )
    batch_fit = SlotTable.fit(train, settings.cat_features, settings.num_features)
    assert_same_rows(warehouse.table("preprocessor"), batch_fit.table)


def test_holdout_metrics_recover_from_crashes(spark, odd_dir, warehouse, replay):
    model = load_stored_model(spark, odd_dir, "basic/9")
    test = replay.table(read_table(spark, odd_dir, "test_set"), "update_timestamp_utc")
    _run_with_crashes(
        replay, "/version=", lambda: loads.track_holdout_metrics(warehouse, test, model)
    )
    actual_df = warehouse.table("hold_out_metrics").drop("test_rows")
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_HOLDOUT_METRICS)


def test_scoring_recovers_from_crashes(spark, odd_dir, warehouse, replay):
    model = load_stored_model(spark, odd_dir, "basic/9")
    stream = replay.table(read_table(spark, odd_dir, "scoring_requests"), "logged_at")
    _run_with_crashes(
        replay,
        "_answers/",
        lambda: requests.score_request_stream(warehouse, stream, model),
    )
    actual_df = warehouse.table("scoring_answers").drop("body", "probability")
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_SCORING)


def test_lookups_recover_from_crashes(spark, odd_dir, replay):
    warehouse = create_feature_warehouse(spark, odd_dir)
    warehouse.save_spec("spec", build_lookup_spec(FEATURE_TABLE))
    stream = replay.table(read_table(spark, odd_dir, "lookup_requests"), "logged_at")
    _run_with_crashes(
        replay,
        "lookup_answers",
        lambda: requests.serve_lookup_stream(warehouse, stream, "spec"),
    )
    responses_df = warehouse.table("lookup_answers")
    actual_df = responses_df.select(
        "request_id", "record_no", KEY, "status", *STORED_FEATURES
    )
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_LOOKUP)


def test_traffic_tracking_recovers_from_crashes(spark, odd_dir, warehouse, replay):
    streams = {
        name: replay.table(read_table(spark, odd_dir, f"{name}_requests"), "logged_at")
        for name in ("scoring", "lookup")
    }
    _run_with_crashes(
        replay, "request_traffic", lambda: requests.track_traffic(warehouse, **streams)
    )
    traffic_df = warehouse.table("request_traffic")
    assert_matches_sql(traffic_df, odd_dir, streams_sql.STREAM_REQUEST_TRAFFIC)
