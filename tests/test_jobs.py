"""Tests for the warehouse output of batch jobs, including interrupted runs and reruns."""

import math

import pytest

from staycast.bookings import SERVED_PREDICTIONS
from staycast.plans import loads
from staycast.plans.common_sql import BOOKING_COLUMNS, LOADED_BOOKINGS
from staycast.plans.csv_export_sql import CSV_REJECTED_LINES, CSV_TYPED_SCAN
from staycast.plans.scoring_sql import BATCH_SCORE, REFRESH_CHANGED_PREDICTIONS
from staycast.schema import BOOKING_SCHEMA
from tests.comparison import assert_same_rows, run_reference_sql

UNLOADED_BOOKINGS_QUERY = (
    f"FROM new_bookings EXCEPT SELECT {BOOKING_COLUMNS} FROM {LOADED_BOOKINGS}"
)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (loads.prepare_train_test_tables, CSV_TYPED_SCAN),
        (loads.append_unseen_bookings, UNLOADED_BOOKINGS_QUERY),
    ],
    ids=["export", "unseen"],
)
def test_load_has_exact_test_split_and_next_load_id(spark, odd_dir, query, rows):
    appended = query(spark, odd_dir).toArrow()
    expected = run_reference_sql(
        odd_dir,
        f"SELECT (SELECT max(load_id) + 1 FROM {LOADED_BOOKINGS}), {BOOKING_COLUMNS} FROM ({rows})",
    )
    assert_same_rows(appended.select(["load_id", *BOOKING_SCHEMA.names]), expected)
    assert appended["split"].to_pylist().count("test") == math.ceil(
        expected.num_rows / 5
    )
