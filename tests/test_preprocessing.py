import math

import numpy as np
import pytest

from staycast.ml import preprocessing
from staycast.ml.preprocessing import ONE_HOT, Preprocessor, Slot
from staycast.ml.slot_table import SlotTable
from staycast.plans.common_sql import LABEL, LOADED_BOOKINGS
from staycast.plans.preprocessing import feature_quantiles, feature_vectors
from staycast.settings import Settings
from tests.comparison import assert_matches_sql, assert_same_rows, run_reference_sql

SORTED_CATEGORIES = ["", "${x}'\\", "C", "a", "Ｌ", "🌲", None]


def _fit_and_transform(spark, data_type, train_values, values):
    def create_df(column_values):
        return spark.createDataFrame(
            [(value,) for value in column_values], f"x {data_type}"
        )

    feature_lists = (["x"], []) if data_type == "string" else ([], ["x"])
    slots = SlotTable.fit(create_df(train_values), *feature_lists)
    vectors = {
        repr(row.x): row.features
        for row in slots.transform(create_df(values)).collect()
    }
    slot_indices = range(slots.table.count())
    return [
        [vectors[repr(value)].get(slot, 0) for slot in slot_indices] for value in values
    ]


def test_numeric_features_are_scaled_by_population_stddev(spark):
    values = [1.0, 2.0, 3.0, None, math.nan, -math.inf]
    scaled = [
        vector[0] for vector in _fit_and_transform(spark, "double", values, values)
    ]
    assert scaled == pytest.approx(
        [-math.sqrt(1.5), 0, math.sqrt(1.5), None, None, None]
    )


def test_constant_feature_uses_unit_scale(spark):
    assert _fit_and_transform(spark, "double", [0.1] * 99, [2.1]) == [
        [pytest.approx(2.0)]
    ]


def test_all_null_training_feature_transforms_to_null(spark):
    assert _fit_and_transform(spark, "double", [None], [2.0]) == [[None]]


def test_categories_sort_by_code_point_and_unseen_values_encode_as_zeros(spark):
    vectors = _fit_and_transform(
        spark, "string", SORTED_CATEGORIES[::-1] * 2, [*SORTED_CATEGORIES, "z"]
    )
    assert vectors == np.eye(8, 7).tolist()
    assert _fit_and_transform(spark, "string", ["a", "b"], [None]) == [[0, 0]]


@pytest.mark.parametrize("inline_limit", [1, 128])
def test_encodes_only_categories_used_in_splits(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(preprocessing, "MAX_INLINE_CATEGORIES", inline_limit)
    preprocessor = Preprocessor(
        tuple(Slot("x", ONE_HOT, category) for category in SORTED_CATEGORIES)
    )
    df = spark.createDataFrame(zip([*SORTED_CATEGORIES, "z"]), "x string")
    for used_slots in ([1, 2, 5, 6], [0, 3], []):
        codes = {
            row.x: row.inputs[0]
            for row in preprocessor.with_inputs(df, used_slots).collect()
        }
        assert codes == dict.fromkeys([*SORTED_CATEGORIES, "z"]) | {
            SORTED_CATEGORIES[slot]: slot for slot in used_slots
        }


def test_train_and_test_vectors_are_stored_with_key_and_label(
    spark, odd_dir, fresh_warehouse
):
    feature_vectors(spark, odd_dir)
    stored_df = fresh_warehouse.table("feature_vectors")
    keys_query = (
        f"SELECT split, row_id, booking_id, {LABEL} AS label FROM {LOADED_BOOKINGS}"
    )
    assert_matches_sql(stored_df.drop("features"), odd_dir, keys_query)
    train_df = stored_df.where("split = 'train'").selectExpr(
        "explode(features) AS (slot, value)"
    )
    sum_expr = "if(kind = 'one_hot', n_values, 0.0D)"
    expected_df = fresh_warehouse.table("preprocessor").selectExpr("slot", sum_expr)
    assert_same_rows(train_df.groupBy("slot").sum("value"), expected_df)


def test_cut_points_approximate_exact_quantiles(spark, medium_dir):
    train_pdf = run_reference_sql(medium_dir, "FROM train_set").to_pandas()
    quantiles_pdf = (
        feature_quantiles(spark, medium_dir).toPandas().sort_values("cut_no")
    )
    assert set(quantiles_pdf.feature) == set(Settings.load().num_features)
    for feature, cuts in quantiles_pdf.groupby("feature"):
        values = np.sort(train_pdf[feature][np.isfinite(train_pdf[feature])])
        target_rank = len(values) * cuts.cut_no / 256
        tolerance = 0.001 * len(values) + 1
        assert (
            cuts.cut_no.tolist() == list(range(1, 256))
            and cuts.cut_value.is_monotonic_increasing
        )
        assert (cuts.n_values == len(values)).all() and cuts.cut_value.isin(
            values
        ).all()
        assert (
            values.searchsorted(cuts.cut_value, "left") + 1 <= target_rank + tolerance
        ).all()
        assert (
            values.searchsorted(cuts.cut_value, "right") >= target_rank - tolerance
        ).all()
