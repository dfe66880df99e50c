import pytest

from staycast.ml.model import Model
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def bookings(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/train_set.parquet")


@pytest.fixture(scope="module")
def model(bookings, quick_settings) -> Model:
    return Model.fit(bookings, quick_settings)


@pytest.mark.parametrize(
    "only", ["row_id % 3 = 0", "nullif(row_id % 2, 0) = 1", "row_id < -1"]
)
def test_skipped_rows_get_nulls_without_affecting_other_predictions(
    bookings, model, only
):
    expected_df = model.score(bookings).selectExpr(
        "row_id", f"if({only}, probability, NULL)", f"if({only}, prediction, NULL)"
    )
    scored_df = model.score(bookings, only=only).select(
        "row_id", "probability", "prediction"
    )
    assert_same_rows(scored_df, expected_df.collect())
