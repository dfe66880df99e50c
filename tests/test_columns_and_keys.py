import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staycast.functions.values import date_or_null
from staycast.operators.columns import (
    conform_to_schema,
    drop_columns,
    union_with_source,
    with_label,
)
from staycast.operators.keys import KeyViolationError, require_unique_keys
from staycast.schema import FLOAT, INT, struct_of
from tests.comparison import assert_same_rows, to_comparable_tuples


def test_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="nowhere"):
        drop_columns(spark.range(1), "nowhere")
    with pytest.raises(ValueError, match="nowhere"):
        conform_to_schema(spark.range(1), struct_of(nowhere=INT))


def test_conform_to_schema_reorders_and_downcasts_columns(spark):
    df = spark.sql("SELECT 106.68D AS price, 'x' AS other, 3L AS nights")
    assert to_comparable_tuples(
        conform_to_schema(df, struct_of(nights=INT, price=FLOAT))
    ) == [(3, 106.68000030517578)]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    union_df = union_with_source(
        "side", a=spark.sql("SELECT 1 x, 2 y"), b=spark.sql("SELECT 2 y, 1 x, 3 z")
    )
    assert_same_rows(union_df, [("a", 1, 2, None), ("b", 1, 2, 3)])


@pytest.mark.parametrize("status", ["Cancelled", None])
def test_strict_labelling_rejects_invalid_status(spark, status):
    valid_df = spark.createDataFrame(
        [("Canceled",), ("Not_Canceled",)], "status string"
    )
    assert [
        row.label for row in with_label(valid_df, "status", strict=True).collect()
    ] == [1, 0]
    invalid_df = valid_df.withColumn("status", F.lit(status).cast("string"))
    with pytest.raises(PySparkException, match="invalid label"):
        with_label(invalid_df, "status", strict=True).collect()


def test_invalid_dates_are_null(spark):
    expected = [
        (2024, 2, 29, date(2024, 2, 29)),
        (1582, 10, 10, date(1582, 10, 10)),
        (2025, 2, 29, None),
        (2025, 13, 1, None),
        (0, 1, 1, None),
        (2025, 1, -(2**31), None),
        (2025, None, 1, None),
    ]
    df = spark.createDataFrame([row[:3] for row in expected], "y int, m int, d int")
    assert_same_rows(df.select("*", date_or_null(df.y, df.m, df.d)), expected)


@pytest.mark.parametrize("keys", [["a", "a", "b"], ["a", None]])
def test_rejects_null_and_duplicate_keys(spark, keys):
    with pytest.raises(KeyViolationError):
        require_unique_keys(
            spark.createDataFrame([(key,) for key in keys], "k string"), ["k"]
        )
