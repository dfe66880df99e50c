import math
from collections import Counter

import pytest

from staycast.operators.sampling import sample_with_replacement
from staycast.plans.loads import stable_key_split, train_test_split
from staycast.settings import Settings
from tests.comparison import assert_same_rows, run_reference_sql, to_comparable_tuples


def test_train_test_split_preserves_input_rows(spark, odd_dir):
    split_table = train_test_split(spark, odd_dir).toArrow()
    assert_same_rows(
        split_table.drop("split"), run_reference_sql(odd_dir, "FROM new_bookings")
    )
    assert split_table["split"].to_pylist().count("test") == math.ceil(
        split_table.num_rows / 5
    )


def test_split_is_unbiased_across_categories_months_and_labels(spark, medium_dir):
    split_pdf = train_test_split(spark, medium_dir).toPandas()
    for column in (*Settings.load().cat_features, "arrival_month", "booking_status"):
        groups = (split_pdf["split"] == "test").groupby(split_pdf[column], dropna=False)
        assert (abs(groups.mean() - 0.2) <= 3 / groups.size() ** 0.5).all()


def test_holdout_fraction_is_uniform_across_key_range(spark, medium_dir):
    splits = [
        split
        for *_, split in sorted(
            to_comparable_tuples(stable_key_split(spark, medium_dir).dropna())
        )
    ]
    for subset in (splits, splits[: len(splits) // 2], splits[len(splits) // 2 :]):
        assert abs(subset.count("test") / len(subset) - 0.2) <= 2 / math.sqrt(
            len(subset)
        )


def test_each_key_is_assigned_to_one_split(spark, odd_dir):
    key_counts = run_reference_sql(
        odd_dir, "SELECT booking_id, count(*) FROM new_bookings GROUP BY ALL"
    )
    assert_same_rows(stable_key_split(spark, odd_dir).drop("split"), key_counts)


def test_sample_has_exact_size_and_is_uniform(spark):
    df = spark.range(4).selectExpr("id * 1000000007 AS row_id", "id AS value")
    sample = to_comparable_tuples(sample_with_replacement(df, "row_id", 4000, seed=1))
    assert sorted(draw_no for draw_no, _, _ in sample) == list(range(4000))
    counts = Counter(value for _, _, value in sample)
    assert len(counts) == 4 and all(
        abs(count - 1000) < 120 for count in counts.values()
    )


def test_sample_spans_large_table_and_is_independent_of_partitioning(spark):
    df = spark.range(300_000)
    sample = sorted(
        to_comparable_tuples(sample_with_replacement(df, "id", 2000, seed=1))
    )
    assert sample == sorted(
        to_comparable_tuples(
            sample_with_replacement(df.repartition(3), "id", 2000, seed=1)
        )
    )
    assert abs(sum(row_id for _, row_id in sample) / 2000 - 150_000) < 8000


def test_sample_of_empty_table_is_empty(spark):
    sample_df = sample_with_replacement(spark.range(0), "id", 10, seed=1)
    assert sample_df.columns == ["draw_no", "id"] and sample_df.isEmpty()
