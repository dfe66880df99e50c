import math

import pytest

from staycast.operators import metrics
from staycast.plans.common_sql import (
    ALL_REQUEST_LOGS,
    REQUESTED_KEY,
    unnest_records,
    utc_day,
)
from staycast.plans.evaluation import bootstrap_metric_intervals
from staycast.plans.evaluation_sql import SEGMENT_METRICS
from staycast.plans.monitoring import distinct_requested_keys, latency_percentiles
from tests.comparison import assert_same_rows, run_reference_sql, to_comparable_tuples


def _create_predictions_df(spark, pairs):
    return spark.createDataFrame(pairs, "label int, prediction int")


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(0, 0)] * 3 + [(0, 1), (None, 1)] + [(1, 0), (1, 1)] * 2,
            (2, 1, 2, 3, 8, 0.625, 2 / 3),
        ),
        ([(0, 0), (1, 0)], (0, 0, 1, 1, 2, 0.5, 0.0)),
        ([], (0, 0, 0, 0, 0, None, 0.0)),
    ],
)
def test_computes_confusion_matrix_accuracy_and_precision(spark, pairs, expected):
    assert_same_rows(metrics.evaluate(_create_predictions_df(spark, pairs)), [expected])


def test_probability_equal_to_cutoff_is_predicted_negative(spark):
    cutoffs = [percent / 100 for percent in range(101)]
    values = cutoffs + [
        math.nextafter(cutoff, bound) for cutoff in cutoffs for bound in (0, 1)
    ]
    scored_df = spark.createDataFrame(
        [(1, p) for p in values], "label int, probability double"
    )
    assert_same_rows(
        metrics.evaluate_thresholds(scored_df).select("cutoff_percent", "tp"),
        [
            (percent, sum(value > percent / 100 for value in values))
            for percent in range(1, 100)
        ],
    )


def test_bootstrap_intervals_are_zero_for_empty_input(spark):
    intervals_df = metrics.bootstrap_intervals(_create_predictions_df(spark, []))
    assert_same_rows(
        intervals_df, [("accuracy", 0, 0, 0, 0), ("precision", 0, 0, 0, 0)]
    )


def test_bootstrap_intervals_match_normal_approximation(spark, medium_dir):
    query = f"FROM ({SEGMENT_METRICS}) WHERE dimension = 'all'"
    (overall,) = run_reference_sql(medium_dir, query).to_pylist()
    intervals = {
        row.metric: row
        for row in bootstrap_metric_intervals(spark, medium_dir).collect()
    }
    for metric, n_rows in (
        ("accuracy", overall["n_rows"]),
        ("precision", overall["n_predicted"]),
    ):
        row, std_err = intervals[metric], math.sqrt(
            overall[metric] * (1 - overall[metric]) / n_rows
        )
        assert (row.n_rows, row.estimate) == (n_rows, pytest.approx(overall[metric]))
        assert row.lower_bound == pytest.approx(
            row.estimate - 1.96 * std_err, abs=std_err / 2
        )
        assert row.upper_bound == pytest.approx(
            row.estimate + 1.96 * std_err, abs=std_err / 2
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_distinct_key_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT endpoint, {utc_day("sent_at")}, list({REQUESTED_KEY}) FROM {unnest_records(ALL_REQUEST_LOGS)}
        WHERE {REQUESTED_KEY} IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    daily_keys = to_comparable_tuples(run_reference_sql(data_dir, query))
    estimates = sorted(to_comparable_tuples(distinct_requested_keys(spark, data_dir)))
    seen_keys = {"scoring": set(), "lookup": set()}
    for (endpoint, day, keys), estimate in zip(daily_keys, estimates, strict=True):
        seen_keys[endpoint].update(keys)
        assert estimate[:3] == (endpoint, day, len(keys))
        assert estimate[3:] == pytest.approx(
            (len(set(keys)), len(seen_keys[endpoint])), rel=0.03
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_latency_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT endpoint, {utc_day("sent_at")}, list_sort(list(elapsed_ms))
        FROM (SELECT DISTINCT * FROM {ALL_REQUEST_LOGS}) WHERE elapsed_ms IS NOT NULL
        GROUP BY ALL ORDER BY 1, 2"""
    daily_latencies = to_comparable_tuples(run_reference_sql(data_dir, query))
    estimates = sorted(to_comparable_tuples(latency_percentiles(spark, data_dir)))
    for (endpoint, day, latencies), estimate in zip(
        daily_latencies, estimates, strict=True
    ):
        n = len(latencies)
        assert estimate[:3] == (endpoint, day, n)
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:]):
            assert value in {
                t
                for rank, t in enumerate(latencies, 1)
                if abs(rank - quantile * n) <= 1
            }
