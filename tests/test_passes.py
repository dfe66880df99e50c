from threading import Barrier

import pytest

from staycast.operators import passes
from staycast.operators.passes import ReusablePartitionJob
from tests.conditions import run_concurrently


@pytest.fixture
def scaled_sums(spark) -> ReusablePartitionJob:
    numbers_rdd = spark.sparkContext.parallelize([1, 2, 3, 4], 2)
    return ReusablePartitionJob(
        numbers_rdd, lambda factor, partition: [factor * sum(partition)]
    )


@pytest.mark.parametrize(("pinned", "n_rdds"), [("true", 1), ("false", 3)])
def test_each_run_uses_its_own_arguments(
    spark, monkeypatch, scaled_sums, pinned, n_rdds
):
    monkeypatch.setenv("PYSPARK_PIN_THREAD", pinned)
    rdd_ids = set()
    for factor in (1, 10, -2):
        with scaled_sums.given(factor) as sums_rdd:
            assert sums_rdd.collect() == [3 * factor, 7 * factor]
            rdd_ids.add(sums_rdd.id())
    assert len(rdd_ids) == n_rdds
    assert spark.sparkContext.getLocalProperty(passes._ARGUMENTS_PROPERTY) is None


def test_fixed_arguments_are_preserved_in_chained_jobs(scaled_sums):
    offset_job = ReusablePartitionJob(
        scaled_sums.fixed(2), lambda offset, sums: [n + offset for n in sums]
    )
    with offset_job.given(100) as result_rdd:
        assert result_rdd.collect() == [106, 114]


def test_arguments_are_isolated_between_threads(scaled_sums):
    barrier = Barrier(2, timeout=60)

    def run(factor):
        with scaled_sums.given(factor) as sums_rdd:
            barrier.wait()
            return sums_rdd.collect()

    futures = run_concurrently(run, [1, 10])
    assert [future.result() for future in futures.values()] == [[3, 7], [30, 70]]
