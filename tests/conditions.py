"""Helpers to override Spark config, run jobs concurrently and simulate large tables or crashes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from staycast.ml import boosting
from staycast.sources import csv_files
from staycast.sources.location import Location


@contextmanager
def override_conf(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def record_tasks_per_level(
    spark: SparkSession, block_rows: int
) -> Iterator[list[list[int]]]:
    """Simulate training on three cores and record task counts per Spark stage for each tree level."""
    sc = spark.sparkContext
    original_sum_histograms = boosting._sum_histograms
    tasks_per_level = []
    tracker = sc.statusTracker()

    def sum_histograms_spy(*args):
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
        sums = original_sum_histograms(*args)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group)))
        task_counts = [
            tracker.getStageInfo(stage_id).numCompletedTasks
            for stage_id in sorted(job.stageIds)
        ]
        tasks_per_level.append([n for n in task_counts if n])
        return sums

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "BLOCK_ROWS", block_rows)
        patch.setattr(boosting, "_sum_histograms", sum_histograms_spy)
        patch.setattr(type(sc), "defaultParallelism", 3)
        yield tasks_per_level


def run_concurrently(func: Callable, items: Iterable) -> dict[object, Future]:
    """Call `func` on each item in a thread pool and return the completed futures by item.

    A job on small tables uses few cores, so several can run in parallel.
    """
    with ThreadPoolExecutor(5) as pool:
        return {item: pool.submit(func, item) for item in items}


@contextmanager
def crash_at(path_part: str, after_write: bool = False) -> Iterator[None]:
    """Inject and expect a failure when the block commits a folder whose path contains `path_part`.

    The failure occurs before the commit, or just after it if `after_write` is set.
    """
    original_move_to = Location.move_to

    def failing_move(source: Location, target: Location) -> None:
        if after_write or path_part not in target.uri:
            original_move_to(source, target)
        if path_part in target.uri:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Location, "move_to", failing_move)
        yield
