"""Run multiple passes over the same RDD, with different arguments for each pass."""

import base64
import os
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import RDD, TaskContext

_ARGUMENTS_PROPERTY = "staycast.pass.arguments"


class ReusablePartitionJob:
    """Apply `func(*args, partition)` to each partition, reusing one RDD across runs.

    Arguments are sent to the tasks as a job-local property, so they should be small.
    """

    def __init__(self, rdd: RDD, func: Callable[..., Iterable]) -> None:
        def process_partition(partition: Iterator) -> Iterable:
            encoded_args = TaskContext.get().getLocalProperty(_ARGUMENTS_PROPERTY)
            return func(
                *pickle.loads(zlib.decompress(base64.b64decode(encoded_args))),
                partition
            )

        self.n_tasks = rdd.getNumPartitions()
        self._records, self._function = rdd, func
        self._results = rdd.mapPartitions(process_partition)

    def fixed(self, *args: object) -> RDD:
        """Return a new result RDD with `args` bound, which is safe to cache and recompute."""
        return self._records.mapPartitions(partial(self._function, *args))

    @contextmanager
    def given(self, *args: object) -> Iterator[RDD]:
        """Yield the result RDD for `args`, valid only for actions this thread runs in the block."""
        if os.environ.get("PYSPARK_PIN_THREAD", "true").lower() != "true":
            # Without pinned thread mode, a local property may leak into another thread's job.
            yield self.fixed(*args)
            return
        sc = self._records.context
        compressed_args = zlib.compress(pickle.dumps(args), 1)
        sc.setLocalProperty(
            _ARGUMENTS_PROPERTY, base64.b64encode(compressed_args).decode()
        )
        try:
            yield self._results
        finally:
            sc.setLocalProperty(_ARGUMENTS_PROPERTY, None)
