"""Distributed training of gradient-boosted trees.

Duplicate rows are aggregated, binned and distributed across partitions. Each level of each tree is
one Spark job, in which every task streams its row blocks and sums their derivatives per node and
bin. These histograms are merged on the driver when there are few tasks, and with `treeReduce`
otherwise. A single block needs no merging, so one task trains all levels without returning to the
driver. Both paths produce bit-identical trees; see `staycast.ml.growing`.

A tree's first job also speculatively computes the histogram for one child of the predicted root
split. If the prediction is correct, the second level needs no job. Otherwise it is discarded.

Blocks and their margins are stored as two RDDs of NumPy arrays. Setting up an RDD takes longer than
running a small task, so all jobs on the same margins reuse one RDD, and small tasks apply the
latest few trees on the fly until updated margins are persisted.
"""

import gc
import logging
import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staycast.ml import growing, streamed
from staycast.ml.candidates import Split, candidate_splits
from staycast.ml.forest import Forest, Node
from staycast.ml.growing import NO_SPLIT, Block, TreeGrower, BitLayout
from staycast.ml.kernels import Bins
from staycast.ml.slot_table import SlotTable
from staycast.ml.streamed import GroupedBlock, argsort_similar_rows
from staycast.operators.passes import ReusablePartitionJob
from staycast.settings import Hyperparameters
from staycast.sources.scratch import cached, enable_checkpoints

BLOCK_ROWS = 250_000

# Upper bound on the log loss Hessian, p * (1 - p), for a single row.
_MAX_ROW_HESSIAN = 0.25
_REDUCER_FAN_IN = 16
_TREES_PER_CHECKPOINT = 20
_MAX_TASK_ROWS = 2_000_000

# A task can aggregate a block of this size in the CPU cache while the next one is streamed in.
_STREAMED_ROWS = 65_536

# Persisting updated margins costs a task about as much as this many leaf lookups in every job.
_MAX_PENDING_LOOKUPS = 4 * _STREAMED_ROWS

# A speculative histogram costs about a quarter of a job, so require at least that hit rate.
_SPECULATION_WINDOW = 20
_MIN_SPECULATION_HITS = 5

# A worker only exceeds this many GC-tracked objects as a result of library imports.
_IMPORTED_OBJECTS = 10_000

# After an array of this size is freed, the C allocator reuses memory for smaller arrays instead of
# requesting new pages from the OS for every block.
_REUSED_BYTES = 30 << 20

_log = logging.getLogger(__name__)


def fit_forest(
    rows: DataFrame, positive_rate: float, slots: SlotTable, parameters: Hyperparameters
) -> Forest:
    """Fit boosted trees to the `label` column. Their splits refer to slots by index."""
    clipped_rate = min(max(positive_rate, 1e-6), 1 - 1e-6)
    base_margin = math.log(clipped_rate / (1 - clipped_rate))
    # A category too rare to reach min_child_weight can never be split on, so it needs no bin.
    categories_df = slots.coded_categories(
        parameters.min_child_weight / _MAX_ROW_HESSIAN
    )
    deduplicated_df = (
        slots.with_inputs(rows, categories_df)
        .groupBy("inputs")
        .agg(F.count("*").alias("copies"), F.sum("label").alias("positives"))
    )
    with cached(deduplicated_df) as train_df:
        bins, splits, entropy = candidate_splits(
            train_df, slots, categories_df, parameters.max_bins
        )
        grower = TreeGrower(
            bins.count,
            *np.array([split[:3] for split in splits], np.intp).reshape(-1, 3).T,
            parameters.eta,
            parameters.max_depth,
            parameters.reg_lambda,
            parameters.min_child_weight,
        )
        n_rows = train_df.count()
        n_trees = parameters.n_estimators
        layout = BitLayout(bins.starts, entropy)
        if n_rows <= BLOCK_ROWS:
            grow_trees = partial(grower.grow_in_place, layout, base_margin, n_trees)
            trees = (
                _blocks(train_df, bins, layout, 1, n_rows).flatMap(grow_trees).collect()
            )
        else:
            enable_checkpoints(rows.sparkSession)
            n_tasks = _n_tasks(
                n_rows, rows.sparkSession.sparkContext.defaultParallelism
            )
            blocks = _blocks(
                train_df, bins, layout, n_tasks, min(BLOCK_ROWS, _STREAMED_ROWS)
            )
            trees = list(
                _grow_trees_distributed(
                    blocks, n_rows, grower, layout, base_margin, n_trees
                )
            )
    used_splits = {idx for tree in trees for idx in tree["candidate"].tolist()} - {
        NO_SPLIT
    }
    slot_by_source = slots.numbers_of(
        {splits[idx].source for idx in used_splits}, categories_df
    )
    return Forest(
        base_margin,
        {
            i: _to_forest_nodes(tree, splits, slot_by_source)
            for i, tree in enumerate(trees)
        },
    )


def _n_tasks(n_rows: int, n_cores: int) -> int:
    """Return the task count with the fewest waves memory allows, as each task has fixed overhead."""
    n_blocks = math.ceil(n_rows / min(BLOCK_ROWS, _STREAMED_ROWS))
    return min(n_blocks, n_cores * math.ceil(n_rows / n_cores / _MAX_TASK_ROWS))


def _grow_trees_distributed(
    blocks: RDD,
    n_rows: int,
    grower: TreeGrower,
    layout: BitLayout,
    base_margin: float,
    n_trees: int,
) -> Iterator[np.ndarray]:
    rows_per_task = n_rows / blocks.getNumPartitions()
    steps = {
        "sum": partial(streamed.compute_histograms, layout, rows_per_task),
        "sum_ahead": partial(streamed.compute_root_and_child_histograms, layout),
        "advance": partial(streamed.update_margins, layout),
    }

    @_broadcast_function
    def run_step(
        name: str, arguments: tuple, trees: list[tuple], pairs: Iterator[tuple]
    ) -> Iterable:
        return steps[name](*arguments, streamed.apply_trees(layout, trees, pairs))

    blocks = _cache_unbatched(
        blocks.map(lambda columns: tuple(GroupedBlock.of_rows(*columns)))
    )
    # Checkpoint to fix the row order and truncate the lineage that would ship with every task.
    blocks.checkpoint()
    sizes = blocks.map(lambda columns: GroupedBlock(*columns).sizes.sum())
    prev_margins = margins = _cache_unbatched(
        sizes.map(lambda size: np.full(size, base_margin))
    )
    job, pending_trees = ReusablePartitionJob(blocks.zip(margins), run_step), []
    max_pending = _MAX_PENDING_LOOKUPS // max(rows_per_task, _STREAMED_ROWS)
    predicted_masks, hits = None, deque(maxlen=_SPECULATION_WINDOW)

    def compute_histograms(tree: np.ndarray, target_nodes: np.ndarray) -> np.ndarray:
        nonlocal speculative_hist
        masks = (
            streamed.node_masks(layout, tree, target_nodes) if len(tree) > 1 else None
        )
        if (
            predicted_masks is not None
            and len(tree) == 1
            and sum(hits) >= _MIN_SPECULATION_HITS
        ):
            root_hist, speculative_hist = np.split(
                _sum_histograms(job, "sum_ahead", (predicted_masks,), pending_trees), 2
            )
            return root_hist
        if predicted_masks is not None and len(tree) == 3:
            hits.append(np.array_equal(masks, predicted_masks))
            if hits[-1] and speculative_hist is not None:
                return speculative_hist
        return _sum_histograms(job, "sum", (masks, len(target_nodes)), pending_trees)

    try:
        for iteration in range(1, n_trees + 1):
            speculative_hist, deepest_hists = None, []
            tree = grower.grow_tree(len(layout.bits), compute_histograms, deepest_hists)
            yield tree
            predicted_split = grower.likely_start(layout, tree, deepest_hists)
            predicted_masks = predicted_split and streamed.node_masks(
                layout, *predicted_split
            )
            leaf_masks = streamed.leaf_masks(layout, tree)
            if len(pending_trees) < max_pending and iteration % _TREES_PER_CHECKPOINT:
                pending_trees.append(leaf_masks)
                continue
            prev_margins.unpersist()
            prev_margins, margins = margins, _cache_unbatched(
                job.fixed("advance", leaf_masks, pending_trees)
            )
            job, pending_trees = ReusablePartitionJob(blocks.zip(margins), run_step), []
            if iteration % _TREES_PER_CHECKPOINT == 0:
                _log.info("grown %d of %d trees", iteration, n_trees)
                margins.checkpoint()
    finally:
        for cached_rdd in (blocks, prev_margins, margins):
            cached_rdd.unpersist()


def _broadcast_function(function: Callable) -> Callable:
    """Broadcast a function so each worker receives and unpickles it once across all jobs."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(function)}
    )

    def wrapper(*arguments: object) -> object:
        if "function" not in (worker_cache := broadcast.value):
            # Workers run GC after each task, which delays the next tree level. Freeze imported
            # objects, since scanning them would take longer than the task itself.
            if len(gc.get_objects()) > _IMPORTED_OBJECTS:
                gc.collect()
                gc.freeze()
            np.empty(_REUSED_BYTES, np.uint8)
            worker_cache["function"] = pickle.loads(worker_cache["pickled"])
        return worker_cache["function"](*arguments)

    return wrapper


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache records unbatched and uncompressed, so jobs need not unpack and rewrite them all."""
    unbatched_rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _sum_histograms(rows: ReusablePartitionJob, *arguments: object) -> np.ndarray:
    with rows.given(*arguments) as partial_hists:
        if rows.n_tasks <= _REDUCER_FAN_IN:
            return growing.sum_sparse(partial_hists.collect())
        depth = math.ceil(math.log(rows.n_tasks, _REDUCER_FAN_IN))
        total = partial_hists.treeReduce(
            lambda *pair: growing.to_sparse(growing.sum_sparse(pair)), depth
        )
    return growing.sum_sparse([total])


def _blocks(
    train_df: DataFrame, bins: Bins, layout: BitLayout, n_tasks: int, n_rows: int
) -> RDD:
    """Build an RDD of columnar blocks of up to `n_rows` binned rows, with one partition per task.

    Rows are packed map-side, so only their bins are shuffled, as whole arrays.
    """
    column_names = list(Block._fields)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for inputs, copies, positives in (
            batch.columns for batch in batches if len(batch)
        ):
            columns = (
                layout.pack(bins.assign(inputs)).T,
                np.array(copies),
                np.array(positives),
            )
            offsets = range(min(n_tasks, len(inputs)))
            shards = [
                [column[offset::n_tasks].tobytes() for offset in offsets]
                for column in columns
            ]
            yield pa.record_batch(shards, column_names)

    def unpack_partition(shards: Iterator[Row]) -> Iterator[tuple]:
        if buffers := [b"".join(column) for column in zip(*shards)]:
            counts = np.frombuffer(buffers[1] + buffers[2], np.int64).reshape(2, -1)
            words = np.frombuffer(buffers[0], layout.word_type).reshape(
                counts.shape[1], -1
            )
            order = argsort_similar_rows(
                words.T, *counts.astype(np.min_scalar_type(counts.max()))
            )
            for indices in np.array_split(order, math.ceil(len(order) / n_rows)):
                block_counts = counts.take(indices, axis=1)
                yield words[indices].T.copy(), *block_counts.astype(
                    np.min_scalar_type(block_counts.max())
                )

    packed_df = train_df.mapInArrow(
        pack_batches, "words binary, copies binary, positives binary"
    )
    return packed_df.repartition(n_tasks).rdd.mapPartitions(unpack_partition)


def _to_forest_nodes(
    tree: np.ndarray, splits: list[Split], slot_by_source: dict
) -> list[Node]:
    nodes = []
    for candidate, *_, child, value in tree.tolist():
        if candidate == NO_SPLIT:
            nodes.append(Node(leaf=value))
        else:
            split = splits[candidate]
            branches = child, child + 1, child + split.takes_missing
            nodes.append(Node(slot_by_source[split.source], split.threshold, *branches))
    return nodes
