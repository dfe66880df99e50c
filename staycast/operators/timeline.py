"""Skew-resistant window functions that spread each hot key across multiple tasks.

A plain window sorts all rows of a key in one task. This module samples the input to detect hot
keys and choose boundaries that split them into similarly sized slices. The window runs per slice,
and its result is combined with a one-row summary of the surrounding slices. Most keys are not hot,
are not split, and cost no more than a plain window. The boundaries affect only load balancing,
never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staycast.session import get_shuffle_partitions
from staycast.sources.scratch import cached

MIN_SLICE_ROWS = 10_000
_MAX_SLICES = 65_536
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation, decomposed into the four steps needed to evaluate it in slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def previous_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null value in the key's preceding rows."""
    return WindowMeasure(
        lambda window: F.last(value, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
    )


def next_value(value: Column) -> WindowMeasure:
    """Build a measure for the key's next value (null on its last row). `value` must be non-null."""
    return WindowMeasure(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Build a per-key running sum that includes the current row. `value` must be non-null."""
    return WindowMeasure(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_rows_frame(window)),
        lambda partial_sum, offset: partial_sum + F.coalesce(offset, F.lit(0)),
    )


def running_count(condition: Column) -> WindowMeasure:
    """Build a per-key running count of rows matching `condition`, including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def with_window_measures(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    *,
    drop_copies: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `key_col` and sorted ascending by `order_cols`.

    `order_cols` must uniquely identify the rows of a key, after exact duplicates are removed if
    `drop_copies` is set. Null is treated as a regular key.
    """
    sort_key = F.struct(*order_cols)
    sliced_df = _with_slices(df, key_col, sort_key)
    is_sliced = "_slice" in sliced_df.columns
    input_df = sliced_df.distinct() if drop_copies else sliced_df
    # Sort by hash first: keys often share a prefix, which makes them slow to compare.
    partition_cols = (
        [F.xxhash64(key_col), key_col, "_slice"]
        if is_sliced
        else [F.xxhash64(key_col), key_col]
    )
    row_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    windowed_df = input_df.withColumns(
        {name: m.within_slice(row_window) for name, m in measures.items()}
    )
    if not is_sliced:
        return windowed_df

    slice_window = Window.partitionBy("_slice._key_no").orderBy("_slice")
    carryover = F.struct(
        *[m.across_slices(F.col(n), slice_window).alias(n) for n, m in measures.items()]
    )
    # One row per hot-key slice, so at most twice the number of boundaries. Other keys fall into
    # one group instead of being filtered out, so the deduplication shuffle can be reused.
    summaries_df = (
        input_df.groupBy("_slice")
        .agg(*[m.slice_summary(sort_key).alias(name) for name, m in measures.items()])
        .select("_slice", carryover.alias("_carried"))
    )
    return (
        windowed_df.join(F.broadcast(summaries_df), "_slice", "left")
        .withColumns(
            {n: m.combine(F.col(n), F.col("_carried")[n]) for n, m in measures.items()}
        )
        .drop("_slice", "_carried")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_slice_boundaries(
    df: DataFrame, key_col: str, sort_key: Column
) -> pa.Table | None:
    """Find the hot keys and their slice boundaries in a single pass over the input."""
    min_slice_rows = max(MIN_SLICE_ROWS, _SAMPLES_PER_SLICE)
    n_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    sort_keys_df = df.select(F.col(key_col).alias("_long_key"), sort_key.alias("_cut"))
    window = Window.partitionBy("_long_key").orderBy("_cut")
    with cached(
        sort_keys_df.sample(_SAMPLES_PER_SLICE / min_slice_rows, seed=0)
    ) as sample_df:
        n_sampled = sample_df.count()
        if n_sampled < _SAMPLES_PER_SLICE:
            return None
        # Downsample to about _SAMPLES_PER_SLICE * n_slices rows to get about n_slices boundaries.
        return (
            sample_df.sample(
                min(1.0, _SAMPLES_PER_SLICE * n_slices / n_sampled), seed=1
            )
            .withColumn("_rank", F.dense_rank().over(window))
            .filter(F.col("_rank") % _SAMPLES_PER_SLICE == 0)
            .groupBy("_long_key")
            .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
            .withColumn("_key_no", F.monotonically_increasing_id())
            .toArrow()
        )


def _with_slices(df: DataFrame, key_col: str, sort_key: Column) -> DataFrame:
    """Add `_slice`, which is null except for hot keys. Return `df` unchanged if no key is hot."""
    boundaries = _compute_slice_boundaries(df, key_col, sort_key)
    if not boundaries:
        return df

    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(boundaries))
    joined_df = df.join(
        hot_keys_df, F.col(key_col).eqNullSafe(F.col("_long_key")), "left"
    )
    joined_df = joined_df.withColumn("_passed", F.lit(0))
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = F.col("_passed") + (1 << bit)
        is_past_boundary = F.get("_cuts", candidate_index - 1) < sort_key
        joined_df = joined_df.withColumn(
            "_passed",
            F.when(is_past_boundary, candidate_index).otherwise(F.col("_passed")),
        )
    slice_id = F.when(F.col("_key_no").isNotNull(), F.struct("_key_no", "_passed"))
    return joined_df.select(*df.columns, slice_id.alias("_slice"))
