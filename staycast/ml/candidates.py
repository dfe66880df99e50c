"""Candidate splits and histogram bins for tree training."""

import sys
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.ml.kernels import Bins
from staycast.ml.preprocessing import SlotSource
from staycast.ml.slot_table import SlotTable
from staycast.operators.timeline import with_window_measures, next_value, running_sum
from staycast.sources.scratch import cached


class Split(NamedTuple):
    """A candidate split: the bin range sent to the right child, and the equivalent slot test."""

    input: int
    start: int
    stop: int
    threshold: float
    takes_missing: bool
    code: int | None = None

    @property
    def source(self) -> SlotSource:
        return SlotSource(self.input, self.code)


def candidate_splits(
    train_df: DataFrame, slots: SlotTable, categories_df: DataFrame, max_bins: int
) -> tuple[Bins, list[Split], list[float]]:
    """Return the bins, the candidate splits and the entropy of each input in bits.

    Each category gets a one-vs-rest split. Each numeric bin edge gets two splits, one for each
    direction of missing values. `train_df` must have `inputs` and `copies` columns, and
    `categories_df` holds the encoded categories.
    """
    n_categorical = len(slots.categorical)
    n_codes = dict(categories_df.groupBy("input").count().collect())
    edges = [range(1, n_codes.get(input_idx, 0)) for input_idx in range(n_categorical)]
    edges += [[] for _ in slots.numeric]
    with cached(_value_counts(train_df)) as counts_df:
        for input_idx, edge in _numeric_bin_edges(
            counts_df.filter(F.col("input") >= n_categorical), max_bins
        ):
            edges[input_idx].append(edge)
        entropy_expr = F.expr("log2(sum(n)) - sum(n * log2(n)) / sum(n)")
        entropy = dict(counts_df.groupBy("input").agg(entropy_expr).collect())
    bins = Bins(edges)

    splits = []
    for input_idx, (offset, end) in enumerate(zip(bins.starts, bins.starts[1:])):
        if input_idx < n_categorical:
            codes = range(n_codes.get(input_idx, 0))
            splits += [
                Split(input_idx, offset + c, offset + c + 1, 0.5, False, c)
                for c in codes
            ]
            continue
        for start, edge in enumerate(bins.cuts[input_idx].tolist(), offset + 1):
            splits.append(Split(input_idx, start, end, edge, takes_missing=True))
            splits.append(Split(input_idx, start, end - 1, edge, takes_missing=False))
        splits.append(
            Split(input_idx, end - 1, end, sys.float_info.max, takes_missing=True)
        )
    return (
        bins,
        splits,
        [entropy.get(input_idx, 0.0) for input_idx in range(len(edges))],
    )


def _value_counts(train_df: DataFrame) -> DataFrame:
    """Return the row count `n` per `input` and `value`, excluding nulls and NaNs."""
    return (
        train_df.select("copies", F.posexplode("inputs").alias("input", "value"))
        .filter(~F.isnan("value") & F.isnotnull("value"))
        .groupBy("input", "value")
        .agg(F.sum("copies").alias("n"))
    )


def _numeric_bin_edges(counts_df: DataFrame, max_bins: int) -> list[tuple]:
    """Return the lower edge of every bin except the first, for each input.

    Inputs with at most `max_bins` distinct values get one bin per value. Others are binned at exact
    quantiles over all rows, including duplicates, so the edges do not depend on partitioning.
    """
    n, value = F.col("n"), F.col("value")
    is_bin_end = (
        f"through * {max_bins} DIV total > (through - n) * {max_bins} DIV total"
    )
    totals_df = counts_df.groupBy("input").agg(
        F.sum(n).alias("total"), F.count(n).alias("values")
    )
    return (
        with_window_measures(
            counts_df, "input", ["value"], through=running_sum(n), cut=next_value(value)
        )
        .join(F.broadcast(totals_df), "input")
        .filter(f"cut IS NOT NULL AND (values <= {max_bins} OR {is_bin_end})")
        .select("input", "cut")
        .collect()
    )
