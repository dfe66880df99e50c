"""Exact-size random sampling with replacement."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.sizing import fits_broadcast

_MAX_BUCKETS = 65_536


def sample_with_replacement(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Sample exactly `n` rows uniformly with replacement, numbered from 0 in `draw_no`.

    `id_col` must be unique. Row counts over a bounded number of hash buckets map each sampled
    position to a bucket and a rank within it. Only ids in sampled buckets are shuffled and
    ranked, and only sampled rows are fetched. Empty input gives an empty result.
    """
    n_buckets = min(math.isqrt(df.count()), _MAX_BUCKETS)
    if n_buckets == 0:
        return df.select(F.lit(0).alias("draw_no"), "*")

    ids_df = df.select(
        id_col, F.pmod(F.xxhash64(id_col), F.lit(n_buckets)).alias("_bucket")
    )
    bucket_counts = ids_df.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    end_offsets = np.cumsum(bucket_counts["count"].to_numpy())
    positions = np.random.default_rng(seed).integers(end_offsets[-1], size=n)
    bucket_indices = np.searchsorted(end_offsets, positions, side="right")
    draws_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "draw_no": np.arange(n, dtype=np.int32),
                "_bucket": bucket_counts["_bucket"].take(bucket_indices),
                "_rank": end_offsets[bucket_indices] - positions,
            }
        )
    )
    # The right side of each join below has at most one narrow row per draw, so one size check suffices.
    maybe_broadcast = (
        F.broadcast if fits_broadcast(draws_df) else lambda right_df: right_df
    )
    sampled_ids_df = (
        ids_df.join(maybe_broadcast(draws_df), "_bucket", "semi")
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(id_col))
        )
        .join(maybe_broadcast(draws_df), ["_bucket", "_rank"])
        .select("draw_no", id_col)
    )
    return df.join(maybe_broadcast(sampled_ids_df), id_col).select(
        "draw_no", *df.columns
    )
