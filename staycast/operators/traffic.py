"""Request log aggregations. State per group has a fixed size regardless of traffic volume."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.statistics import approx_quantiles

# HyperLogLog with 2^14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def estimate_distinct_keys_by_day(
    df: DataFrame, key_col: str, group_col: str, day_col: str
) -> DataFrame:
    """Estimate daily (`daily_keys`) and cumulative (`keys_so_far`) distinct keys per group.

    `n_records` counts the day's records with a non-null key.
    """
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(key_col), _SKETCH_BITS)
    daily_df = (
        df.filter(F.isnotnull(key_col))
        .groupBy(group_col, day_col)
        .agg(F.count("*").alias("n_records"), sketch.alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(group_col).orderBy(day_col)
    )
    return daily_df.select(
        group_col,
        day_col,
        "n_records",
        F.hll_sketch_estimate("sketch").alias("daily_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def find_frequent_keys(df: DataFrame, key_col: str, min_fraction: float) -> DataFrame:
    """Return keys whose exact `n_records` is at least `min_fraction` of records with a non-null key."""
    counts_df = (
        df.filter(F.isnotnull(key_col))
        .groupBy(key_col)
        .agg(F.count("*").alias("n_records"))
    )
    with_total_df = counts_df.withColumn(
        "total_records", counts_df.agg(F.sum("n_records")).scalar()
    )
    return with_total_df.filter(
        F.col("n_records") / F.col("total_records") >= min_fraction
    )


def compute_latency_quantiles(
    log_df: DataFrame, quantiles: Mapping[str, float], *group_cols: str
) -> DataFrame:
    """Compute `n_requests` and named `elapsed_ms` quantiles per group over deduplicated requests."""
    values = approx_quantiles(F.col("elapsed_ms"), list(quantiles.values()))
    quantile_cols = [values[i].alias(name) for i, name in enumerate(quantiles)]
    latency_df = (
        log_df.filter(F.isnotnull("elapsed_ms"))
        .select(*group_cols, "request_id", "elapsed_ms")
        .distinct()
    )
    return latency_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_requests"), *quantile_cols
    )
