"""Broadcast and repartitioning decisions based on Spark's size estimates."""

from pyspark.sql import DataFrame, SparkSession

from staycast.sources.scratch import materialize

# Spark does not split files or shuffles much below a few megabytes per task, but CPU-heavy work
# such as parsing or sketching benefits from much smaller partitions.
_BYTES_PER_DEFAULT_TASK = 4 * 1024 * 1024
_BYTES_PER_EXPENSIVE_TASK = 96 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `autoBroadcastJoinThreshold`, in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_for_size_estimate(summary_df: DataFrame) -> DataFrame:
    """Materialize `summary_df` if needed to give `fits_broadcast` a reliable size estimate.

    Spark estimates a filter or aggregate to be as large as its input until it is materialized.
    """
    return (
        summary_df if fits_broadcast(summary_df) else materialize(summary_df, "summary")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to parallelize expensive per-row work; leave a large one as is."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // _BYTES_PER_EXPENSIVE_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > max(1, size_bytes // _BYTES_PER_DEFAULT_TASK)
        else df
    )
