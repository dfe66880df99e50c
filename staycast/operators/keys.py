"""Key-based deduplication and uniqueness checks.

These use plain aggregations, so partial aggregation reduces hot keys before the shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.columns import union_with_source
from staycast.operators.joins import prefilter_by_keys


class KeyViolationError(ValueError):
    """Raised when a key is null or duplicated."""


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the latest row for each key according to `order_by`."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def has_null_key(keys: Sequence[str]) -> Column:
    return reduce(or_, [F.col(key).isNull() for key in keys])


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `KeyViolationError` on null or duplicate keys. Parquet does not enforce constraints."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    violations_df = counts_df.filter((F.col("n_rows") > 1) | has_null_key(keys))
    n_violations, example = violations_df.agg(
        F.count("*"), F.any_value(F.struct("*"))
    ).first()
    if n_violations:
        raise KeyViolationError(
            f"{n_violations} null or repeated keys, such as {example.asDict()}"
        )


def summarize_key_consistency(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with `agreed` indicating whether all its rows are identical."""
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    min_max_df = df.groupBy(*keys).agg(
        F.min(value_struct).alias("_least"), F.max(value_struct).alias("_most")
    )
    return min_max_df.select(
        *keys, "_least.*", (F.col("_least") == F.col("_most")).alias("agreed")
    )


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in `existing_df`, using null-safe equality.

    When `incoming_df` is small, existing rows that cannot match are dropped before the shuffle.
    """
    columns = incoming_df.columns
    row_hash = F.xxhash64(*columns).alias("_hash")
    existing_df = prefilter_by_keys(
        existing_df.select(*columns, row_hash), incoming_df.select(row_hash), ["_hash"]
    )
    return (
        union_with_source("_source", delivery=incoming_df, known=existing_df)
        .groupBy(*columns)
        .agg(F.bool_or(F.col("_source") == "known").alias("_known"))
        .filter(~F.col("_known"))
        .drop("_known")
    )
