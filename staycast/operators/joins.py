"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.sizing import fits_broadcast
from staycast.session import get_shuffle_partitions

# The minimum support (fraction of rows) that Spark's frequent-items sketch accepts.
_MIN_HOT_KEY_SHARE = 1e-4
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 4096


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to the keys in `wanted` if it can be broadcast; otherwise return `df` as is.

    This keeps a large table out of a later shuffle when only a few of its keys are needed.
    """
    if not fits_broadcast(wanted):
        return df
    return df.join(F.broadcast(wanted.select(*keys).distinct()), list(keys), "semi")


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `lookup_df`, which must have one row per join key. Unmatched rows get nulls.

    A small lookup table is broadcast. Otherwise hot keys, including null, are salted to spread
    their rows across tasks, and only those keys' lookup rows are replicated for each salt.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_salts = min(_SALTS_PER_PARTITION * n_partitions, _MAX_SALTS)
    is_hot_key = _build_hot_key_condition(
        df, keys, share=max(0.5 / n_partitions, _MIN_HOT_KEY_SHARE)
    )
    # Hashing the partition id spreads exact duplicates and is stable across task retries.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *_hashable_columns(df)), F.lit(n_salts)
    )
    salted_df = df.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
    salted_lookup_df = prefilter_by_keys(lookup_df, df, keys).withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))),
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def _build_hot_key_condition(
    df: DataFrame, keys: Sequence[str], share: float
) -> Column:
    """Build a predicate matching up to 1 / `share` keys, including all with that share of the rows."""
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    frequent_hashes = (
        df.select(key_hash.alias("key_hash")).freqItems(["key_hash"], share).first()[0]
    )
    return key_hash.isin(frequent_hashes)


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
