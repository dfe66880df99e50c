"""Permutation feature importance (Breiman, "Random Forests", 2001)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.values import array_literal
from staycast.ml.model import Model
from staycast.session import get_shuffle_partitions

_RING_ROWS = 1000


def permutation_importance(
    model: Model, df: DataFrame, features: Sequence[str], id_col: str, seed: int
) -> DataFrame:
    """Return the accuracy before and after permuting each `feature` across rows.

    `df` must have a `label` column and a unique `id_col`. Rows are hashed into small buckets, and
    each takes the value of the next row in its bucket, wrapping around at the end. The next row is
    equally likely to be any other row, no global sort is needed, and all features share one shuffle.
    """
    n_buckets = max(1, math.ceil(df.count() / _RING_ROWS))
    row_hash = F.xxhash64(F.lit(seed), id_col)
    bucketed_df = (
        df.select(id_col, "label", *dict.fromkeys([*features, *model.columns]))
        .withColumn("_ring", F.pmod(row_hash, F.lit(n_buckets)))
        .repartition(get_shuffle_partitions(df.sparkSession), "_ring")
    )
    window = Window.partitionBy("_ring").orderBy(row_hash, id_col)
    values = F.struct(*features)
    next_values = F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    permuted_cols = {
        name: F.when(F.col("feature") == name, F.col("_neighbour")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    permuted_df = (
        model.score(bucketed_df.withColumn("_neighbour", next_values), "own_")
        .withColumn("feature", F.explode(array_literal(features, "string")))
        .withColumns(permuted_cols)
    )
    baseline_accuracy = "avg(int(own_prediction = label))"
    permuted_accuracy = "avg(int(prediction = label))"
    return (
        model.score(permuted_df)
        .groupBy("feature")
        .agg(
            F.count("*").alias("test_rows"),
            F.expr(f"{baseline_accuracy} AS accuracy"),
            F.expr(f"{permuted_accuracy} AS shuffled_accuracy"),
            F.expr(f"{baseline_accuracy} - {permuted_accuracy} AS importance"),
            F.expr("avg(int(prediction != own_prediction)) AS changed_share"),
        )
    )
