"""Column statistics. Null, NaN and infinite numbers are treated as missing and excluded.

Features are first unpivoted to long format, so a single small aggregation handles any number of
features.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.sql_text import finite_or_null, sql_literal, quote_identifier
from staycast.functions.values import array_literal
from staycast.operators.columns import require_columns
from staycast.operators.joins import lookup_join
from staycast.operators.timeline import with_window_measures, running_count
from staycast.sources.scratch import materialize, create_small_dataframe

# The rank error of an approximate quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def unpivot_features(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and feature: `id_cols`, `feature`, `category`, `number`."""
    require_columns(df, [*categorical, *numeric])
    stack_rows = [
        f"{sql_literal(name)}, string({quote_identifier(name)}), double(NULL)"
        for name in categorical
    ]
    stack_rows += [
        f"{sql_literal(name)}, string(NULL), double({quote_identifier(name)})"
        for name in numeric
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, category, number)"
    return df.selectExpr(*id_cols, stack_expr).withColumn(
        "number", F.expr(finite_or_null("number"))
    )


def compute_feature_statistics(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute `n_rows` and summary statistics per group, `feature` and `category` (if categorical).

    The statistics are `n_values`, `n_missing`, `mean`, the population `std_dev`, and `scale`
    (`std_dev` if positive, otherwise 1). Null counts as a category. Supports streaming input.
    """
    long_df = unpivot_features(df, categorical, numeric, *group_cols).withColumn(
        "n", F.lit(1)
    )
    if numeric and not group_cols and not df.isStreaming:
        # Add zero-weight rows so numeric features appear in the result even for empty input.
        placeholders = [{"feature": name, "n": 0} for name in numeric]
        long_df = long_df.union(
            create_small_dataframe(df.sparkSession, placeholders, long_df.schema)
        )
    # Force 0 for constant features, since merging partial aggregates introduces rounding error.
    std_dev = "if(min(number) = max(number), 0, stddev_pop(number))"
    return long_df.groupBy(*group_cols, "feature", "category").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("count(number) AS n_values"),
        F.expr("sum(n) - count(number) AS n_missing"),
        F.expr("avg(number) AS mean"),
        F.expr(f"{std_dev} AS std_dev"),
        F.expr(f"if({std_dev} > 0, {std_dev}, 1) AS scale"),
    )


def compute_numeric_moments(
    df: DataFrame, features: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute the moments of each numeric feature, over all rows or per group."""
    return compute_feature_statistics(df, [], features, *group_cols).drop(
        "category", "n_rows"
    )


def build_vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's categories with `n_rows` and `category_no` (code point order, null last).

    The result stays distributed, so a feature may have any number of categories.
    """
    counts_df = (
        unpivot_features(df, features, []).groupBy("feature", "category").count()
    )
    indexed_df = with_window_measures(
        materialize(counts_df, "vocabulary").withColumn(
            "is_null", F.isnull("category")
        ),
        "feature",
        ["is_null", "category"],
        position=running_count(F.lit(True)),
    )
    return indexed_df.selectExpr(
        "feature", "int(position - 1) AS category_no", "category", "count AS n_rows"
    )


def encode_one_hot_blocks(
    df: DataFrame, features: Sequence[str], vocabulary_df: DataFrame, *id_cols: str
) -> DataFrame:
    """One-hot encode each row and feature as a block `width` and the `hot_index` of its 1.

    `vocabulary_df` comes from `build_vocabulary` and can be any size. Out-of-vocabulary values
    get a null `hot_index`.
    """
    # A struct join key is never null, so the null category matches like any other.
    join_key = F.struct("feature", "category").alias("key")
    index_df = materialize(vocabulary_df.select(join_key, "category_no"), "categories")
    widths = dict(index_df.groupBy("key.feature").count().collect())
    width = F.coalesce(
        *[F.when(F.col("feature") == f, widths.get(f, 0)) for f in features]
    )
    long_df = unpivot_features(df, features, [], *id_cols).select(
        *id_cols, "feature", join_key
    )
    return lookup_join(long_df, index_df, ["key"]).select(
        *id_cols,
        "feature",
        width.alias("width"),
        F.col("category_no").alias("hot_index"),
    )


def approx_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression that estimates quantiles with a bounded, mergeable sketch."""
    return F.percentile_approx(
        value, array_literal(probabilities, "double"), QUANTILE_ACCURACY
    )


def compute_bin_edges(long_df: DataFrame, n_bins: int) -> DataFrame:
    """Compute `n_values` and equal-frequency bin `edges` per `feature`, including both endpoints."""
    edges = approx_quantiles(F.col("number"), [i / n_bins for i in range(n_bins + 1)])
    n_values = F.count("number").alias("n_values")
    return long_df.groupBy("feature").agg(n_values, edges.alias("edges"))
