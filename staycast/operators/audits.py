"""Data quality audits for the train and test tables.

`loaded_df` is the union of both tables, with their load metadata and a `split` column.
`content_cols` lists the columns that identify duplicate records, including the key. Comparisons
are null-safe, and NaN equals NaN.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.sql_text import sql_literal, quote_identifier
from staycast.operators.joins import lookup_join
from staycast.operators.timeline import with_window_measures, previous_non_null

_SPLITS = ("train", "test")
_COMPARISON_OUTCOMES = ("unmatched", "equal", "narrowed", "one_null", "different")


def split_sizes(labelled_df: DataFrame, key: str) -> DataFrame:
    """Report row count, distinct keys, class balance and row share per split, even if empty."""
    key_counts_df = labelled_df.groupBy("split", key).agg(
        F.count("*").alias("n_rows"),
        F.isnotnull(key).cast("int").alias("n_keys"),
        F.count_if(F.col("label") == 1).alias("n_canceled"),
        F.count_if(F.col("label") == 0).alias("n_not_canceled"),
        F.count_if(F.isnull("label")).alias("n_unlabelled"),
    )

    def build_row_spec(split: str) -> dict[str, str]:
        totals = {
            name: _sum_if(f"split = '{split}'", name)
            for name in key_counts_df.columns[2:]
        }
        share = f"try_divide({totals['n_rows']}, sum(n_rows))"
        return {"split": sql_literal(split), **totals, "share": share}

    return _build_report(key_counts_df, [build_row_spec(split) for split in _SPLITS])


def key_violations(
    loaded_df: DataFrame, key: str, content_cols: Sequence[str]
) -> DataFrame:
    """Report null and duplicate keys with their row count, distinct variants and load ID range."""
    variants_df = loaded_df.groupBy(*content_cols).agg(
        F.count("*").alias("copies"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
    )
    violation = F.when(F.isnull(key), "null_key").when(F.sum("copies") > 1, "repeated")
    keys_df = variants_df.groupBy(key).agg(
        violation.alias("violation"),
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_variants"),
        F.min("first_load_id").alias("first_load_id"),
        F.max("last_load_id").alias("last_load_id"),
    )
    return keys_df.filter(F.isnotnull("violation"))


def split_overlap(
    labelled_df: DataFrame, key: str, content_cols: Sequence[str]
) -> DataFrame:
    """Report keys in both splits, with label conflicts and test rows that duplicate train rows."""
    variants_df = (
        labelled_df.filter(F.isnotnull(key))
        .groupBy(*content_cols, "label")
        .agg(*_rows_per_split())
    )
    leaked_test_rows = F.when(F.col("train_rows") > 0, F.col("test_rows")).otherwise(0)
    keys_df = variants_df.groupBy(key).agg(
        F.sum("train_rows").alias("train_rows"),
        F.sum("test_rows").alias("test_rows"),
        F.sum(leaked_test_rows).alias("copied_test_rows"),
        (~F.min("label").eqNullSafe(F.max("label"))).alias("label_conflict"),
    )
    return keys_df.filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def count_resends_per_load(
    loaded_df: DataFrame, key: str, content_cols: Sequence[str]
) -> DataFrame:
    """Count new, unchanged, changed and null-key rows per load, relative to each key's prior row."""
    values = F.struct(*[name for name in content_cols if name != key])
    flagged_df = loaded_df.withColumn("is_test", F.col("split") == "test")
    lagged_df = with_window_measures(
        flagged_df, key, ["row_id", "is_test"], previous=previous_non_null(values)
    )
    has_key = F.isnotnull(key)
    previous = F.col("previous")
    return lagged_df.groupBy("load_id").agg(
        F.min("update_timestamp_utc").alias("loaded_at"),
        *_rows_per_split(),
        F.count_if(has_key & previous.isNull()).alias("n_new"),
        F.count_if(has_key & (previous == values)).alias("n_unchanged"),
        F.count_if(has_key & (previous != values)).alias("n_changed"),
        F.count_if(~has_key).alias("n_unkeyed"),
    )


def reconcile_stored_features(
    loaded_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Compare loaded values with `stored_df` by key and count the outcomes per split and feature.

    Each row gets the first outcome that applies: the key is unmatched; the values are equal; they
    are equal after casting to the stored type; exactly one is null; they are different.
    """
    features = [field for field in stored_df.schema if field.name != key]
    feature_names = [feature.name for feature in features]
    outcome_cols = []
    for feature in features:
        loaded_value = F.col(feature.name)
        stored_value = F.col("_stored")[feature.name]
        outcome_cols.append(
            F.when(F.isnull("_stored"), "unmatched")
            .when(loaded_value.eqNullSafe(stored_value), "equal")
            .when(loaded_value.try_cast(feature.dataType) == stored_value, "narrowed")
            .when(loaded_value.isNull() | stored_value.isNull(), "one_null")
            .otherwise("different")
            .alias(feature.name)
        )
    lookup_df = stored_df.select(key, F.struct(*feature_names).alias("_stored"))
    joined_df = lookup_join(
        loaded_df.select("split", key, *feature_names), lookup_df, [key]
    )

    def build_row_spec(split: str, feature: str) -> dict[str, str]:
        in_split = f"split = '{split}'"
        conditions = {
            f"n_{outcome}": f"{in_split} AND {quote_identifier(feature)} = '{outcome}'"
            for outcome in _COMPARISON_OUTCOMES
        }
        totals = {
            name: _sum_if(condition, "count")
            for name, condition in {"n_rows": in_split, **conditions}.items()
        }
        return {"split": sql_literal(split), "feature": sql_literal(feature), **totals}

    counts_df = joined_df.groupBy("split", *outcome_cols).count()
    return _build_report(
        counts_df,
        [build_row_spec(split, name) for split in _SPLITS for name in feature_names],
    )


def _rows_per_split() -> list[Column]:
    return [
        F.count_if(F.col("split") == split).alias(f"{split}_rows") for split in _SPLITS
    ]


def _sum_if(condition: str, column: str) -> str:
    return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"


def _build_report(df: DataFrame, row_specs: list[dict[str, str]]) -> DataFrame:
    """Build one row per spec of named SQL aggregates. Unlike `groupBy`, this keeps empty groups."""
    structs = [
        ", ".join(f"{expr} AS {name}" for name, expr in spec.items())
        for spec in row_specs
    ]
    return df.selectExpr(f"inline(array({', '.join(f'struct({s})' for s in structs)}))")
