"""Projection and union helpers that raise on unknown column names instead of ignoring them."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from staycast.functions.sql_text import quote_identifier
from staycast.functions.values import status_to_label
from staycast.schema import types_of


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"unknown columns {missing_cols}; the table has {df.columns}")


def check_name_collisions(df: DataFrame, new_names: Iterable[str]) -> None:
    """Raise if a new column name already exists or is duplicated. Case-insensitive, like Spark."""
    used_names = {name.lower() for name in df.columns}
    for name in new_names:
        if name.lower() in used_names:
            raise ValueError(f"the column name {name!r} would be used twice")
        used_names.add(name.lower())


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns like `DataFrame.drop`, but raise if one does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns to the given types, preserving column order."""
    require_columns(df, types)
    current_types = types_of(df.schema)
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in types.items()
        if current_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order and cast to the schema's types."""
    return cast_columns(df, types_of(schema)).selectExpr(
        *map(quote_identifier, schema.names)
    )


def union_with_source(source_col: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, recording each one's argument name in `source_col`."""
    tagged_dfs = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def with_label(df: DataFrame, target_col: str, strict: bool = False) -> DataFrame:
    """Encode the target as a 0/1 `label` on the same row, so labels and features stay aligned."""
    require_columns(df, [target_col])
    return df.withColumn("label", status_to_label(F.col(target_col), strict))


def filter_labelled(df: DataFrame, target_col: str) -> DataFrame:
    """Add `label` and keep only the rows where it is valid."""
    return with_label(df, target_col).filter(F.col("label").isNotNull())


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a projected expression into every filter that references it. Wrapping the
    expression in a single-element generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
