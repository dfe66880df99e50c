"""DataFrame helpers shared by the corpus operators."""

import uuid
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.sources.scratch import materialize


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper that serializes its value with cloudpickle and unpickles as that value.

    A plain broadcast would require the value's class to be installed on the executors.
    """

    value: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, such as a model, together with its code."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a column, replacing any column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate that has one row per join key.

    The aggregate is materialized first so that Spark knows its size and can split skewed
    partitions, which it cannot do when an aggregation feeds the join directly.
    """
    return df.join(materialize(aggregate_df, "summary"), join_key, how)
