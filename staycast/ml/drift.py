"""Feature drift between inference records and the data the preprocessor was fitted on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.ml.preprocessing import ONE_HOT, SCALED, Preprocessor
from staycast.operators.statistics import compute_numeric_moments, unpivot_features
from staycast.sources.scratch import materialize


def unseen_categories(records_df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return categories that have no slot, with their counts and first and last request times.

    `records_df` must have the feature columns, `request_id` and `sent_at`.
    """
    # A struct join key is never null, so a slot for the null category also matches.
    join_key = F.struct("feature", "category").alias("slot")
    features, known_df = _slots_for_kind(records_df, preprocessor, ONE_HOT)
    # Materialize the slots so Spark has accurate size statistics for choosing a broadcast join.
    known_df = materialize(known_df.select(join_key), "slots")
    return (
        unpivot_features(records_df, features, [], "request_id", "sent_at")
        .select("*", join_key)
        .join(known_df, "slot", "anti")
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("request_id").alias("n_requests"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def numeric_shift(
    records_df: DataFrame, preprocessor: Preprocessor, *group_cols: str
) -> DataFrame:
    """Return moments per numeric feature and group, and the mean `shift` in fitted scale units."""
    features, fitted_df = _slots_for_kind(records_df, preprocessor, SCALED)
    moments_df = compute_numeric_moments(records_df, features, *group_cols).drop(
        "scale"
    )
    joined_df = moments_df.join(
        fitted_df.withColumnRenamed("mean", "fitted_mean"), "feature", "left"
    )
    return joined_df.selectExpr(
        *moments_df.columns, "(mean - fitted_mean) / scale AS shift"
    )


def _slots_for_kind(
    records_df: DataFrame, preprocessor: Preprocessor, kind: str
) -> tuple[list, DataFrame]:
    """Return the names of the features of the given kind and a DataFrame of their slots."""
    features = dict.fromkeys(
        slot.feature for slot in preprocessor.inputs if slot.kind == kind
    )
    return list(features), preprocessor.to_table(records_df.sparkSession).filter(
        F.col("kind") == kind
    )
