"""Queries that evaluate registered models on the labelled rows of the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.bookings import PUBLISHED_VERSION, SERVED_VERSION
from staycast.jobs.run_log import with_logged
from staycast.jobs.training import evaluate_registry
from staycast.ml.importance import permutation_importance
from staycast.operators import metrics
from staycast.operators.columns import filter_labelled
from staycast.operators.statistics import unpivot_features
from staycast.plans.common import (
    RUN_ID,
    create_loaded_warehouse,
    read_table,
    load_stored_model,
)
from staycast.schema import BIGINT, DOUBLE, INT, STATUS
from staycast.settings import Settings

SEGMENT_DIMENSIONS = (
    "type_of_meal_plan",
    "room_type_reserved",
    "market_segment_type",
    "arrival_month",
)


def evaluation_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return parameters, tags, data version and metrics of every registered model."""
    param_types = {"eta": DOUBLE, "n_estimators": INT, "max_depth": INT}
    metric_types = {"test_rows": BIGINT, "accuracy": DOUBLE, "precision": DOUBLE}
    runs_df = evaluate_registry(create_loaded_warehouse(spark, data_dir), RUN_ID)
    return with_logged(runs_df, **param_types, **metric_types).select(
        "model_key",
        *param_types,
        "tags.git_sha",
        "tags.branch",
        "load_id",
        *metric_types
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published model's confusion matrix as counts and proportions."""
    matrix_df = metrics.unpivot_confusion_matrix(
        metrics.evaluate(_score_with_published_model(spark, data_dir))
    )
    return matrix_df.select("actual", "predicted", "n_rows", "share")


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published model's accuracy and precision, overall and per segment."""
    scored_df = _score_with_published_model(spark, data_dir).withColumn(
        "all", F.lit("all")
    )
    segments_df = unpivot_features(
        scored_df, [*SEGMENT_DIMENSIONS, "all"], [], "label", "prediction"
    )
    return metrics.evaluate(segments_df, "feature", "category").select(
        F.col("feature").alias("dimension"),
        F.col("category").alias("segment"),
        F.col("test_rows").alias("n_rows"),
        (F.col("tp") + F.col("fn")).alias("n_canceled"),
        (F.col("tp") + F.col("fp")).alias("n_predicted"),
        "accuracy",
        "precision",
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published model at each probability threshold, to assess the default of 0.5."""
    return metrics.evaluate_thresholds(
        _score_with_published_model(spark, data_dir)
    ).drop("test_rows")


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the published model's accuracy and precision."""
    return metrics.bootstrap_intervals(_score_with_published_model(spark, data_dir))


def staged_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served model after each boosting round to show how many trees improve it."""
    model = load_stored_model(spark, data_dir, SERVED_VERSION)
    stages_df = model.evaluate_stages(_read_labelled_test_set(spark, data_dir))
    return stages_df.select("tree_no", "test_rows", "accuracy", "precision", "log_loss")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance as the drop in the served model's accuracy."""
    model = load_stored_model(spark, data_dir, SERVED_VERSION)
    settings = Settings.load()
    test_df = _read_labelled_test_set(spark, data_dir)
    return permutation_importance(
        model, test_df, settings.features, "row_id", settings.seed
    )


def _read_labelled_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "test_set"), STATUS)


def _score_with_published_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stored_model(spark, data_dir, PUBLISHED_VERSION).score(
        _read_labelled_test_set(spark, data_dir)
    )
