"""Queries that score bookings with registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.bookings import (
    LOOKUP_VERSION,
    PUBLISHED_VERSION,
    SERVED_VERSION,
    STAY_LENGTH,
    get_latest_bookings,
)
from staycast.functions.values import date_or_null
from staycast.jobs.publishing import publish_predictions, refresh_predictions
from staycast.operators.columns import with_label
from staycast.plans.common import (
    RUN_ID,
    create_loaded_warehouse,
    read_table,
    load_stored_model,
)
from staycast.schema import KEY, NIGHTS, STATUS, STORED_FEATURES
from staycast.sources.dataset import Dataset


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each booking with the published model, then write and return the prediction table."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    return publish_predictions(
        warehouse, warehouse.registry.load(PUBLISHED_VERSION), RUN_ID
    ).read()


def refresh_changed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the prediction table, apply the feature change feed and return the affected rows."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    model = warehouse.registry.load(PUBLISHED_VERSION)
    publish_predictions(warehouse, model, RUN_ID)
    return refresh_predictions(
        warehouse, model, read_table(spark, data_dir, "feature_changes")
    )


def score_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new bookings with a model that looks up and derives its own features."""
    dataset = Dataset(spark, data_dir)
    model = load_stored_model(spark, data_dir, LOOKUP_VERSION)
    scored = model.score_with_features(dataset.table("new_bookings"), dataset.table)
    return scored.select(
        KEY, "found", *STORED_FEATURES, NIGHTS, "probability", "prediction"
    )


def expected_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new bookings' cancellations and room nights at risk, per arrival day and room type."""
    new_bookings = STAY_LENGTH.add_to(read_table(spark, data_dir, "new_bookings"))
    arrival_day = date_or_null(
        *map(F.col, ("arrival_year", "arrival_month", "arrival_date"))
    )
    at_risk = F.col("prediction") == 1
    return (
        load_stored_model(spark, data_dir, SERVED_VERSION)
        .score(new_bookings)
        .groupBy(arrival_day.alias("arrival_day"), "room_type_reserved")
        .agg(
            F.count("*").alias("n_bookings"),
            F.count_if(at_risk).alias("predicted_cancellations"),
            F.sum("probability").alias("expected_cancellations"),
            F.coalesce(F.sum(F.when(at_risk, F.col(NIGHTS))), F.lit(0)).alias(
                "nights_at_risk"
            ),
        )
    )


def model_version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings for which the published and served models predict different classes."""
    published_model = load_stored_model(spark, data_dir, PUBLISHED_VERSION)
    served_model = load_stored_model(spark, data_dir, SERVED_VERSION)
    labelled = with_label(Dataset(spark, data_dir).loaded(), STATUS)
    bookings = get_latest_bookings(
        labelled, "label", *published_model.columns, *served_model.columns
    )
    return (
        served_model.score(published_model.score(bookings, "published_"), "served_")
        .filter(F.col("published_prediction") != F.col("served_prediction"))
        .select(
            KEY,
            "published_prediction",
            "served_prediction",
            "published_probability",
            "served_probability",
            "label",
        )
    )
