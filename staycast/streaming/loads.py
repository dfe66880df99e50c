"""Streaming CSV ingestion and incremental updates of downstream tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.bookings import PREDICTION_TABLE
from staycast.jobs.feature_store import quarantine_unkeyed
from staycast.jobs.preparation import screened
from staycast.jobs.publishing import prediction_rows
from staycast.ml.model import Model
from staycast.ml.preprocessing import fit_slots
from staycast.ml.slot_table import assign_slot_indices
from staycast.operators.columns import union_with_source, with_label
from staycast.operators.metrics import metric_aggregates
from staycast.operators.splitting import split_exactly
from staycast.schema import (
    BIGINT,
    BOOKING_SCHEMA,
    BOOLEAN,
    PREDICTION_ROW_SCHEMA,
    STRING,
    struct_of,
    types_of,
)
from staycast.sources.csv_files import CsvFolder
from staycast.sources.scratch import create_small_dataframe
from staycast.streaming.trigger import catch_up_batches, keep_aggregate
from staycast.warehouse import Warehouse

BOOKING_WITH_FILE_SCHEMA = struct_of(file_name=STRING, **types_of(BOOKING_SCHEMA))

LIVE_PREDICTIONS = replace(
    PREDICTION_TABLE,
    name="live_predictions",
    schema=struct_of(
        **types_of(PREDICTION_ROW_SCHEMA),
        load_id=BIGINT,
        row_id=BIGINT,
        is_test=BOOLEAN
    ),
    description="Predicted status of each booking, with the loaded row that it comes from",
    sequence=("row_id", "is_test"),
)


def ingest_csv_stream(warehouse: Warehouse, folder: CsvFolder) -> None:
    """Split each new CSV file independently and append it to the train and test tables."""
    settings = warehouse.settings

    def ingest_batch(lines_df: DataFrame, token: str) -> None:
        with screened(
            warehouse, folder.by_position(BOOKING_SCHEMA, lines_df), token
        ) as bookings_df:
            split_df = split_exactly(
                bookings_df, settings.test_size, settings.seed, ["file_name"]
            )
            warehouse.loads(BOOKING_WITH_FILE_SCHEMA).append(split_df, token)

    catch_up_batches(
        folder.arriving_lines(), ingest_batch, warehouse.checkpoint("csv_files")
    )


def score_appended_rows(
    warehouse: Warehouse, train_df: DataFrame, test_df: DataFrame, model: Model
) -> None:
    """Score new rows from the train and test streams and upsert them into `LIVE_PREDICTIONS`."""

    def upsert_predictions(batch_df: DataFrame, token: str) -> None:
        quarantine_unkeyed(warehouse, batch_df, token)
        flagged_df = batch_df.withColumn("is_test", F.col("split") == "test")
        predictions_df = prediction_rows(
            flagged_df, model, LIVE_PREDICTIONS, warehouse.table
        )
        warehouse.keyed(LIVE_PREDICTIONS).merge(predictions_df, token=token)

    stream_df = union_with_source("split", train=train_df, test=test_df)
    catch_up_batches(
        stream_df, upsert_predictions, warehouse.checkpoint(LIVE_PREDICTIONS.name)
    )


def track_holdout_metrics(
    warehouse: Warehouse, test_df: DataFrame, model: Model
) -> None:
    """Maintain the model's test set metrics per `load_id` in the `hold_out_metrics` table.

    As during training, test rows use their own feature values rather than the feature store's.
    """
    metrics_df = (
        model.score(with_label(model.with_derived(test_df), warehouse.settings.target))
        .groupBy("load_id")
        .agg(F.count_if(F.isnull("label")).alias("n_unlabelled"), *metric_aggregates())
    )
    keep_aggregate(warehouse, "hold_out_metrics", metrics_df, ["load_id"])


def fit_preprocessor(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Incrementally fit the `preprocessor` table, read by `SlotTable.read`, on the stream.

    The state holds a count per category and a few moments per numeric feature, so each load is
    read only once.
    """
    settings = warehouse.settings
    settings.check_columns(train_df.schema)

    def fit_feature_slots(df: DataFrame) -> DataFrame:
        return fit_slots(df, settings.cat_features, settings.num_features)

    def write_snapshot(slots_df: DataFrame, token: str) -> None:
        if slots_df.isEmpty():
            # The aggregation is empty until the first row arrives, but numeric features still need slots.
            slots_df = fit_feature_slots(
                create_small_dataframe(warehouse.spark, [], train_df.schema)
            )
        warehouse.snapshot("preprocessor").replace(assign_slot_indices(slots_df))

    checkpoint = warehouse.checkpoint("preprocessor")
    catch_up_batches(
        fit_feature_slots(train_df),
        write_snapshot,
        checkpoint,
        "complete",
        stateful=True,
    )
