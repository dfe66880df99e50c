"""Streaming jobs that serve logged requests and aggregate traffic metrics.

Logs have at-least-once delivery and duplicates can arrive arbitrarily late, so no watermark is
used: the deduplication state holds only the id of each request, but retains it indefinitely.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.values import utc_hour
from staycast.jobs.serving import checked_records, keys_to_look_up, score_records
from staycast.ml.model import Model
from staycast.operators.columns import union_with_source
from staycast.operators.requests import with_parsed_records
from staycast.session import session_defaults
from staycast.streaming.trigger import catch_up_batches, keep_aggregate
from staycast.warehouse import Warehouse

# The deduplication state is unbounded, so store it on disk and upload only each trigger's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def score_request_stream(warehouse: Warehouse, log_df: DataFrame, model: Model) -> None:
    """Score each new request and append the response to the `scoring_answers` table."""

    def score_batch(records_df: DataFrame, token: str) -> None:
        read_table = partial(warehouse.table, wanted=records_df)
        responses_df = score_records(
            records_df, model, read_table, "request_id", "body"
        )
        warehouse.log("scoring_answers").append(responses_df, token)

    stream_df = checked_records(_deduplicate_stream(log_df), model)
    with session_defaults(warehouse.spark, _ROCKSDB_STATE_STORE_CONF):
        catch_up_batches(
            stream_df,
            score_batch,
            warehouse.checkpoint("scoring_answers"),
            stateful=True,
        )


def serve_lookup_stream(
    warehouse: Warehouse, log_df: DataFrame, spec_name: str
) -> None:
    """Serve each new lookup request and append the response to the `lookup_answers` table.

    The saved feature spec must produce a `found` column. The `status` of a response is 'found',
    'not_found' or 'unreadable'.
    """
    feature_spec = warehouse.load_spec(spec_name)
    status = F.expr("if(readable, if(found, 'found', 'not_found'), 'unreadable')")

    def serve_batch(keys_df: DataFrame, token: str) -> None:
        features_df = feature_spec.add_to(
            keys_df, partial(warehouse.table, wanted=keys_df)
        )
        responses_df = features_df.withColumn("status", status).drop(
            "readable", "found"
        )
        warehouse.log("lookup_answers").append(responses_df, token)

    stream_df = keys_to_look_up(_deduplicate_stream(log_df))
    with session_defaults(warehouse.spark, _ROCKSDB_STATE_STORE_CONF):
        catch_up_batches(
            stream_df,
            serve_batch,
            warehouse.checkpoint("lookup_answers"),
            stateful=True,
        )


def track_traffic(warehouse: Warehouse, **logs: DataFrame) -> None:
    """Maintain request volume and latency per `endpoint` and UTC hour in `request_traffic`."""
    deduped_logs = {
        name: _drop_local_duplicates(df, "sent_at", "elapsed_ms")
        for name, df in logs.items()
    }
    requests_df = union_with_source("endpoint", **deduped_logs).dropDuplicates(
        ["endpoint", "request_id"]
    )
    hourly_df = (
        with_parsed_records(requests_df)
        .withColumn("size", F.array_size("records"))
        .groupBy("endpoint", utc_hour(F.col("sent_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("size").isNull()).alias("n_unreadable"),
            F.sum(F.coalesce("size", F.lit(0))).alias("n_records"),
            F.avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )
    with session_defaults(warehouse.spark, _ROCKSDB_STATE_STORE_CONF):
        keep_aggregate(
            warehouse, "request_traffic", hourly_df, ["endpoint", "hour_start"]
        )


def _deduplicate_stream(log_df: DataFrame) -> DataFrame:
    return _drop_local_duplicates(log_df).dropDuplicates(["request_id"])


def _drop_local_duplicates(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate requests by `request_id` within each Arrow batch.

    Unlike batch deduplication, streaming deduplication has no map-side combine before the shuffle.
    Without this step, a client that endlessly retries one request would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
            )

    requests_df = log_df.select("request_id", "body", *extra_columns)
    return requests_df.mapInArrow(deduplicate_batches, requests_df.schema)
