"""Historical queries on the feature table, built from its snapshot and change feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import requests
from staycast.operators.changes import ChangeLog
from staycast.plans.common import read_table
from staycast.schema import KEY
from staycast.sources.dataset import Dataset
from staycast.sources.scratch import materialize
from staycast.warehouse import Warehouse

MID_JANUARY = datetime(2026, 1, 15, tzinfo=UTC)


def feature_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as of `MID_JANUARY`, to reproduce a past run's input."""
    return _load_feature_change_log(spark, data_dir).as_of(F.lit(MID_JANUARY))


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every key with its validity interval (SCD Type 2)."""
    history_df = _load_feature_change_log(spark, data_dir).history()
    return Warehouse.fresh(spark).snapshot("feature_history").replace(history_df)


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the net changes needed for a daily replica refresh, partitioned by day."""
    changes_df = (
        _load_feature_change_log(spark, data_dir)
        .daily_net_changes()
        .hint("rebalance", "commit_day")
    )
    return (
        Warehouse.fresh(spark)
        .snapshot("daily_feature_changes")
        .replace(changes_df, "commit_day")
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change feed rows that conflict with the prior state, indicating lost changes."""
    conflicts_df = _load_feature_change_log(spark, data_dir).contradictions()
    return conflicts_df.select(
        "change_id", KEY, "change_type", "committed_at", "problem"
    )


def lookup_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged lookup to the feature values as of its request time."""
    log_df = requests.deduplicate_requests(
        read_table(spark, data_dir, "lookup_requests"), "sent_at"
    )
    keys_df = materialize(requests.extract_requested_keys(log_df), "requested-keys")
    return _load_feature_change_log(spark, data_dir).look_up(
        keys_df, "sent_at", ["request_id", "record_no"]
    )


def _load_feature_change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    dataset = Dataset(spark, data_dir)
    return ChangeLog(
        dataset.table("booking_features"), dataset.table("feature_changes"), KEY
    )
