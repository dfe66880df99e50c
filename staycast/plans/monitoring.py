"""Model and traffic monitoring queries over the request logs. Daily metrics use UTC days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.bookings import SERVED_VERSION, get_latest_bookings
from staycast.functions.values import utc_day
from staycast.ml import drift
from staycast.operators import requests, traffic
from staycast.operators.columns import with_label
from staycast.operators.metrics import evaluate_served_predictions
from staycast.plans.common import read_table, load_stored_model, open_model_registry
from staycast.schema import KEY, REQUEST_FIELDS, STATUS
from staycast.sources.dataset import Dataset

# Minimum share of all lookups for a key to count as hot, so there are at most 500 hot keys.
HOT_KEY_SHARE = 0.002

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request categories unseen in training. The served model silently encodes them as zeros."""
    preprocessor = open_model_registry(spark, data_dir).preprocessor(SERVED_VERSION)
    return drift.unseen_categories(_read_valid_records(spark, data_dir), preprocessor)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily `shift` of numeric request features from the served model's training data."""
    preprocessor = open_model_registry(spark, data_dir).preprocessor(SERVED_VERSION)
    return drift.numeric_shift(
        _read_valid_records(spark, data_dir), preprocessor, "sent_day"
    )


def served_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's daily accuracy and precision on bookings with a known label."""
    model = load_stored_model(spark, data_dir, SERVED_VERSION)
    predictions = model.score(_read_valid_records(spark, data_dir))
    labels = get_latest_bookings(
        with_label(Dataset(spark, data_dir).loaded(), STATUS), "label"
    )
    return evaluate_served_predictions(predictions, labels, KEY, "sent_day")


def distinct_requested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's daily and cumulative distinct keys, to size its serving table."""
    request_log = requests.deduplicate_requests(
        _with_sent_day(Dataset(spark, data_dir).requests()), "endpoint", "sent_day"
    )
    return traffic.estimate_distinct_keys_by_day(
        requests.extract_requested_keys(request_log), KEY, "endpoint", "sent_day"
    )


def hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least `HOT_KEY_SHARE` of all lookups. The counts are exact."""
    keys = requests.extract_requested_keys(
        requests.deduplicate_requests(read_table(spark, data_dir, "lookup_requests"))
    )
    hot_keys = traffic.find_frequent_keys(keys, KEY, HOT_KEY_SHARE)
    return hot_keys.withColumnRenamed("n_records", "estimated_records")


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latencies per endpoint and day."""
    request_log = _with_sent_day(Dataset(spark, data_dir).requests())
    return traffic.compute_latency_quantiles(
        request_log, LATENCY_QUANTILES, "endpoint", "sent_day"
    )


def _with_sent_day(request_log: DataFrame) -> DataFrame:
    return request_log.withColumn("sent_day", utc_day(F.col("sent_at")))


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    request_log = requests.deduplicate_requests(
        read_table(spark, data_dir, "scoring_requests"), "sent_at"
    )
    return requests.extract_valid_records(_with_sent_day(request_log), REQUEST_FIELDS)
