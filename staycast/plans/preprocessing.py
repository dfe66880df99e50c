"""Queries that transform booking columns into classifier inputs, fitting on the train table only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.bookings import STAY_LENGTH
from staycast.ml.preprocessing import Preprocessor
from staycast.ml.signature import Signature
from staycast.ml.slot_table import SlotTable
from staycast.operators import statistics
from staycast.operators.columns import drop_columns, with_label
from staycast.operators.sizing import repartition_if_small
from staycast.plans.common import read_table
from staycast.schema import KEY, LOAD_COLUMNS, NIGHTS, STATUS
from staycast.settings import Settings
from staycast.sources.dataset import Dataset
from staycast.warehouse import Warehouse


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each loaded row's status as 0 or 1; `valid` is false if it maps to neither."""
    labelled = with_label(Dataset(spark, data_dir).loaded(), STATUS)
    is_valid = F.col("label").isNotNull().alias("valid")
    return labelled.select("split", "row_id", KEY, STATUS, "label", is_valid)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed categories of each categorical feature, with their row counts."""
    train_df = read_table(spark, data_dir, "train_set")
    return statistics.build_vocabulary(train_df, Settings.load().cat_features)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each numeric feature and stay length."""
    train_df = STAY_LENGTH.add_to(read_table(spark, data_dir, "train_set"))
    return statistics.compute_numeric_moments(
        train_df, Settings.load().with_numeric(NIGHTS).num_features
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's equal-frequency cut points, used as tree split candidates."""
    settings = Settings.load()
    n_bins = settings.parameters.max_bins
    train_df = repartition_if_small(read_table(spark, data_dir, "train_set"))
    return (
        statistics.compute_bin_edges(
            statistics.unpivot_features(train_df, [], settings.num_features), n_bins
        )
        .select(
            "feature", "n_values", F.posexplode("edges").alias("cut_no", "cut_value")
        )
        .filter(F.col("cut_no").between(1, n_bins - 1))
        .select("feature", "cut_no", "n_values", "cut_value")
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical features as `width` and `hot_index` (null for unseen values)."""
    dataset = Dataset(spark, data_dir)
    features = Settings.load().cat_features
    vocabulary = statistics.build_vocabulary(dataset.table("train_set"), features)
    return statistics.encode_one_hot_blocks(
        dataset.loaded(), features, vocabulary, "split", "row_id"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the numeric features and stay length in both splits."""
    features = Settings.load().with_numeric(NIGHTS).num_features
    bookings = STAY_LENGTH.add_to(Dataset(spark, data_dir).loaded())
    scaler = Preprocessor.scaler(bookings.filter(F.col("split") == "train"), features)
    scaled_columns = [
        F.get("inputs", index).alias(name) for index, name in enumerate(features)
    ]
    return scaler.with_inputs(bookings).select("split", "row_id", *scaled_columns)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted preprocessor and both splits' sparse vectors; return all test vector elements."""
    warehouse = Warehouse.fresh(spark)
    settings = warehouse.settings.with_numeric(NIGHTS)
    bookings = STAY_LENGTH.add_to(Dataset(spark, data_dir).loaded())
    settings.check_columns(bookings.schema)
    train_df = bookings.filter(F.col("split") == "train")
    fitted_slots = SlotTable.fit(train_df, settings.cat_features, settings.num_features)
    slots_df = warehouse.snapshot("preprocessor").replace(fitted_slots.table)
    saved_slots = SlotTable.read(slots_df, settings.cat_features)
    vectors = warehouse.snapshot("feature_vectors").replace(
        saved_slots.transform(
            with_label(repartition_if_small(bookings), settings.target)
        ).select("split", "row_id", KEY, "label", "features"),
        "split",
    )
    return saved_slots.cells(
        vectors.filter(F.col("split") == "test").select("row_id", "features")
    )


def model_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the model signature: the ordered input fields and their types."""
    train_df = Dataset(spark, data_dir).location("train_set").read_table()
    signature_file = Warehouse.fresh(spark).folder / "signature.json"
    signature_file.write_json(
        Signature.infer(drop_columns(train_df, STATUS, *LOAD_COLUMNS)).to_json()
    )
    return Signature.from_json(signature_file.read_json()).to_table(spark)
