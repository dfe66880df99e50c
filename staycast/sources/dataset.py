"""A folder of input tables, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from staycast import schema
from staycast.operators.columns import union_with_source
from staycast.sources.location import Location

TABLE_SCHEMAS = {
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "partner_lines": schema.EXPORT_LINE_SCHEMA,
    "new_bookings": schema.BOOKING_SCHEMA,
    "train_set": schema.LOADED_BOOKING_SCHEMA,
    "test_set": schema.LOADED_BOOKING_SCHEMA,
    "booking_features": schema.FEATURE_ROW_SCHEMA,
    "feature_changes": schema.FEATURE_CHANGE_SCHEMA,
    "scoring_requests": schema.REQUEST_LOG_SCHEMA,
    "lookup_requests": schema.REQUEST_LOG_SCHEMA,
    "model_versions": schema.MODEL_VERSION_SCHEMA,
    "model_trees": schema.MODEL_TREE_SCHEMA,
}


class Dataset:
    """Read-only access to the input tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        if name not in TABLE_SCHEMAS:
            raise LookupError(f"unknown table: {name}")
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.location(name).read_table(TABLE_SCHEMAS[name])

    def loaded(self) -> DataFrame:
        """Union the train and test tables, with a `split` column identifying the source."""
        return union_with_source(
            "split", train=self.table("train_set"), test=self.table("test_set")
        )

    def requests(self) -> DataFrame:
        """Union both request logs, with an `endpoint` column identifying the source."""
        return union_with_source(
            "endpoint",
            scoring=self.table("scoring_requests"),
            lookup=self.table("lookup_requests"),
        )
