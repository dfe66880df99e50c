"""Queries that read the raw CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.jobs.preparation import screened
from staycast.operators.csv_lines import filter_data_lines, infer_types, parse_lines
from staycast.operators.sizing import repartition_if_small
from staycast.plans.common import RUN_ID, restore_export_folder, read_table
from staycast.schema import BOOKING_SCHEMA
from staycast.sources.csv_files import CsvFolder, get_archived_headers
from staycast.warehouse import Warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files, taking column names from headers and inferring types from all values."""
    return _scan_by_column_name(restore_export_folder(spark, data_dir))


def partner_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read partner CSV files into one table, reconciling column order and header spelling."""
    return _scan_by_column_name(restore_export_folder(spark, data_dir, "partner_lines"))


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files with the booking schema and quarantine malformed lines."""
    warehouse = Warehouse.fresh(spark)
    export_folder = restore_export_folder(spark, data_dir)
    with screened(
        warehouse, export_folder.by_position(BOOKING_SCHEMA), RUN_ID
    ) as bookings_df:
        return warehouse.snapshot("exported_bookings").replace(bookings_df)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that violate the booking schema, with location and reason for the sender."""
    archive_df = read_table(spark, data_dir, "export_lines")
    lines_df = filter_data_lines(
        repartition_if_small(archive_df), get_archived_headers(archive_df), "file_name"
    )
    parsed_df = parse_lines(lines_df, BOOKING_SCHEMA)
    rejected_df = parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason", "bad_column"
    )
    return Warehouse.fresh(spark).quarantine("archived_lines", rejected_df, RUN_ID)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to show which files would change the schema of a load."""
    archive_df = read_table(spark, data_dir, "export_lines")
    return infer_types(
        repartition_if_small(archive_df), get_archived_headers(archive_df), "file_name"
    )


def _scan_by_column_name(folder: CsvFolder) -> DataFrame:
    warehouse = Warehouse.fresh(folder.location.spark)
    with screened(warehouse, folder.by_name(), RUN_ID) as valid_df:
        return warehouse.snapshot("exported_rows").replace(valid_df)
