"""Replay archived tables into a streaming job in their original arrival order.

This backfills a streaming job's tables from history. No rows are modified or dropped.
"""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.joins import lookup_join
from staycast.operators.sizing import materialize_for_size_estimate
from staycast.sources.csv_files import CsvFolder, restore_files
from staycast.sources.location import Location
from staycast.sources.scratch import create_scratch_folder


class ArchiveReplay:
    """Splits each archive's time range into equal periods and replays one period at a time."""

    def __init__(self, spark: SparkSession, periods: int = 2) -> None:
        self._folder = create_scratch_folder(spark, "replay")
        self._periods = periods
        self._sources: list[Location] = []

    def table(self, df: DataFrame, arrival_time_col: str) -> DataFrame:
        """Stage `df` for replay and return the stream that will receive its rows."""
        source = self._new_source()
        (source / "waiting").write_table(
            df.withColumn("period", self._period(df, arrival_time_col)), "period"
        )
        if not (source / "waiting" / "period=0").exists():
            # Emit one batch even for an empty table, so the job still creates its output tables.
            (source / "waiting" / "period=0").write_table(df)
        return (source / "inbox").watch(df.schema)

    def csv_files(self, archive_df: DataFrame, arrival_time_col: str) -> CsvFolder:
        """Stage each archived file in the period of its latest line and return the input folder."""
        source = self._new_source()
        file_periods_df = archive_df.groupBy("file_name").agg(
            F.max(self._period(archive_df, arrival_time_col)).alias("period")
        )
        joined_df = lookup_join(
            archive_df, materialize_for_size_estimate(file_periods_df), ["file_name"]
        )
        staged_files = restore_files(joined_df, source / "waiting", "period")
        return replace(staged_files, location=source / "inbox")

    def deliveries(self) -> Iterator[int]:
        """For each period, move every source's files to its input folder and yield the period."""
        for period in range(self._periods):
            for source in self._sources:
                partition = source / "waiting" / f"period={period}"
                if partition.exists():
                    partition.move_to(source / "inbox" / f"period-{period}")
            yield period

    def _new_source(self) -> Location:
        source = self._folder.new_child("source")
        (source / "inbox").create()
        self._sources.append(source)
        return source

    def _period(self, df: DataFrame, arrival_time_col: str) -> Column:
        epoch_seconds = F.unix_seconds(arrival_time_col)
        start, end = df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
        if start is None:
            return F.lit(0)
        elapsed = F.coalesce(epoch_seconds - start, F.lit(0))
        return F.floor(elapsed * self._periods / (end - start + 1))
