"""Shared streaming helpers: sources, triggers and batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hotelpulse.sources import files
from hotelpulse.sources.tables import table_path


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or single file) as a stream, with the schema of what is there now.

    File streams read folders; a table stored as one file is streamed from its
    folder with a file-name filter.  New files are picked up in arrival order,
    ``max_files_per_trigger`` at a time.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_file(spark, path):
        folder, name = files.parent_and_name(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_named(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(tables, name), max_files_per_trigger)


def run(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None) -> None:
    """Start a query with a checkpoint and wait for it.

    Without ``processing_time`` the query drains what is available and stops
    (``availableNow``); with it the query runs on that schedule until stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=processing_time).start()
    query.awaitTermination()
