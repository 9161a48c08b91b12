"""Batch load of weekly wastewater CSV files, each read by its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.plans import ingest
from pulseframe.store import TableStore
from pulseframe.streaming.drops import drop_lines


def read_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files at ``path`` with their text, one row each; ``landed_at`` is the time a file was last changed.

    A file is read as a whole, because its header says where each column
    is.  Weekly files hold a few MB; Spark spreads them over tasks.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"))


def load_wastewater_files(spark: SparkSession, path: str, store: TableStore, province: str | None = None) -> ingest.LoadResult:
    """Append the lines of the files at ``path`` whose week is after every loaded week to the raw wastewater table.

    Columns may come in any order, be absent (NULL, but Canada as country)
    or be unknown (left out).  Files without the required
    headers add no lines.
    """
    return ingest.ingest_wastewater(spark, drop_lines(read_drop_files(spark, path)), store, province, api_url=path)
