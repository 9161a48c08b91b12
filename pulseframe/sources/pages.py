"""Captured wait-time pages landed as HTML files.

Files lie under ``network=<name>/scraped_at=<time>/<file>.html``, names and
times percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LAYOUT = "network=*/scraped_at=*/*.html"
_IN_LAYOUT = r"/network=[^/]*/scraped_at=[^/]*/[^/]*\.html$"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _folder_value(name: str) -> Column:
    raw = F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def _pages(files: DataFrame) -> DataFrame:
    """Files as captured pages; bytes that are no UTF-8 become U+FFFD, so that a damaged file stops nothing."""
    return files.select(
        F.xxhash64("path").alias("page_id"), _folder_value("network").alias("network"), F.col("path").alias("url"),
        _folder_value("scraped_at").try_cast("timestamp").alias("scraped_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"))


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page file under ``folder``, in the columns that the extractors take.

    ``page_id`` is a hash of the file's path, which is also its ``url``.
    """
    return _pages(spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{_LAYOUT}"))


def stream_landed_pages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The page files under ``folder`` as a stream, oldest first, each file once per checkpoint.

    Spark lists a stream's files anew for every batch, by default with one
    task for each of up to 10,000 files.  The session is set to a few tasks
    per core instead, unless it has a setting of its own.
    """
    if spark.conf.get(_LISTING_TASKS, None) in (None, "10000"):
        spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.html")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _pages(reader.load(folder.rstrip("/")).filter(F.col("path").rlike(_IN_LAYOUT)))
