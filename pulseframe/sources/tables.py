"""Read landed tables under their fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root`` under its fixed schema."""
    schema = schemas.LANDED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a few-split input over all cores before CPU-heavy per-row parsing.

    A landed file holds one split per parquet row group, so a small table
    may arrive as one or two tasks while the cluster has hundreds of cores.
    When the input has fewer partitions than the default parallelism, and
    at most 32 (4 GB at Spark's default split size), it is
    hash-repartitioned by row position; larger inputs are never shuffled
    for this.  Input that does not come straight from a file scan is spread
    round-robin.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, 33):
        return df
    # Hashing each row's file position spreads rows evenly and deterministically, without the local
    # sort that a round-robin repartition needs to stay deterministic on retries.
    try:
        position = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        return df.repartition(target, position).select(*df.columns)
    except AnalysisException:
        # Not a direct file scan: no row positions to hash, so spread round-robin instead.
        return df.repartition(target)


def read_with_row_key(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table and add ``_row_key``: a stable hash of file and row position.

    The key depends only on where a row sits in the landed files, so it is
    the same on every rerun over the same files and differs between repeated
    copies of one row.  No shuffle is needed to compute it.
    """
    df = read_table(spark, root, name)
    return df.withColumn("_row_key", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
