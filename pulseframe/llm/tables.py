"""Shared helpers: reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.session import scratch_dir, table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks only, and
    values drawn while writing (partition numbers, file names) stay fixed.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BITMAP_ROWS = 32_768
BROADCAST_BITMAPS = 16_384  # of 4 KB each


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def with_place(docs: DataFrame, file: str, row: str) -> DataFrame:
    """``docs`` with each row's ``file`` and number (``row``, from 1) in it; rows that come from no file are written first."""
    place = [F.col("_metadata.file_path").alias(file), (F.col("_metadata.row_index") + 1).alias(row)]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        return saved(docs, "placed").select("*", *place)


def _slices(sizes: Iterable[tuple[str, int]]) -> Iterable[list[str]]:
    held, total = [], 0
    for file, n in sizes:
        if held and total + n > BROADCAST_BITMAPS:
            yield held
            held, total = [], 0
        held.append(file)
        total += n
    if held:
        yield held


def rows_at(placed: DataFrame, kept: DataFrame, file: str, row: str) -> DataFrame:
    """The rows of ``placed`` (from ``with_place``) that ``kept(file, row)`` names, without shuffling them.

    The chosen rows of a file become bitmaps, 4 KB for 32,768 rows.  They are
    broadcast, at most 64 MB at once: beyond that, the files are read in
    several slices, each with its own bitmaps.
    """
    maps = saved(kept.groupBy(F.col("file").alias("_in"), F.bitmap_bucket_number("row").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("_bits")), "row-bitmaps")
    sizes = [tuple(r) for r in maps.groupBy("_in").count().orderBy("_in").collect()]  # one row per file
    bit = F.bitmap_bit_position(placed[row])
    byte = F.conv(F.hex(F.substring(maps["_bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    slices, out = list(_slices(sizes)), None
    for files in slices or [[]]:
        own, part = (placed, maps) if len(slices) == 1 else (placed.filter(placed[file].isin(files)), maps.filter(F.col("_in").isin(files)))
        found = own.join(F.broadcast(part), (placed[file] == maps["_in"]) & (F.bitmap_bucket_number(placed[row]) == maps["_part"])
                         & (F.call_function("getbit", byte, (bit % 8).cast("int")) == 1), "left_semi")
        out = found if out is None else out.unionByName(found)
    return out.drop(file, row)
