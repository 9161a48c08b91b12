"""Keep the newest row per natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], shuffle_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first by ``order`` (give descending columns for "newest").

    NULL key values group together.  The plan is a rank-one window, which
    Spark runs as a partial group limit before the shuffle and a final one
    after it, so a key holding a large share of the rows is cut down on the
    map side instead of arriving whole at one task.

    For that, Spark first sorts each input split whole, and a well compressed
    file split holds many times its size in memory.  Where a key has few
    rows this gains little: name the keys in ``shuffle_by``, and rows are
    sorted only in the shuffle's partitions, which are small in tables of
    any size.  Columns that follow from the key may stand there instead; the
    rows of each of their values then stay in one partition.
    """
    if shuffle_by:
        df = df.repartition(*shuffle_by)
    w = Window.partitionBy(*dict.fromkeys([*shuffle_by, *keys])).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
