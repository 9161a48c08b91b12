"""Maintenance rewrites of the raw tables: deduplication and the ED network backfill.

Both write a new table version and switch to it only after the write has
committed; the previous version stays readable until then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.plans import ed, ingest, outbreaks, schools, wastewater
from pulseframe.session import scratch_dir
from pulseframe.sources.tables import read_table, read_with_row_key
from pulseframe.store import TableStore

NETWORK_COUNTS = "ed_readings_by_network"
PIECES = 61  # tasks that may write one bucket

DEDUP_PLANS = {
    "WASTEWATER_SURVEILLANCE": (ingest.RAW_WASTEWATER, wastewater.KEY, wastewater.dedup_wastewater),
    "SCHOOL_CASES": (ingest.RAW_SCHOOL_CASES, schools.KEY, schools.dedup_school_cases),
    "OUTBREAKS": (ingest.RAW_OUTBREAKS, ["outbreak_id"], outbreaks.dedup_outbreaks),
}


def _bucket(key: list[str], buckets: int) -> Column:
    return F.format_string("%d-%05d", F.lit(buckets), F.pmod(F.xxhash64(*key), F.lit(buckets)))


def dedup_table(store: TableStore, name: str, key: list[str], dedup: Callable[[DataFrame, list[str]], DataFrame], buckets: int) -> None:
    """Keep the newest row per key, rewriting only the buckets of keys that got rows since the last time.

    Loads append plain segments; this job moves their rows into the buckets.
    The first run, and one with another number of buckets, rewrites all.
    """
    kept = {path: part for path, part in store.parts(name).items() if part.startswith(f"{buckets}-")}
    fresh = [path for path in store.segments(name) if path not in kept]
    if not fresh:
        return
    bucket = _bucket(key, buckets)
    touched = {r[0] for r in store.read(name, segments=fresh).select(bucket).distinct().collect()}
    old = [path for path, part in kept.items() if part in touched]
    # One shuffle serves both the deduplication and the write: every bucket is spread over pieces, each of which lies in one task.
    rows = store.read(name, segments=fresh + old).withColumns({"_part": bucket, "_piece": F.pmod(F.hash(*key), F.lit(PIECES))})
    store.replace_parts(name, dedup(rows, ["_part", "_piece"]).drop("_piece"), None, touched, fresh)


def dedup_raw_tables(spark: SparkSession, store: TableStore, buckets: int = 16) -> DataFrame:
    """Keep the newest row per natural key in each raw table; report rows before and after.

    A failed write stops the job; that table and the ones after it keep
    their current version.  Rows loaded meanwhile stay in the table.  Choose
    ``buckets`` so that one holds a few hundred MB.
    """
    rows = []
    for dataset, (name, key, dedup) in DEDUP_PLANS.items():
        before = store.count(name)
        dedup_table(store, name, key, dedup, buckets)
        rows.append((dataset, before, store.count(name)))
    return spark.createDataFrame(rows, "dataset string, rows_before bigint, rows_after bigint")


def backfill_ed_network(store: TableStore) -> str:
    """Rewrite the raw ED table with legacy home-network readings filled in; returns the new version.

    The readings per network and city are then written to their own table,
    so that the outcome can be checked.
    """
    segments = store.segments(ingest.RAW_ED)
    path = store.replace(ingest.RAW_ED, ed.backfill_network(store.read(ingest.RAW_ED, segments=segments)), segments)
    store.replace(NETWORK_COUNTS, ed.readings_by_network(store.read(ingest.RAW_ED)))
    return path


def run_dedup_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, scratch_dir(spark, "store"))
    for load, table in ((ingest.ingest_wastewater, "wastewater_feed"), (ingest.ingest_school_cases, "school_case_records"),
                        (ingest.ingest_outbreaks, "outbreak_records")):
        result = load(spark, read_with_row_key(spark, root, table), store, api_url=root)
        if result.status == "FAILED":
            raise RuntimeError(f"{result.dataset_name} load failed: {result.error_message}")
    return dedup_raw_tables(spark, store)


def run_backfill_ed_network(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, scratch_dir(spark, "store"))
    readings = read_table(spark, root, "ed_readings")
    store.append(ingest.RAW_ED, readings)
    path = backfill_ed_network(store)
    return spark.read.parquet(path).select(*readings.columns)
