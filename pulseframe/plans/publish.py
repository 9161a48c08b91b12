"""Publishing: small serving snapshots for the dashboard and its JSON feeds.

Every serving table is bounded by construction (one row per virus, one
scrape, four weeks, 24 hours of readings, four datasets), which is why the
feeds may be written as single files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.normalize import normalize_outbreaks, normalize_school_cases, normalize_wastewater
from pulseframe.plans import ed, operations, wastewater
from pulseframe.session import scratch_dir
from pulseframe.sources.tables import read_table
from pulseframe.store import TableStore

# Feed columns, and sort keys as (column, descending); sort columns are built when a feed is written.
FEEDS = {
    "current_week": (["virus_name", "epi_year", "epi_week", "sites_reporting", "avg_viral_load", "max_viral_load",
                      "min_viral_load"], [("virus_name", False)]),
    "ed_status": (["hospital_name", "wait_hours", "wait_minutes", "wait_total_minutes", "source_updated",
                   "scraped_at", "wait_severity"], [("wait_total_minutes", True), ("hospital_name", False)]),
    "viral_trends": (["epi_year", "epi_week", "virus_name", "avg_viral_load", "prev_week_avg", "week_over_week_pct"],
                     [("epi_year", True), ("epi_week", True), ("virus_name", False)]),
    "ed_history": (["hospital_name", "wait_total_minutes", "scraped_at", "wait_severity"],
                   [("scraped_at", False), ("hospital_name", False)]),
    "data_freshness": (["dataset", "category", "latest_data_date", "total_records"], [("dataset", False)]),
}


def _sort_columns(order):
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]


def serving_inputs(spark: SparkSession, root: str, served_history: DataFrame | None,
                   as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The five serving tables' rows, computed from the landed tables."""
    readings = read_table(spark, root, "ed_readings")
    base = wastewater.base_table(spark, root)
    return {
        "current_week": wastewater.current_week(base),
        "ed_status": ed.current_status(readings),
        "viral_trends": wastewater.recent_viral_trends(wastewater.viral_trends(base)),
        "ed_history": ed.merge_history(served_history, readings, as_of),
        "data_freshness": operations.data_freshness(
            normalize_school_cases(read_table(spark, root, "school_case_records")),
            normalize_outbreaks(read_table(spark, root, "outbreak_records")),
            normalize_wastewater(read_table(spark, root, "wastewater_feed")), readings, category="surveillance"),
    }


def publish_snapshots(spark: SparkSession, root: str, store: TableStore, synced_at: dt.datetime | None = None,
                      keep_if_empty: bool = True) -> DataFrame:
    """Replace each serving table with fresh rows stamped ``synced_at``.

    With ``keep_if_empty`` an empty input keeps the previous snapshot
    instead of publishing an empty one.  ED history is merged into the
    currently served history, so old rows expire and no reading repeats.
    """
    synced_at = synced_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    served = store.read("ed_history")
    if served is not None:
        served = served.drop("synced_at")
    report = []
    for name, rows in serving_inputs(spark, root, served).items():
        columns, _order = FEEDS[name]
        extra = [c for c in rows.columns if c not in columns and name == "ed_history"]
        snapshot = rows.select(*columns, *extra).withColumn("synced_at", F.lit(synced_at).cast("timestamp"))
        served_before = store.exists(name)
        path = store.replace(name, snapshot.coalesce(1), keep_if_empty=keep_if_empty and served_before)
        if keep_if_empty and served_before and not store.rows_written(path):
            report.append((name, "kept", None, store.count(name)))
        else:
            report.append((name, "replaced", path, store.rows_written(path)))
    return spark.createDataFrame(report, "serving_table string, action string, version string, rows bigint")


def export_feeds(store: TableStore, out_dir: str) -> DataFrame:
    """Write the five JSON feeds from the serving tables with fixed columns and order, NULLs kept."""
    spark = store.spark
    report = []
    for name, (columns, order) in FEEDS.items():
        rows = store.read(name)
        if rows is None:
            continue
        path = f"{out_dir.rstrip('/')}/{name}"
        (rows.select(*columns).coalesce(1).sortWithinPartitions(*_sort_columns(order))
         .write.mode("errorifexists").option("ignoreNullFields", "false").json(path))
        report.append((name, path, spark.read.json(path).count()))
    return spark.createDataFrame(report, "feed string, path string, rows bigint")


def run_publish_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return publish_snapshots(spark, root, TableStore(spark, scratch_dir(spark, "serving")))


def run_export_feeds(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, scratch_dir(spark, "serving"))
    publish_snapshots(spark, root, store)
    return export_feeds(store, scratch_dir(spark, "feeds"))
