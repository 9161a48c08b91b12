"""Load jobs: landed feeds into the raw tables, with lineage and a run log.

Each load is one Spark job: read, filter, normalise and append, with the
fetched and inserted row counts gathered by ``observe`` during that same
write.  Every run, including skipped, empty and failed ones, appends one
row to the ``ingestion_log`` table.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.operators import extract
from pulseframe.operators.normalize import (OUTBREAK_COLUMNS, SCHOOL_CASE_COLUMNS, WASTEWATER_COLUMNS,
                                            filter_province, normalize_outbreaks, normalize_school_cases,
                                            normalize_wastewater)
from pulseframe.session import scratch_dir
from pulseframe.sources.tables import read_table, read_with_row_key, spread
from pulseframe.store import TableStore

RAW_WASTEWATER = "wastewater_surveillance"
RAW_SCHOOL_CASES = "school_cases"
RAW_OUTBREAKS = "outbreaks"
RAW_ED = "ed_wait_times"
PAGE_ERRORS = "ed_page_errors"
LOG = "ingestion_log"

WASTEWATER_OUTPUT = ["id", *WASTEWATER_COLUMNS, "ingested_at", "source_file", "raw_json"]


@dataclass
class LoadResult:
    dataset_name: str
    status: str
    records_fetched: int
    records_inserted: int
    error_message: str | None = None
    written: str | None = None


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def error_text(exc: BaseException) -> str:
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


def log_run(spark: SparkSession, store: TableStore, result: LoadResult, started: dt.datetime,
            api_url: str = "", run_id: str | None = None, segment: str = "seg") -> None:
    """Append one run row to the ingestion log."""
    run_id = run_id or uuid.uuid4().hex
    row = (int(uuid.UUID(run_id).int >> 66) if len(run_id) == 32 else abs(hash(run_id)) >> 2, run_id, started,
           utc_now(), result.dataset_name, result.records_fetched, result.records_inserted, result.status,
           result.error_message, api_url)
    store.append(LOG, spark.createDataFrame([row], schemas.INGESTION_LOG).coalesce(1), segment)


def with_raw_json(df: DataFrame) -> DataFrame:
    """Add ``_raw_json``: the whole source record as JSON, NULL fields kept."""
    cols = [c for c in df.columns if not c.startswith("_") or c == "_id"]
    return df.withColumn("_raw_json", F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}))


def _lineage_id(df: DataFrame) -> Column:
    # Position-based key when the reader supplied one, else a hash of the whole record.
    return F.col("_row_key") if "_row_key" in df.columns else F.xxhash64(F.col("_raw_json"))


def _append_observed(store: TableStore, name: str, source: DataFrame,
                     build: Callable[[DataFrame], DataFrame], segment: str = "seg",
                     watch: dict[str, Column] | None = None) -> tuple[int, int, str]:
    fetched = Observation()
    path = store.append(name, build(source.observe(fetched, F.count(F.lit(1)).alias("n"))), segment, watch)
    return int(fetched.get.get("n") or 0), store.rows_written(path), path


def high_water_mark(raw: DataFrame | None) -> tuple[int, int] | None:
    """Greatest (epi_year, epi_week) over stored rows of every province; None when there are none."""
    if raw is None:
        return None
    top = raw.agg(F.max(epi_week()).alias("m")).first()["m"]
    return None if top is None else (top["epi_year"], top["epi_week"])


def epi_week() -> Column:
    """(epi_year, epi_week) where both are known."""
    return F.when(F.col("epi_year").isNotNull() & F.col("epi_week").isNotNull(), F.struct("epi_year", "epi_week"))


def stored_mark(store: TableStore, table: str = RAW_WASTEWATER) -> tuple[int, int] | None:
    """The high-water mark that the table's loads have noted; rows loaded without a note are searched."""
    noted = store.marks(table).get("week")
    return tuple(noted) if noted else high_water_mark(store.read(table))


def after_mark(mark: tuple[int, int] | None, year: str = "epiyear", week: str = "epiweek") -> Column:
    """Rows strictly after the mark; NULL years or weeks never pass one."""
    if mark is None:
        return F.lit(True)
    y, w = mark
    own_year, own_week = F.col(year).try_cast("bigint"), F.col(week).try_cast("bigint")  # text drops hold junk years
    passes = (own_year > F.lit(y)) | ((own_year == F.lit(y)) & (own_week > F.lit(w)))
    return own_year.isNotNull() & own_week.isNotNull() & passes


def wastewater_raw_rows(feed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Feed rows as raw wastewater rows: lineage id, typed columns, ``raw_json`` and ``landed_at``."""
    norm = normalize_wastewater(with_raw_json(feed), as_of)
    return norm.select(_lineage_id(norm).alias("id"), *WASTEWATER_COLUMNS, "ingested_at", "source_file",
                       F.col("_raw_json").alias("raw_json"), "landed_at")


def ingest_wastewater(spark: SparkSession, feed: DataFrame, store: TableStore, province: str | None = None,
                      as_of: dt.datetime | None = None, api_url: str = "") -> LoadResult:
    """Append feed rows after the stored high-water mark to the raw wastewater table.

    The mark comes from the table's notes and is applied as literals, so
    a rerun on the same drops appends nothing.  Late rows and revisions of
    weeks already past the mark are not loaded.
    """
    started = utc_now()
    try:
        mark = stored_mark(store)

        def build(df: DataFrame) -> DataFrame:
            return wastewater_raw_rows(filter_province(df, province).filter(after_mark(mark)), as_of)

        fetched, inserted, path = _append_observed(store, RAW_WASTEWATER, feed, build, watch={"week": epi_week()})
        result = LoadResult(RAW_WASTEWATER, "SUCCESS", fetched, inserted, None if fetched else "nothing fetched", path)
    except Exception as exc:
        result = LoadResult(RAW_WASTEWATER, "FAILED", 0, 0, error_text(exc))
    log_run(spark, store, result, started, api_url)
    return result


def school_raw_rows(records: DataFrame) -> DataFrame:
    norm = normalize_school_cases(with_raw_json(records))
    return norm.select(_lineage_id(norm).alias("id"), *SCHOOL_CASE_COLUMNS, F.col("_raw_json").alias("raw_json"))


def outbreak_raw_rows(records: DataFrame, schools_only: bool = True) -> DataFrame:
    norm = normalize_outbreaks(with_raw_json(records), schools_only)
    return norm.select(_lineage_id(norm).alias("id"), *OUTBREAK_COLUMNS, "source_record_id",
                       F.col("_raw_json").alias("raw_json"))


def _load_once(spark: SparkSession, store: TableStore, name: str, records: DataFrame,
               build: Callable[[DataFrame], DataFrame], api_url: str) -> LoadResult:
    started = utc_now()
    try:
        if not store.is_empty(name):
            result = LoadResult(name, "SKIPPED", 0, 0, "target already has rows")
        else:
            fetched, inserted, path = _append_observed(store, name, records, build)
            result = LoadResult(name, "SUCCESS", fetched, inserted, None if fetched else "nothing fetched", path)
    except Exception as exc:
        result = LoadResult(name, "FAILED", 0, 0, error_text(exc))
    log_run(spark, store, result, started, api_url)
    return result


def ingest_school_cases(spark: SparkSession, records: DataFrame, store: TableStore, api_url: str = "") -> LoadResult:
    """Load school-case records once: only into a missing or empty raw table, else SKIPPED."""
    return _load_once(spark, store, RAW_SCHOOL_CASES, records, school_raw_rows, api_url)


def ingest_outbreaks(spark: SparkSession, records: DataFrame, store: TableStore, schools_only: bool = True,
                     api_url: str = "") -> LoadResult:
    """Load school and child-care outbreak records once, like the school cases."""
    return _load_once(spark, store, RAW_OUTBREAKS, records, lambda df: outbreak_raw_rows(df, schools_only), api_url)


def ed_raw_rows(readings: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    return readings.select(
        F.xxhash64("page_id", "hospital_name", "_seq").alias("id"), F.lit(ingested_at).alias("ingested_at"),
        "scraped_at", "source_updated", "hospital_code", "hospital_name", "region", "wait_hours", "wait_minutes",
        "wait_total_minutes", "network", "city", "region_name", "page_id")


def ingest_ed_pages(spark: SparkSession, pages: DataFrame, targets: DataFrame, store: TableStore,
                    api_url: str = "", segment: str = "seg") -> LoadResult:
    """Extract readings from pages not loaded before and append them to the raw ED table.

    Pages already present in the raw table are skipped, so a rerun inserts
    nothing.  Pages that yield nothing go to the ``ed_page_errors`` table
    with their network and reason, once each; they do not stop the other
    pages.  Once the readings are in, a failure to list such pages is noted
    in the log, but the run counts as a success.
    """
    started = utc_now()
    try:
        loaded = store.read(RAW_ED)
        fresh = pages if loaded is None else pages.join(loaded.select("page_id").distinct(), "page_id", "left_anti")
        fetched = pages.count()
        path = store.append(RAW_ED, ed_raw_rows(extract.readings_from_pages(fresh, targets), started), segment)
        inserted = store.rows_written(path)
        result = LoadResult(RAW_ED, "SUCCESS", fetched, inserted, None if fetched else "nothing fetched", path)
        try:
            failures = extract.page_failures(fresh, spark.read.parquet(path).select("page_id"))
            listed = store.read(PAGE_ERRORS)
            if listed is not None:
                failures = failures.join(listed.select("page_id", "reason").distinct(), ["page_id", "reason"], "left_anti").select(
                    *failures.columns)
            store.append(PAGE_ERRORS, failures.withColumn("logged_at", F.lit(started)), segment)
        except Exception as exc:
            result.error_message = f"pages without readings not listed: {error_text(exc)}"
    except Exception as exc:
        result = LoadResult(RAW_ED, "FAILED", 0, 0, error_text(exc))
    log_run(spark, store, result, started, api_url)
    return result


FEED_ORDER = (RAW_WASTEWATER, RAW_SCHOOL_CASES, RAW_OUTBREAKS, RAW_ED)
STATUS_SCHEMA = "dataset_name string, status string, records_fetched bigint, records_inserted bigint, error_message string"


def ingest_all_feeds(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Run the four loads in a fixed order; one status row per feed.

    A failed feed stops the feeds after it, which are reported FAILED with
    'not run' (and logged as such).
    """
    loads = [
        lambda: ingest_wastewater(spark, read_with_row_key(spark, root, "wastewater_feed"), store, api_url=root),
        lambda: ingest_school_cases(spark, spread(read_with_row_key(spark, root, "school_case_records")), store,
                                    api_url=root),
        lambda: ingest_outbreaks(spark, read_with_row_key(spark, root, "outbreak_records"), store, api_url=root),
        lambda: ingest_ed_pages(spark, read_table(spark, root, "ed_pages"), read_table(spark, root, "ed_targets"),
                                store, api_url=root),
    ]
    results: list[LoadResult] = []
    failed = False
    for name, load in zip(FEED_ORDER, loads):
        if failed:
            result = LoadResult(name, "FAILED", 0, 0, "not run")
            log_run(spark, store, result, utc_now(), root)
        else:
            result = load()
            failed = result.status == "FAILED"
        results.append(result)
    rows = [(r.dataset_name, r.status, r.records_fetched, r.records_inserted, r.error_message) for r in results]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


# Table-level entry points: each runs its load against a fresh store and returns what it appended.

def _fresh_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_dir(spark, "store"))


def written_rows(spark: SparkSession, result: LoadResult, columns: list[str]) -> DataFrame:
    if result.status == "FAILED":
        raise RuntimeError(f"{result.dataset_name} load failed: {result.error_message}")
    return spark.read.parquet(result.written).select(*columns)


def run_ingest_wastewater(spark: SparkSession, root: str) -> DataFrame:
    result = ingest_wastewater(spark, read_with_row_key(spark, root, "wastewater_feed"), _fresh_store(spark),
                               api_url=root)
    return written_rows(spark, result, WASTEWATER_OUTPUT)


def run_ingest_school_cases(spark: SparkSession, root: str) -> DataFrame:
    result = ingest_school_cases(spark, spread(read_with_row_key(spark, root, "school_case_records")), _fresh_store(spark),
                                 api_url=root)
    return written_rows(spark, result, SCHOOL_CASE_COLUMNS)


def run_ingest_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    result = ingest_outbreaks(spark, read_with_row_key(spark, root, "outbreak_records"), _fresh_store(spark),
                              api_url=root)
    return written_rows(spark, result, OUTBREAK_COLUMNS)


def run_ingest_ed_pages(spark: SparkSession, root: str) -> DataFrame:
    result = ingest_ed_pages(spark, spread(read_table(spark, root, "ed_pages")), read_table(spark, root, "ed_targets"),
                             _fresh_store(spark), api_url=root)
    return written_rows(spark, result, ["page_id", "scraped_at", "source_updated", "hospital_code", "hospital_name",
                                    "region", "wait_hours", "wait_minutes", "wait_total_minutes", "network", "city",
                                    "region_name"])


def run_ingest_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    return ingest_all_feeds(spark, root, _fresh_store(spark))
