import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.plans import ingest, maintenance
from pulseframe.sources.tables import read_table, read_with_row_key
from pulseframe.store import TableStore


def fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_store_replace_keeps_old_version_when_write_fails(spark):
    store = fresh_store(spark)
    store.append("t", spark.range(3))
    bad = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.replace("t", spark.range(10, 12))
    assert sorted(r.id for r in store.read("t").collect()) == [10, 11]


def test_rows_appended_during_a_rewrite_stay(spark):
    store = fresh_store(spark)
    ids = lambda: sorted(r.id for r in store.read("t").collect())
    store.append("t", spark.range(3), "batch-1")
    seen = store.segments("t")
    old = store.read("t", segments=seen)
    store.append("t", spark.range(7, 8))
    store.replace("t", old.filter("id > 0"), seen)
    assert ids() == [1, 2, 7]
    assert store.has_segment("t", "batch-1")
    store.append("t", spark.range(8, 9))
    assert ids() == [1, 2, 7, 8]
    store.replace("t", store.read("t").filter("id > 1"))
    assert ids() == [2, 7, 8]


def test_high_water_mark_filters_strictly_after(spark):
    stored = spark.createDataFrame([(2024, 52), (2025, 3), (None, 9)], "epi_year bigint, epi_week bigint")
    mark = ingest.high_water_mark(stored)
    assert mark == (2025, 3)
    incoming = spark.createDataFrame([(2025, 2), (2025, 3), (2025, 4), (2026, 1), (None, 5), (2026, None)],
                                     "epiyear bigint, epiweek bigint")
    assert {tuple(r) for r in incoming.filter(ingest.after_mark(mark)).collect()} == {(2025, 4), (2026, 1)}


def test_wastewater_load_is_idempotent_and_logged(spark, small):
    store = fresh_store(spark)
    feed = read_with_row_key(spark, small, "wastewater_feed")
    first = ingest.ingest_wastewater(spark, feed, store)
    assert first.status == "SUCCESS" and first.records_inserted == first.records_fetched == feed.count()
    second = ingest.ingest_wastewater(spark, feed, store)
    assert second.status == "SUCCESS" and second.records_inserted == 0
    raw = store.read(ingest.RAW_WASTEWATER)
    assert raw.count() == first.records_inserted
    assert raw.select("id").distinct().count() == raw.count()
    log = store.read(ingest.LOG).collect()
    assert sorted(r.records_inserted for r in log) == [0, first.records_inserted]


def test_load_once_feeds_skip_the_second_time(spark, small):
    store = fresh_store(spark)
    records = read_with_row_key(spark, small, "school_case_records")
    assert ingest.ingest_school_cases(spark, records, store).status == "SUCCESS"
    again = ingest.ingest_school_cases(spark, records, store)
    assert (again.status, again.records_inserted) == ("SKIPPED", 0)


def test_failed_load_is_logged(spark, small):
    store = fresh_store(spark)
    broken = read_table(spark, small, "school_case_records").withColumn(
        "record_id", F.raise_error(F.lit("made-up failure for the test")).cast("bigint"))
    result = ingest.ingest_school_cases(spark, broken, store)
    assert result.status == "FAILED" and "made-up failure" in result.error_message
    assert [r.status for r in store.read(ingest.LOG).collect()] == ["FAILED"]


def test_ingest_all_feeds_statuses(spark, small):
    store = fresh_store(spark)
    first = {r.dataset_name: r for r in ingest.ingest_all_feeds(spark, small, store).collect()}
    assert [first[n].status for n in ingest.FEED_ORDER] == ["SUCCESS"] * 4
    assert first["wastewater_surveillance"].records_inserted == read_table(spark, small, "wastewater_feed").count()
    second = {r.dataset_name: r for r in ingest.ingest_all_feeds(spark, small, store).collect()}
    assert second["school_cases"].status == "SKIPPED" and second["outbreaks"].status == "SKIPPED"
    assert second["wastewater_surveillance"].records_inserted == 0
    assert second["ed_wait_times"].records_inserted == 0
    assert store.read(ingest.LOG).count() == 8


def test_dedup_raw_tables_is_idempotent(spark, small):
    store = fresh_store(spark)
    ingest.ingest_all_feeds(spark, small, store)
    first = {r.dataset: (r.rows_before, r.rows_after) for r in maintenance.dedup_raw_tables(spark, store).collect()}
    assert all(before >= after for before, after in first.values())
    second = {r.dataset: (r.rows_before, r.rows_after) for r in maintenance.dedup_raw_tables(spark, store).collect()}
    assert all(before == after == first[name][1] for name, (before, after) in second.items())


def test_page_load_rerun_counts_pages_and_lists_failures_once(spark, odd):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pages-rerun-"))
    pages, targets = read_table(spark, odd, "ed_pages"), read_table(spark, odd, "ed_targets")
    runs, listed = [], []
    for _ in range(2):
        runs.append(ingest.ingest_ed_pages(spark, pages, targets, store))
        listed.append(store.read(ingest.PAGE_ERRORS).count())
    assert [r.status for r in runs] == ["SUCCESS"] * 2 and [r.error_message for r in runs] == [None] * 2
    assert runs[0].records_fetched == runs[1].records_fetched == pages.count()
    assert runs[0].records_inserted > 0 == runs[1].records_inserted and listed[0] == listed[1] > 0
