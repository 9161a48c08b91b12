"""Versioned tables: file calls per read, retention, empty input, notes, and parts that are replaced alone."""

import datetime as dt
import os
import tempfile
from pulseframe.plans import ingest, maintenance, schools, wastewater
from pulseframe.sources.tables import read_table, read_with_row_key
from pulseframe.store import TableStore


def fresh(spark, **kwargs):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"), **kwargs)


class Counted:
    """A file system that counts its calls."""

    def __init__(self, inner):
        self.inner, self.calls = inner, 0

    def __getattr__(self, name):
        self.calls += 1
        return getattr(self.inner, name)


def test_reading_takes_the_same_file_calls_after_a_thousand_versions(spark):
    store = fresh(spark)
    store.append("t", spark.range(3))

    def calls():
        store._fs, inner = Counted(store._fs), store._fs
        assert store.read("t").count() == 3
        counted, store._fs = store._fs.calls, inner
        return counted

    first = calls()
    for _ in range(1000):
        store._commit("t", lambda state: None)
    assert store.current_version("t") == 1001 and calls() == first == 2


def test_old_versions_are_deleted_in_time(spark):
    store = fresh(spark, keep_versions=2)
    paths = [store.replace("t", spark.range(n, n + 1)) for n in range(5)]
    assert [os.path.exists(p) for p in paths] == [False, False, True, True, True]
    assert sorted(store.obsolete("t")) == sorted(paths[2:4])
    other = TableStore(spark, store.root, keep_versions=1)
    for n in range(4):
        other.append("t", spark.range(n, n + 1))
    assert os.path.exists(paths[3])  # another run's files are not its own


def test_empty_input_adds_nothing(spark):
    store = fresh(spark)
    store.append("t", spark.range(0))
    assert store.segments("t") == [] and store.is_empty("t") and store.read("t").columns == ["id"]
    store.append("t", spark.range(2))
    version = store.current_version("t")
    store.append("t", spark.range(0))
    assert store.current_version("t") == version and store.count("t") == 2
    store.append("t", spark.range(0), "batch-ab-000000000007")
    assert store.has_segment("t", "batch-ab-000000000006") and not store.has_segment("t", "batch-ab-000000000008")
    store.replace("t", spark.range(0), keep_if_empty=True)
    assert store.count("t") == 2


def test_a_load_reads_its_mark_from_the_notes(spark, small):
    store = fresh(spark)
    ingest.ingest_wastewater(spark, read_with_row_key(spark, small, "wastewater_feed"), store)
    assert ingest.stored_mark(store) == ingest.high_water_mark(store.read(ingest.RAW_WASTEWATER))
    read, store.read = store.read, None  # another look at the raw table would fail
    assert ingest.ingest_wastewater(spark, read_with_row_key(spark, small, "wastewater_feed"), store).records_inserted == 0
    store.read = read
    nothing = ingest.ingest_wastewater(spark, read_with_row_key(spark, small, "wastewater_feed").limit(0), store)
    assert (nothing.status, nothing.error_message) == ("SUCCESS", "nothing fetched")


def test_deduplication_shuffles_its_rows_once(spark, monkeypatch):
    store, write, plans = fresh(spark), TableStore._write, []
    store.append("cases", spark.range(100).selectExpr("string(id % 7) AS school_name", "date'2025-01-01' AS reported_date",
                                                      "timestamp'2025-01-02' AS ingested_at", "id AS record_id"))

    def watched(self, name, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, name, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "_write", watched)
    maintenance.dedup_table(store, "cases", schools.KEY, schools.dedup_school_cases, 4)
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert sorted(r["record_id"] for r in store.read("cases").collect()) == [*range(93, 100)]


def test_deduplication_rewrites_only_buckets_with_new_rows(spark, odd):
    store, feed = fresh(spark), read_table(spark, odd, "wastewater_feed")
    raw = ingest.wastewater_raw_rows(feed)
    store.append(ingest.RAW_WASTEWATER, raw)
    maintenance.dedup_raw_tables(spark, store)
    before = set(store.parts(ingest.RAW_WASTEWATER))
    later = dt.datetime(2030, 1, 1)
    again = spark.createDataFrame([raw.first().asDict() | {"viral_load_avg": 5.0, "ingested_at": later, "landed_at": later}], raw.schema)
    store.append(ingest.RAW_WASTEWATER, again)
    report = {r["dataset"]: r for r in maintenance.dedup_raw_tables(spark, store).collect()}
    after = set(store.parts(ingest.RAW_WASTEWATER))
    assert len(after - before) == len(before - after) == 1 and not set(store.segments(ingest.RAW_WASTEWATER)) - after
    whole = wastewater.dedup_wastewater(raw.unionByName(again))
    assert report["WASTEWATER_SURVEILLANCE"]["rows_after"] == whole.count()
    assert sorted(r[0] for r in store.read(ingest.RAW_WASTEWATER).select("id").collect()) == sorted(r[0] for r in whole.select("id").collect())
