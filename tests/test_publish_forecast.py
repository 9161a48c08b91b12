import datetime as dt
import json
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulseframe.operators import smoothing
from pulseframe.plans import forecast, ingest, publish
from pulseframe.sources.tables import read_table, read_with_row_key
from pulseframe.store import TableStore


def test_feeds_round_trip_with_fixed_columns_and_nulls(spark, small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="serving-"))
    summary = {r.serving_table: r for r in publish.publish_snapshots(spark, small, store).collect()}
    assert set(summary) == set(publish.FEEDS)
    out = tempfile.mkdtemp(prefix="feeds-")
    publish.export_feeds(store, out)
    for name, (columns, _order) in publish.FEEDS.items():
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".json")]
        lines = [json.loads(line) for f in files for line in open(os.path.join(out, name, f))]
        assert all(list(obj) == columns for obj in lines), name
        assert len(lines) == store.read(name).count()


def test_empty_input_keeps_previous_snapshot(spark, small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="serving-"))
    publish.publish_snapshots(spark, small, store, synced_at=dt.datetime(2025, 1, 1))
    before = store.read("current_week").count()
    empty_root = tempfile.mkdtemp(prefix="empty-")
    for name in ("wastewater_feed", "ed_readings", "school_case_records", "outbreak_records"):
        read_table(spark, small, name).limit(0).write.parquet(os.path.join(empty_root, f"{name}.parquet"))
    report = {r.serving_table: r.action for r in publish.publish_snapshots(spark, empty_root, store).collect()}
    assert report["current_week"] == "kept" and store.read("current_week").count() == before


def test_loaded_rows_carry_their_source_record(spark, small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    feed = read_with_row_key(spark, small, "wastewater_feed")
    ingest.ingest_wastewater(spark, feed, store)
    raw = store.read(ingest.RAW_WASTEWATER)
    parsed = raw.select(F.from_json("raw_json", "location string, measureid string, w_avg double").alias("j"),
                        "location", "virus_code", "viral_load_avg")
    assert parsed.filter(~F.col("j.location").eqNullSafe(F.col("location"))
                         | ~F.col("j.measureid").eqNullSafe(F.col("virus_code"))
                         | ~F.col("j.w_avg").eqNullSafe(F.col("viral_load_avg"))).count() == 0


def test_forecast_beats_the_history_mean_on_held_out_weeks():
    # Made-up weekly series with a trend and noise; the last four weeks are held out.
    rng = np.random.default_rng(7)
    weeks = pd.date_range("2024-01-07", periods=60, freq="7D")
    errors_model, errors_mean = [], []
    for slope in (0.5, -0.3, 1.2):
        values = 20 + slope * np.arange(60) + rng.normal(0, 1.0, 60)
        frame = pd.DataFrame({"series_type": "viral_load", "series_key": "x", "week_start": weeks.date, "value": values})
        out = smoothing.fit_and_forecast(frame.iloc[:56], 4)
        truth = values[56:]
        errors_model.append(np.abs(out["forecast"].to_numpy() - truth).mean())
        errors_mean.append(np.abs(values[:56].mean() - truth).mean())
        assert list(out["week_start"]) == list(weeks.date[56:])
    assert np.mean(errors_model) < 0.5 * np.mean(errors_mean)


def test_forecast_runs_on_the_tables(spark, small):
    rows = forecast.report_forecast(spark, small).collect()
    assert rows and all(r.forecast >= 0 and r.lower <= r.forecast <= r.upper for r in rows)
    per_series = {}
    for r in rows:
        per_series.setdefault((r.series_type, r.series_key), []).append(r.horizon)
    assert all(sorted(h) == [1, 2, 3, 4] for h in per_series.values())
