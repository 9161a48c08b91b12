"""Small made-up inputs for the documented report behaviours."""

import datetime as dt

from pyspark.sql import functions as F

from pulseframe.plans import health_units, schools, wastewater

D = dt.date


def test_seven_report_window_ignores_gaps(spark):
    dates = [D(2021, 9, d) for d in (1, 2, 5, 6, 9, 13, 14, 20)]
    base = spark.createDataFrame([(d, "Town", f"S{i}", i + 1) for i, d in enumerate(dates)],
                                 "reported_date date, municipality string, school_name string, confirmed_cases bigint")
    last = schools.infection_trends(base).orderBy(F.col("reported_date").desc()).first()
    assert (last.cases_7d_total, last.cases_7d_avg) == (35, 5.0)


def test_viral_trend_changes_cross_year_and_zero(spark):
    rows = [(2025, 49, 15.0), (2025, 51, 30.0), (2025, 52, 0.0), (2026, 1, 5.0)]
    base = spark.createDataFrame([("Ontario", y, w, "RSV", v, "site") for y, w, v in rows],
                                 "province string, epi_year bigint, epi_week bigint, virus_name string, "
                                 "viral_load_avg double, location string")
    got = [r.week_over_week_pct for r in wastewater.viral_trends(base).orderBy("epi_year", "epi_week").collect()]
    assert got == [None, 100.0, -100.0, None]
    tiny = spark.createDataFrame([("Ontario", 2025, 1, "RSV", 0.004, "s"), ("Ontario", 2025, 2, "RSV", 0.006, "s")],
                                 base.schema)
    second = wastewater.viral_trends(tiny).orderBy("epi_week").collect()[1]
    assert (second.avg_viral_load, second.prev_week_avg, second.week_over_week_pct) == (0.01, 0.0, 50.0)


def test_positivity_and_surge(spark):
    # Made-up lab counts: one zero-test day and one rate above 100.
    tests = spark.createDataFrame(
        [(D(2025, 1, d), "Lakeview Unit", t, p) for d, t, p in
         [(1, 100, 10), (2, 0, 0), (3, 100, 30), (4, 10, 20), (4, 10, 20)]] + [(D(2025, 1, 1), "Other", 10, 9)],
        "test_date date, phu_name string, total_tests bigint, positive_tests bigint")
    rows = health_units.positivity_trends(tests).orderBy("report_date").collect()
    assert [r.positivity_rate for r in rows] == [10.0, None, 30.0, 200.0]
    assert [r.moving_avg_7d for r in rows] == [10.0, 10.0, 20.0, 80.0]
    alerts = health_units.surge_alerts(health_units.positivity_trends(tests)).collect()
    assert [r.report_date for r in alerts] == [D(2025, 1, 3), D(2025, 1, 4)]
