"""Short-range forecasts of weekly viral load and ED waits.

Spark builds the weekly series (one row per series and week) from the full
tables; each series is then small (one point per week) and is fitted on its
own with damped-trend exponential smoothing in ``applyInPandas``, so the
Python work grows with the number of series, never with the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators import smoothing
from pulseframe.operators.normalize import filter_province
from pulseframe.plans import ed, wastewater
from pulseframe.sources.tables import read_table

SERIES_SCHEMA = "series_type string, series_key string, week_start date, value double"

def viral_load_series(base: DataFrame, province: str = "Ontario") -> DataFrame:
    """Weekly median site load per virus, dated by the week's Sunday start.

    The median keeps one site's extreme reading from swinging the series.
    """
    rows = filter_province(base, province).filter(F.col("week_start").isNotNull() & F.col("viral_load_avg").isNotNull())
    return rows.groupBy("virus_name", "week_start").agg(F.median("viral_load_avg").alias("value")).select(
        F.lit("viral_load").alias("series_type"), F.col("virus_name").alias("series_key"), "week_start", "value")


def ed_wait_series(readings: DataFrame) -> DataFrame:
    """Weekly mean wait in minutes per network (legacy rows assigned to the home network)."""
    rows = ed.backfill_network(readings).filter(F.col("wait_total_minutes").isNotNull())
    week = F.date_sub(F.next_day(F.to_date("scraped_at"), "Sun"), 7)
    return rows.groupBy("network", week.alias("week_start")).agg(
        F.avg("wait_total_minutes").alias("value")).select(
        F.lit("ed_wait_minutes").alias("series_type"), F.col("network").alias("series_key"), "week_start", "value")


def forecast(series: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast every (series_type, series_key) series ``horizon`` weeks past its last week."""
    smoothing.ship_to_executors()
    return series.groupBy("series_type", "series_key").applyInPandas(
        smoothing.forecaster(horizon), smoothing.FORECAST_SCHEMA)


def report_forecast(spark: SparkSession, root: str, horizon: int = 4) -> DataFrame:
    series = viral_load_series(wastewater.base_table(spark, root)).unionByName(
        ed_wait_series(read_table(spark, root, "ed_readings")))
    return forecast(series, horizon)
