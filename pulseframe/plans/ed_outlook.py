"""Forecast of every emergency department's wait for the next two days, with a trial on the last two.

A department's usual wait at a time of day is its median there.  What the
last two days lay above or below it carries over into the next two in part;
how much is learnt from the department's own past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.operators.dedup import latest_per_key
from pulseframe.session import scratch_dir
from pulseframe.sources.tables import read_table

SLOT_HOURS = 3
SLOTS = 16  # of the trial, and of the forecast
COLUMNS = ["hospital_name", "slot_start", "is_trial", "forecast_wait", "actual_wait"]


def _later(time: str | Column, slots: int) -> Column:
    return (F.col(time) if isinstance(time, str) else time) + F.lit(dt.timedelta(hours=SLOT_HOURS * slots))


def slot_waits(readings: DataFrame) -> DataFrame:
    """Mean ``wait`` per hospital and slot of three hours, with the smallest id of each scrape only."""
    rows = latest_per_key(readings, ["hospital_name", "scraped_at"], [F.col("id").asc_nulls_last()]).filter(
        "wait_total_minutes is not null and scraped_at is not null")
    hour = F.date_trunc("hour", "scraped_at")
    start = hour - F.make_dt_interval(hours=F.hour("scraped_at") % SLOT_HOURS)
    return rows.groupBy("hospital_name", start.alias("slot_start")).agg(F.avg("wait_total_minutes").alias("wait"))


def forecast_from(waits: DataFrame, origin: Column) -> DataFrame:
    """Forecast ``SLOTS`` slots from ``origin`` on per hospital, from its slots before that time only.

    Hospitals without any earlier slot give no rows.  A time of day without
    earlier waits takes the hospital's median over all times.
    """
    hour, number = F.hour("slot_start"), F.floor(F.unix_timestamp("slot_start") / (SLOT_HOURS * 3600))
    past = waits.filter(F.col("slot_start") < origin).select("hospital_name", "wait", hour.alias("hour"), number.alias("slot"))
    usual = past.groupBy("hospital_name", "hour").agg(F.median("wait").alias("usual"))
    excess = past.join(usual, ["hospital_name", "hour"]).withColumn("excess", F.col("wait") - F.col("usual"))
    order = Window.partitionBy("hospital_name").orderBy("slot")
    around = excess.select(
        "hospital_name", "wait", "slot", "excess", F.avg("excess").over(order.rangeBetween(-SLOTS, -1)).alias("before"),
        F.avg("excess").over(order.rangeBetween(0, SLOTS - 1)).alias("after"))
    carried = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.nanvl(F.regr_slope("after", "before"), F.lit(0.0)), F.lit(0.0))))
    first = F.floor(F.unix_timestamp(origin) / (SLOT_HOURS * 3600))
    recent = F.avg(F.when(F.col("slot") >= first - SLOTS, F.col("excess")))
    levels = around.groupBy("hospital_name").agg(
        F.median("wait").alias("typical"), (carried * F.coalesce(recent, F.lit(0.0))).alias("shift"))
    ahead = levels.withColumn("slot_start", F.explode(F.sequence(
        origin, _later(origin, SLOTS - 1), F.lit(dt.timedelta(hours=SLOT_HOURS))))).withColumn("hour", hour)
    return ahead.join(usual, ["hospital_name", "hour"], "left").select(
        "hospital_name", "slot_start",
        F.greatest(F.lit(0.0), F.coalesce("usual", "typical") + F.col("shift")).alias("forecast_wait"))


def outlook(waits: DataFrame) -> DataFrame:
    """Trial and forecast of all hospitals in ``waits(hospital_name, slot_start, wait)``; no rows if it is empty."""
    last = waits.agg(F.max("slot_start").cast("string")).first()[0]
    after = _later(F.lit(last).cast("timestamp"), 1)
    trial = _later(F.lit(last).cast("timestamp"), 1 - SLOTS)
    slots = F.sequence(trial, _later(after, SLOTS - 1), F.lit(dt.timedelta(hours=SLOT_HOURS)))
    grid = waits.select("hospital_name").distinct().withColumn("slot_start", F.explode(slots))
    forecasts = forecast_from(waits, trial).unionByName(forecast_from(waits, after))
    return grid.join(forecasts, ["hospital_name", "slot_start"], "left").join(
        waits.filter(F.col("slot_start") >= trial), ["hospital_name", "slot_start"], "left").select(
        "hospital_name", "slot_start", (F.col("slot_start") < after).alias("is_trial"), "forecast_wait",
        F.col("wait").alias("actual_wait"))


def report_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The next 48 hours of every department; the slots' mean waits are stored once and read by each step."""
    path = scratch_dir(spark, "ed-slots")
    slot_waits(read_table(spark, root, "ed_readings")).write.parquet(path)
    return outlook(spark.read.parquet(path))
