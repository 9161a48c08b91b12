"""Continuous ED jobs: page load, wait-time mart and the trailing 24-hour history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions import codes
from pulseframe.operators.dedup import latest_per_key
from pulseframe.plans import ingest
from pulseframe.store import TableStore
from pulseframe.streaming.wastewater import batch_segment

MART_COLUMNS = ["id", "scraped_at", "source_updated", "hospital_name", "region", "wait_hours", "wait_minutes",
                "wait_total_minutes", "wait_severity"]
HISTORY = "ed_history_live"


def wait_time_rows(readings: DataFrame) -> DataFrame:
    """Readings with their wait band, in the ED wait-time mart's columns."""
    return readings.withColumn("wait_severity", codes.wait_severity(F.col("wait_total_minutes"))).select(
        *MART_COLUMNS)


def start_wait_time_mart(readings: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                         interval: str = "15 minutes"):
    """Append every new reading, with its band, to a parquet mart (exactly once per checkpoint).

    The 15-minute trigger keeps the mart within its 30-minute lag target.
    """
    writer = (wait_time_rows(readings).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def history_batch_writer(store: TableStore, hours: int = 24, as_of: dt.datetime | None = None):
    """``foreachBatch`` function keeping a duplicate-free trailing window of readings.

    The table itself is the state: each batch is merged into it, the
    smallest id wins per (hospital_name, scraped_at), and rows older than
    ``as_of`` (default: the newest reading seen) minus ``hours`` are dropped.
    Since the table never holds more than the window, state is bounded by
    event time, and the result does not depend on batch boundaries.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        current = store.read(HISTORY)
        incoming = batch.select("id", "hospital_name", "wait_hours", "wait_minutes", "wait_total_minutes",
                                "scraped_at")
        both = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
        end = as_of or both.agg(F.max("scraped_at")).first()[0]
        if end is None:
            return
        cutoff = F.lit(end).cast("timestamp") - F.expr(f"INTERVAL {hours} HOURS")
        kept = latest_per_key(both.filter(F.col("scraped_at") >= cutoff), ["hospital_name", "scraped_at"],
                              [F.col("id").asc()])
        store.replace(HISTORY, kept.withColumn("wait_severity", codes.wait_severity(F.col("wait_total_minutes"))))

    return write


def start_history(readings: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True,
                  interval: str = "30 minutes", hours: int = 24, as_of: dt.datetime | None = None):
    """Start the trailing-history stream; the table it keeps holds no reading from before the window."""
    writer = readings.writeStream.foreachBatch(history_batch_writer(store, hours, as_of)).option("checkpointLocation",
                                                                                                  checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def page_batch_writer(store: TableStore, targets: DataFrame, checkpoint: str):
    """``foreachBatch`` function loading each batch of pages once, with a log row per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        segment = batch_segment(checkpoint, batch_id)
        if store.has_segment(ingest.RAW_ED, segment):
            return
        result = ingest.ingest_ed_pages(batch.sparkSession, batch, targets, store, api_url="stream", segment=segment)
        if result.status == "FAILED":  # stops the stream before its checkpoint moves on, so a restart tries again
            raise RuntimeError(f"page load failed: {result.error_message}")

    return write


def start_page_ingest(pages: DataFrame, targets: DataFrame, store: TableStore, checkpoint: str,
                      available_now: bool = True, interval: str = "3 hours"):
    writer = pages.writeStream.foreachBatch(page_batch_writer(store, targets, checkpoint)).option("checkpointLocation",
                                                                                       checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _work(spark: SparkSession, purpose: str) -> str:
    from pulseframe.session import scratch_dir

    return scratch_dir(spark, purpose)


def run_stream_wait_times(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed readings into the wait-time mart once, then return the mart."""
    from pulseframe.streaming.sources import stream_landed

    work = _work(spark, "ed-mart-stream")
    start_wait_time_mart(stream_landed(spark, root, "ed_readings"), f"{work}/mart",
                         f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/mart")


def run_stream_history(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed readings into the trailing history table, then return it."""
    from pulseframe.streaming.sources import stream_landed

    work = _work(spark, "ed-history-stream")
    store = TableStore(spark, f"{work}/store")
    start_history(stream_landed(spark, root, "ed_readings"), store, f"{work}/checkpoint").awaitTermination()
    return store.read(HISTORY).select("hospital_name", "wait_hours", "wait_minutes", "wait_total_minutes",
                                      "scraped_at", "wait_severity")


def run_stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the captured pages into the raw ED table once, then return the loaded readings."""
    from pulseframe.sources.tables import read_table
    from pulseframe.streaming.sources import stream_landed

    work = _work(spark, "ed-page-stream")
    store = TableStore(spark, f"{work}/store")
    start_page_ingest(stream_landed(spark, root, "ed_pages"), read_table(spark, root, "ed_targets"), store,
                      f"{work}/checkpoint").awaitTermination()
    return store.read(ingest.RAW_ED).select(
        "page_id", "scraped_at", "source_updated", "hospital_code", "hospital_name", "region", "wait_hours",
        "wait_minutes", "wait_total_minutes", "network", "city", "region_name")
