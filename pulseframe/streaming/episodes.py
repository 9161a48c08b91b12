"""Episodes of critically long emergency waits, kept current as readings arrive.

Readings may come late and in any order.  The deduplicated readings are
stored by day and the episodes by the month they began in.  A batch rewrites
its own days, then only the episodes that those days can have changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.operators.dedup import latest_per_key
from pulseframe.session import scratch_dir
from pulseframe.store import TableStore
from pulseframe.streaming.sources import stream_landed

SCRAPES = "ed_wait_scrapes"
EPISODES = "ed_critical_episodes"
CRITICAL_MINUTES = 240
GAP = dt.timedelta(hours=24)

CRITICAL_EPISODES_SQL = """
WITH scrapes AS (
    SELECT hospital_name, scraped_at, arg_min(struct_pack(wait := wait_total_minutes), id).wait AS wait
    FROM ed_readings GROUP BY hospital_name, scraped_at),
steps AS (
    SELECT *, wait > 240 AS critical, lag(wait > 240) OVER w AS was_critical,
           lag(scraped_at) OVER w AS previous, lead(scraped_at) OVER w AS following
    FROM scrapes WHERE wait IS NOT NULL WINDOW w AS (PARTITION BY hospital_name ORDER BY scraped_at)),
numbered AS (
    SELECT *, sum(CASE WHEN was_critical AND scraped_at <= previous + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
              OVER (PARTITION BY hospital_name ORDER BY scraped_at) AS episode
    FROM steps WHERE critical)
SELECT hospital_name, min(scraped_at) AS started_at, max(scraped_at) AS last_critical_at,
       CASE WHEN arg_max(struct_pack(f := following), scraped_at).f <= max(scraped_at) + INTERVAL 24 HOUR
            THEN arg_max(struct_pack(f := following), scraped_at).f END AS ended_at,
       count(*) AS readings, max(wait) AS peak_wait
FROM numbered GROUP BY hospital_name, episode
"""


def one_per_scrape(readings: DataFrame) -> DataFrame:
    """The reading with the smallest id per hospital and scrape time."""
    return latest_per_key(readings, ["hospital_name", "scraped_at"], [F.col("id").asc_nulls_last()])


def _stretches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring stretches of critical waits that lie at most 24 hours apart; others stay single."""
    order = Window.partitionBy(*keys).orderBy("first")
    goes_on = F.col("critical") & F.lag("critical").over(order) & (F.col("first") <= F.lag("last").over(order) + F.lit(GAP))
    numbered = rows.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_next", F.lead("first").over(order))
    return numbered.withColumn("_stretch", F.sum("_starts").over(order)).groupBy(*keys, "_stretch").agg(
        F.first("critical").alias("critical"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.max_by("_next", "first").alias("next"), F.sum("readings").alias("readings"), F.max("peak").alias("peak")).drop("_stretch")


def critical_episodes(scrapes: DataFrame) -> DataFrame:
    """Longest unbroken runs of waits above 240 minutes per hospital, from one reading per scrape.

    Readings without a wait or a time are left out.  ``ended_at`` is the
    hospital's next reading within 24 hours, NULL while there is none.  The
    readings of a day are joined first, so that a hospital with very many of
    them is spread over as many tasks as it has days.
    """
    readings = scrapes.filter("wait_total_minutes is not null and scraped_at is not null").select(
        "hospital_name", F.to_date("scraped_at").alias("day"), (F.col("wait_total_minutes") > CRITICAL_MINUTES).alias("critical"),
        F.col("scraped_at").alias("first"), F.col("scraped_at").alias("last"), F.lit(1).cast("bigint").alias("readings"),
        F.col("wait_total_minutes").alias("peak"))
    of_days = _stretches(readings, ["hospital_name", "day"])
    # Of readings that aren't critical, only a day's first and those right after a critical stretch can end an episode.
    before = F.lag("critical").over(Window.partitionBy("hospital_name", "day").orderBy("first"))
    bounds = of_days.withColumn("_before", before).filter(F.col("critical") | F.col("_before").isNull() | F.col("_before"))
    ended = F.when(F.col("next") <= F.col("last") + F.lit(GAP), F.col("next"))
    return _stretches(bounds.drop("day", "next", "_before"), ["hospital_name"]).filter("critical").select(
        "hospital_name", F.col("first").alias("started_at"), F.col("last").alias("last_critical_at"), ended.alias("ended_at"),
        "readings", F.col("peak").alias("peak_wait"))


def _spans(days: list[dt.date]) -> Iterator[tuple[dt.datetime, dt.datetime]]:
    """Start and end of each stretch of ``days`` without more than two days between them."""
    days = sorted(days)
    starts = [d for k, d in enumerate(days) if k == 0 or (d - days[k - 1]).days > 3]
    for start, after in zip(starts, [*starts[1:], dt.date.max]):
        last = max(d for d in days if d < after)
        yield dt.datetime.combine(start, dt.time()), dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)


def _day(c: str) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def _at(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp")


def _parts(store: TableStore, name: str, first: str, last: str) -> list[str]:
    return [path for path, part in store.parts(name).items() if first <= part <= last]


def refresh_episodes(store: TableStore, start: dt.datetime, end: dt.datetime) -> None:
    """Bring the stored episodes up to date after readings from ``start`` to before ``end`` have changed.

    These can change episodes that last until ``start`` or later, or begin
    up to 24 hours after ``end``.  All others keep their rows.
    """
    changes = (F.coalesce("ended_at", F.col("last_critical_at") + F.lit(GAP)) >= _at(start)) & (
        F.col("started_at") <= _at(end + GAP))
    old = store.read(EPISODES)
    reach = None if old is None else old.filter(changes).agg(
        F.min("started_at").cast("timestamp_ntz"), F.max("last_critical_at").cast("timestamp_ntz")).first()
    first = min(start, reach[0]) if reach and reach[0] else start
    last = max(end, reach[1]) + GAP if reach and reach[1] else end + GAP
    scrapes = store.read(SCRAPES, segments=_parts(store, SCRAPES, f"{first:%Y-%m-%d}", f"{last:%Y-%m-%d}"))
    new = critical_episodes(scrapes.filter(F.col("scraped_at").between(_at(first), _at(last)))).filter(changes)
    months, month = set(), first.date().replace(day=1)
    while month <= (end + GAP).date():
        months.add(f"{month:%Y-%m}")
        month = (month + dt.timedelta(days=32)).replace(day=1)
    if old is not None:
        kept = store.read(EPISODES, segments=_parts(store, EPISODES, min(months), max(months)))
        new = new.unionByName(kept.filter(~changes))
    store.replace_parts(EPISODES, new, F.date_format("started_at", "yyyy-MM"), months)


def episodes_batch_writer(store: TableStore) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging readings into the stored days and episodes.

    Merging the same readings again changes nothing, so a batch that was
    stopped halfway is simply done again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.filter("scraped_at is not null").select("id", "hospital_name", "scraped_at", "wait_total_minutes")
        days = [r[0] for r in incoming.select(F.to_date("scraped_at")).distinct().collect()]
        if not days:
            return
        touched = {f"{d:%Y-%m-%d}" for d in days}
        old = [path for path, part in store.parts(SCRAPES).items() if part in touched]
        rows = incoming.unionByName(store.read(SCRAPES, segments=old)) if old else incoming
        store.replace_parts(SCRAPES, one_per_scrape(rows), _day("scraped_at"), touched)
        for start, end in _spans(days):
            refresh_episodes(store, start, end)

    return write


def start_episodes(readings: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True, interval: str = "15 minutes"):
    """Start the stream; ``available_now`` takes what has landed and stops."""
    writer = readings.writeStream.foreachBatch(episodes_batch_writer(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_stream_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed readings into the episodes table, then return it."""
    work = scratch_dir(spark, "ed-episodes")
    store = TableStore(spark, f"{work}/store")
    start_episodes(stream_landed(spark, root, "ed_readings"), store, f"{work}/checkpoint").awaitTermination()
    return store.read(EPISODES, schemas.ED_EPISODES)
