"""Critical episodes: a plain walk through the readings gives the same rows, in whatever batches they arrive."""

import datetime as dt
import random

import pytest

from pulseframe import schemas
from pulseframe.store import TableStore
from pulseframe.streaming import episodes
from tests.sqlcheck import assert_same

START = dt.datetime(2025, 1, 28)
SCHEMA = "id bigint, hospital_name string, scraped_at timestamp, wait_total_minutes bigint"


def walk(readings):
    """Episodes by going through each hospital's readings in order."""
    chosen = {}
    for r in sorted(readings):
        chosen.setdefault((r[1], r[2]), r[3])
    out, day = [], dt.timedelta(hours=24)
    for hospital in {k[0] for k in chosen}:
        current = None
        for (_, at), wait in sorted((k, w) for k, w in chosen.items() if k[0] == hospital and w is not None):
            if current and at - current[2] <= day and wait > 240:
                current[2], current[4], current[5] = at, current[4] + 1, max(current[5], wait)
                continue
            if current:
                current[3] = at if at - current[2] <= day else None
                out.append(tuple(current))
            current = [hospital, at, at, None, 1, wait] if wait > 240 else None
        if current:
            out.append(tuple(current))
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.select(*schemas.ED_EPISODES.names).collect()), key=str)


def test_documented_example(spark):
    waits = [(k, "A", START + dt.timedelta(hours=3 * k), w) for k, w in enumerate([200, 250, 300, 240])]
    found = rows(episodes.critical_episodes(spark.createDataFrame(waits, SCHEMA)))
    assert found == [("A", START + dt.timedelta(hours=3), START + dt.timedelta(hours=6), START + dt.timedelta(hours=9), 2, 300)]


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_in_any_order_equal_a_walk(spark, tmp_path, seed):
    # Made-up readings over six weeks: long runs, gaps of exactly a day, repeated scrapes that disagree, missing waits.
    rng, readings = random.Random(seed), []
    for hospital in ("A", "B", "C"):
        at, high = START, False
        while at < START + dt.timedelta(days=42):
            high = high if rng.random() < 0.9 else not high
            for _ in range(rng.choice([1, 1, 1, 2])):
                wait = None if rng.random() < 0.05 else rng.choice([241, 400] if high != (rng.random() < 0.05) else [0, 240])
                readings.append((rng.randrange(10**9), hospital, at, wait))
            at += dt.timedelta(hours=rng.choice([6, 12, 12, 24, 25, 60]))
    store, waiting = TableStore(spark, str(tmp_path)), readings[:]
    rng.shuffle(waiting)
    write, done = episodes.episodes_batch_writer(store), []
    for number, size in enumerate([len(waiting) // 2, 3, 1, 2, 40, len(waiting)]):
        batch, waiting = waiting[:size], waiting[size:]
        done += batch
        write(spark.createDataFrame(batch, SCHEMA), number)
        assert rows(store.read(episodes.EPISODES)) == walk(done)
    before = rows(store.read(episodes.EPISODES))
    write(spark.createDataFrame(done[:5], SCHEMA), 9)  # a batch that is done again
    assert rows(store.read(episodes.EPISODES)) == before


def test_a_late_reading_leaves_other_months_in_place(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    write = episodes.episodes_batch_writer(store)
    write(spark.createDataFrame([(k, "A", START + dt.timedelta(days=20 * k), 300) for k in range(5)], SCHEMA), 0)
    before = store.parts(episodes.EPISODES)
    write(spark.createDataFrame([(9, "A", START + dt.timedelta(days=20, hours=1), 300)], SCHEMA), 1)
    after = store.parts(episodes.EPISODES)
    assert {before[p] for p in before.keys() - after.keys()} == {"2025-02"}
    assert rows(store.read(episodes.EPISODES))[1][4] == 2


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_stream_matches_check_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(episodes.run_stream_episodes(spark, root), root, episodes.CRITICAL_EPISODES_SQL)
