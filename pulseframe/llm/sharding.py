"""Shards of near-equal size through fixed virtual slots and a versioned slot-to-shard map.

A document's slot depends on its id alone and never changes.  Shards own
slots; rebalancing edits the map, moving as few slots as it needs, and
stores the result as a new version.  The map holds one row per slot, so its
size is fixed by ``slots`` and not by the data.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.tables import read_table, saved
from pulseframe.session import scratch_dir
from pulseframe.store import TableStore

SLOTS = 8192
MAP_TABLE = "slot_map"


def measure(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32`` and ``virtual_slot`` per row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    return docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"), crc.alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("bigint"), crc)), F.lit(slots)).cast("int").alias("virtual_slot"))


def rebalance(owner: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """Edit a slot-to-shard map until shard sizes are near equal.

    Slots of shards that no longer exist, and slots that an overfull shard
    can spare, go to the lightest shards, largest first.  Then single moves
    and swaps between the heaviest and the lightest shard close the gap as
    far as whole slots allow.
    """
    owner = np.where(owner < shards, owner, -1)
    load = np.bincount(owner[owner >= 0], sizes[owner >= 0], shards)
    target = sizes.sum() / shards
    by_size = np.argsort(-sizes, kind="stable")
    for slot in by_size:
        if owner[slot] >= 0 and sizes[slot] and load[owner[slot]] - sizes[slot] >= target:
            load[owner[slot]] -= sizes[slot]
            owner[slot] = -1
    heap = [(load[s], s) for s in range(shards)]
    heapq.heapify(heap)
    for slot in by_size[owner[by_size] < 0]:
        least, shard = heapq.heappop(heap)
        owner[slot] = shard
        heapq.heappush(heap, (least + sizes[slot], shard))
    load = np.bincount(owner, sizes, shards)
    settled = np.zeros(shards, bool)  # heavy shards that one huge slot fills, so no exchange helps them
    for _ in range(100 * shards):
        high, low = int(np.where(settled, -1, load).argmax()), int(load.argmin())
        gap = load[high] - load[low]
        give = np.flatnonzero(owner == high)
        take = np.append(np.flatnonzero(owner == low), -1)  # -1: give a slot and take none back
        back = np.append(sizes[take[:-1]], 0)
        order = np.argsort(back, kind="stable")
        at = np.searchsorted(back[order], sizes[give] - gap / 2)
        best = None
        for near in (np.clip(at - 1, 0, len(order) - 1), np.clip(at, 0, len(order) - 1)):
            moved = sizes[give] - back[order][near]
            left = np.where((moved > 0) & (moved < gap), np.abs(gap - 2 * moved), np.inf)
            if len(left) and (best is None or left.min() < best[0]):
                k = int(left.argmin())
                best = (left[k], give[k], take[order][near[k]], moved[k])
        if best is None or best[0] >= gap:
            settled[high] = True
            if settled.all():
                break
            continue
        owner[best[1]] = low
        if best[2] >= 0:
            owner[best[2]] = high
        load[high] -= best[3]
        load[low] += best[3]
    return owner


def edit_map(store: TableStore, rows: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Store the next version of the slot map, balanced for ``rows(size, virtual_slot)``, and return it.

    Columns: virtual_slot, shard, first (rows of the shard in lower slots).
    Without an earlier version every slot starts at its number modulo the shard count.
    """
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    size, n = np.zeros(slots), np.zeros(slots, "i8")
    size[totals["virtual_slot"]], n[totals["virtual_slot"]] = totals["size"], totals["n"]
    old, owner = store.read(MAP_TABLE), np.arange(slots) % shards
    if old is not None:
        known = old.toPandas()
        owner[known["virtual_slot"]] = known["shard"]
    owner = rebalance(owner, size, shards)
    first = np.zeros(slots, "i8")
    for shard in range(shards):
        mine = owner == shard
        first[mine] = np.cumsum(n[mine]) - n[mine]
    table = rows.sparkSession.createDataFrame(
        [(i, int(owner[i]), int(first[i])) for i in range(slots)], "virtual_slot int, shard int, first long")
    return rows.sparkSession.read.parquet(store.replace(MAP_TABLE, table.coalesce(1)))


def shard_documents(docs: DataFrame, shards: int, store: TableStore, slots: int = SLOTS) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` with its shard and its position there, gapless from 0.

    Null texts count one byte.  Repeated rows each get a position; rows
    without a doc_id get their slot from the text.  A table without rows
    still stores a map.
    """
    rows = saved(measure(docs, slots), "shard-sizes")
    slot_map = edit_map(store, rows, shards, slots)
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("_n", F.row_number().over(within)).join(F.broadcast(slot_map), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("_n") - 1).alias("slot"), "virtual_slot")


def report_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    store = TableStore(spark, scratch_dir(spark, "shards"))
    return shard_documents(read_table(spark, root, "documents"), 16, store).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
