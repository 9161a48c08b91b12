"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is cut into so few segments that two fingerprints within the
bit limit differ by at most one bit in some segment.  Every segment is
indexed whole and with each of its bits deleted, so such a pair shares a key
and an equality shuffle brings it together; the full distance is then
verified.  Only distinct fingerprints are indexed, never documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.llm.tables import read_table, rows_at, saved, unused, with_place

SEED = 42
SHORT_RUN = 48
_VARIANT_SHIFT = np.uint64(56)
_HASH_BITS = np.uint64((1 << 56) - 1)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text`` (ASCII letters lower-cased); 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())), "<u8", len(starts))
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="u4")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, *extra: str) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` per row, and the columns ``extra``; null and blank texts get 0."""
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), "u8", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("i8")), *batch.columns[2:]], ["doc_id", "fingerprint", *extra])

    kinds = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in extra)
    return rows.mapInArrow(run, f"doc_id bigint, fingerprint bigint{kinds}")


def _variants(bits: list[int], max_bits: int) -> list[tuple[int, int]]:
    """(mask, deleted bit or -1) of every key, for segments of ``bits`` of which one holds at most one difference."""
    segments = np.array_split(np.array(bits), max_bits // 2 + 1)
    masks = []
    for segment in segments:
        whole = sum(1 << int(b) for b in segment)
        masks.append((whole, -1))
        masks += [(whole & ~(1 << int(b)), int(b)) for b in segment]
    return masks


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that keys spread evenly; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(prints: np.ndarray, masks: list[tuple[int, int]], within: np.ndarray | None = None) -> np.ndarray:
    """One key per fingerprint and variant; the top byte numbers the variant. ``within`` narrows keys to a bucket."""
    out = np.empty((len(prints), len(masks)), "u8")
    for k, (mask, _) in enumerate(masks):
        part = prints & np.uint64(mask)
        if within is not None:
            part = part ^ _mix(within)
        out[:, k] = (np.uint64(k) << _VARIANT_SHIFT) | (_mix(part + np.uint64(k)) & _HASH_BITS)
    return out


def _spanning(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect each group of close fingerprints once, without listing all its pairs."""
    left, found = prints, []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if near.any():
                hits = left[near]
                found.append(np.stack([hits, np.full(len(hits), x)], axis=1))
                todo.extend(hits)
                left = left[~near]
    return found


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int, limit: int | None):
    """Links within runs of equal keys, and a mask of the rows in runs over ``limit``, which are left for finer keys."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    lengths = np.diff(np.append(starts, len(keys)))
    ends = np.repeat(starts + lengths, lengths)
    size = np.repeat(lengths, lengths)
    over = size > limit if limit else np.zeros(len(keys), bool)
    found = []
    at, lag = np.flatnonzero((size > 1) & (size <= SHORT_RUN)), 1
    while len(at := at[at + lag < ends[at]]):
        near = np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits
        found.append(np.stack([prints[at[near]], prints[at[near] + lag]], axis=1))
        lag += 1
    for s, n in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        if not limit or n <= limit:
            found += _spanning(prints[s:s + n], max_bits)
    return (np.concatenate(found) if found else np.empty((0, 2), "u8")), over


def _match(max_bits: int, limit: int | None):
    """Read rows sorted by key; yield links, and with ``limit`` the rows of larger buckets as they stream by."""
    names = ["a", "b", "is_link"]

    def rows(pairs: np.ndarray, is_link: bool) -> pa.RecordBatch:
        pairs = np.ascontiguousarray(pairs.T).view("i8")
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(np.full(len(pairs[0]), is_link))],
                                          names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, "u8")] * 2
        hot = None

        def flush(keys, prints):
            links, over = _links(keys, prints, max_bits, limit)
            yield rows(links, True)
            yield rows(np.stack([keys[over], prints[over]], axis=1), False)

        for batch in batches:
            keys, prints = (np.concatenate([h, c.to_numpy().view("u8")]) for h, c in zip(held, batch.columns))
            if hot is not None:  # the bucket that an earlier batch found too large goes on
                same = int(np.searchsorted((keys != hot).astype("i1"), 1))
                yield rows(np.stack([keys[:same], prints[:same]], axis=1), False)
                keys, prints, hot = keys[same:], prints[same:], (hot if same == len(keys) else None)
            if not len(keys):
                continue
            last = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
            if last:
                yield from flush(keys[:last], prints[:last])
            held = [keys[last:], prints[last:]]
            if limit and len(held[0]) > limit:
                yield rows(np.stack(held, axis=1), False)
                hot, held = held[0][0], [np.empty(0, "u8")] * 2
        if len(held[0]):
            yield from flush(*held)

    return run


def close_fingerprints(prints: DataFrame, max_bits: int, bucket_limit: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``prints(fingerprint)`` at most ``max_bits`` apart.

    Every close pair is joined by a link or a chain of links.  Buckets over
    ``bucket_limit`` are not compared in one task: their rows get finer keys
    from the bits outside the bucket's segment and are shuffled again.
    """

    def index(masks_of):
        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, 4096):
                    part = batch.slice(at, 4096)
                    values, keys = masks_of(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.reshape(-1).view("i8")), pa.array(np.repeat(values, keys.shape[1]).view("i8"))],
                        ["key", "fingerprint"])
        return run

    first = _variants(list(range(64)), max_bits)

    def outer(part):
        values = part.column(0).to_numpy().view("u8")
        return values, _keys(values, first)

    def inner(part):
        buckets, values = (c.to_numpy().view("u8") for c in part.columns)
        variant = (buckets >> _VARIANT_SHIFT).astype(int)
        width = max(len(_variants([b for b in range(64) if not mask >> b & 1], max_bits)) for mask, _ in first)
        keys = np.empty((len(values), width), "u8")
        for k in np.unique(variant):
            rest = _variants([b for b in range(64) if not first[k][0] >> b & 1], max_bits)
            rest += rest[:1] * (width - len(rest))
            mine = variant == k
            keys[mine] = _keys(values[mine], rest, buckets[mine])
        return values, keys

    schema, out = "key bigint, fingerprint bigint", "a bigint, b bigint, is_link boolean"
    keyed = prints.select("fingerprint").mapInArrow(index(outer), schema)
    found = saved(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_match(max_bits, bucket_limit), out),
                  "simhash-links")
    links, large = found.filter("is_link").select("a", "b"), found.filter("not is_link")
    if large.isEmpty():
        return links
    finer = large.select("a", "b").mapInArrow(index(inner), schema).distinct()
    more = finer.repartition("key").sortWithinPartitions("key").mapInArrow(_match(max_bits, None), out)
    return links.unionByName(more.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, *extra: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and the columns ``extra`` per row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id reachable over links.  Null
    and blank texts share the fingerprint zero and link like any other.
    Repeated rows each keep a row.  A row with a null doc_id takes part in
    linking and gets the smallest non-null doc_id, or null if there is none.
    """
    prints = saved(fingerprints(docs, shingle_words, *extra), "simhash-fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(close_fingerprints(distinct, max_bits))
    # Components are named by fingerprint first, then by the smallest document in them.
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = saved(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-names")
    lookup = saved(member.select("fingerprint", "component").join(named, "component").select("fingerprint", "component_id"),
                   "simhash-groups")
    return prints.join(lookup, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", *extra)


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group; all columns stay.

    Rows that repeat both doc_id and text are reduced to one.  Null texts
    count as empty; a null doc_id only stays in a group without any other.
    Texts are read where they lie and never shuffled.
    """
    file, row = unused(docs, "file", "row")
    placed = with_place(docs, file, row)
    slim = placed.select("doc_id", "text", F.col(file).alias("file"), F.col(row).alias("row"), F.xxhash64(F.coalesce(
        F.col("text").cast("string"), F.lit(""))).alias("content"))
    groups = near_duplicates(slim, shingle_words, max_bits, "file", "row", "content")
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id", "content").agg(
        F.min(F.struct("file", "row")).alias("at")).select("at.*")
    return rows_at(placed, first, file, row)


def report_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
