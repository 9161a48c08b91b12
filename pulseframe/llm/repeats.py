"""Remove passages that occur elsewhere, byte for byte.

Every string of the minimum length picks an anchor, the least hash of the
short grams in it, so equal strings pick equal anchors.  Consecutive strings
with one anchor form a run.  Anchors that occur once cannot belong to a
repeat; runs that are equal as a whole are repeats as a whole.  The rest go
to shards by anchor, where a suffix array finds the equal strings.  Anchors
with very many different runs are dealt over several shards, whose sorted
digests are then merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.tables import read_table, saved

GRAM = 32
PIECE_BYTES = 1 << 20
SHARD_BYTES = 1 << 22
SHARD_RUNS = 200
RUN_STRINGS = 4096  # longer runs are cut, counted from their start

RUN = "anchor bigint, digest bigint, doc bigint, start bigint, strings int"


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` values in a row."""
    width = 1
    while 2 * width <= span:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = span - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hashes of ``raw``, and for every string of ``length`` bytes where its least hash is first and last found."""
    code, width, factor = raw.astype("u8") * np.uint64(0x9E3779B97F4A7C15), 1, 0xC2B2AE3D27D4EB4F
    while width < GRAM:
        code = (code[:-width] * np.uint64(factor)) ^ (code[width:] >> np.uint64(7)) ^ code[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The low bits make room for the place, so that one minimum finds both.
    low = np.uint64(2 * PIECE_BYTES - 1)
    place, high = np.arange(len(code), dtype="u8"), code & ~low
    first = _least(high | place, length - GRAM + 1) & low
    last = low - (_least(high | (low - place), length - GRAM + 1) & low)
    return code, first.astype("i8"), last.astype("i8")


def find_runs(text: bytes, length: int, longest: int = RUN_STRINGS) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, digest of the run's bytes, start, number of strings) of every run in ``text``.

    A run that holds its anchor several times may repeat within itself.  It
    gets an empty companion, so that its anchor never counts as lone.  Runs
    get long only in periodic text, whose pieces of ``longest`` strings are
    mostly equal and so take little room.
    """
    for at in range(0, len(text) - length + 1, PIECE_BYTES):
        part = text[at:at + PIECE_BYTES + length - 1]
        code, first, last = _anchors(np.frombuffer(part, "u1"), length)
        least = code[first]
        starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        ends = np.append(starts[1:], len(least))
        several = np.maximum.reduceat(last, starts) > first[starts]
        digest = xxhash.xxh3_64_intdigest
        for anchor, s, e, more in zip(least[starts].tolist(), starts.tolist(), ends.tolist(), several.tolist()):
            for begin in range(s, e, longest):
                end = min(begin + longest, e)
                code = digest(part[begin:end + length - 1])
                yield anchor, code, at + begin, end - begin
            if more:
                yield anchor, code ^ 1, at + s, 0


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _runs(docs: DataFrame, length: int) -> DataFrame:
    longest = RUN_STRINGS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [(a, d, doc, s, n) for doc, text in zip(part.column(0).to_pylist(), part.column(1))
                        for a, d, s, n in find_runs(text.as_py(), length, longest)]
                a, d, doc, s, n = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(a, "u8").view("i8")), pa.array(np.array(d, "u8").view("i8")), pa.array(np.array(doc, "i8")),
                     pa.array(np.array(s, "i8")), pa.array(np.array(n, "i4"))], ["anchor", "digest", "doc", "start", "strings"])

    return docs.select("doc", "bytes").mapInArrow(run, RUN)


def equal_strings(text: np.ndarray, length: int, own: np.ndarray) -> np.ndarray:
    """Suffix-array rank of every position by its first ``length`` bytes; equal strings have equal ranks.

    Larsson and Sadakane's refinement: positions are sorted by eight bytes,
    then groups that are still tied by the ranks of the positions behind
    them, twice as deep each time.  Only tied positions are sorted again.
    Positions with ``own`` False need no rank of their own past the point
    where another needs theirs.
    """
    padded = np.append(text, np.zeros(length + 8, "u1"))
    words = np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(text),), (1,)).astype("u8")
    order = np.argsort(words)
    fresh = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(len(text) + length, "i8")
    rank[len(text):] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        size = np.bincount(rank[:len(text)], minlength=len(text))
        tied = np.flatnonzero((size[rank[:len(text)]] > 1) & (own if depth + step == length else True))
        if not len(tied):
            break
        pair = rank[tied] * (len(text) + 1) + rank[tied + step] + 1
        order = np.argsort(pair)
        pair, tied = pair[order], tied[order]
        first = np.append(True, pair[1:] != pair[:-1])
        old = rank[tied]
        group = np.append(True, old[1:] != old[:-1])
        at = np.arange(len(tied))
        # A group's new ranks count on from its place in the array.
        rank[tied] = old + np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        depth += step
    return rank[:len(text)]


def _shared(rows: list[tuple[int, bytes]], length: int) -> list[np.ndarray]:
    """For every run, which of its strings also begin in another row."""
    sizes = np.array([len(x) for _, x in rows])
    text = np.frombuffer(b"".join(x for _, x in rows), "u1")
    ends = np.cumsum(sizes)
    own = np.arange(len(text)) <= np.repeat(ends - length, sizes)
    rank = equal_strings(text, length, own)[own]
    seen = np.bincount(rank, minlength=1)[rank] > 1
    return np.split(seen, np.cumsum(sizes - length + 1)[:-1])


def _sort_shards(runs: DataFrame, length: int) -> DataFrame:
    """Per run of ``runs(shard, anchor, digest, split, bytes)`` a bit per string: does it occur twice in its shard?

    Runs of anchors that are split also return, for the merge, the sorted
    digests of their strings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows):
            flags = _shared([(r["anchor"], r["bytes"]) for r in rows], length)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in ("anchor", "digest")] + [
                    pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())], ["anchor", "digest", "bits"])

        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SHARD_BYTES and row["shard"] != held[-1]["shard"]:
                    yield from result(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield from result(held)

    return runs.mapInArrow(run, "anchor bigint, digest bigint, bits binary")


def _merge_shards(runs: DataFrame, length: int) -> DataFrame:
    """Strings of split anchors that occur in several runs: sorted digests per shard and range, merged by binary search.

    Ranges are as many as an anchor's shards, so no task sees more than one shard's worth of digests.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(anchor, parts, rows):
            codes = np.fromiter((xxhash.xxh3_64_intdigest(r["bytes"][j:j + length]) for r in rows
                                 for j in range(len(r["bytes"]) - length + 1)), "u8")
            run = np.repeat([r["digest"] for r in rows], [len(r["bytes"]) - length + 1 for r in rows])
            place = np.concatenate([np.arange(len(r["bytes"]) - length + 1) for r in rows])
            order = np.argsort(codes)
            codes, run, place = codes[order], run[order], place[order]
            bounds = np.searchsorted(codes, (np.arange(1, parts, dtype="f8") * (2.0 ** 64 / parts)).astype("u8"))
            pieces = [np.split(x, bounds) for x in (codes.view("i8"), run, place)]
            kept = [k for k in range(parts) if len(pieces[0][k])]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(kept), anchor)), pa.array(np.array(kept, "i8"))] +
                [pa.array([x[k] for k in kept], pa.list_(pa.int64())) for x in pieces], ["anchor", "part", "codes", "runs", "places"])

        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["shard"] != held[-1]["shard"]:
                    yield lists(held[0]["anchor"], held[0]["parts"], held)
                    held = []
                held.append(row)
        if held:
            yield lists(held[0]["anchor"], held[0]["parts"], held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def common(anchor, lists):
            lists = [[np.array(x) for x in r] for r in lists]
            while len(lists) > 1:  # two by two, so that every digest moves once per round
                pairs = [(a, b, np.searchsorted(a[0], b[0])) for a, b in zip(lists[::2], lists[1::2])]
                lists = [[np.insert(x, at, y) for x, y in zip(a, b)] for a, b, at in pairs] + lists[len(lists) & ~1:]
            codes, runs, places = lists[0]
            twice = np.append(codes[1:] == codes[:-1], False) | np.append(False, codes[1:] == codes[:-1])
            order = np.flatnonzero(twice)[np.argsort(runs[twice], kind="stable")]
            names, starts = np.unique(runs[order], return_index=True)
            own = np.split(places[order], starts[1:]) if len(names) else []
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(names), anchor, "i8")), pa.array(names.astype("i8")), pa.array(own, pa.list_(pa.int64()))],
                ["anchor", "digest", "places"])

        last, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["anchor"], row["part"]) != last:
                    yield common(last[0], held)
                    held = []
                last = row["anchor"], row["part"]
                held.append((np.array(row["codes"]).view("u8"), row["runs"], row["places"]))
        if held:
            yield common(last[0], held)

    lists = saved(runs.mapInArrow(cut, "anchor bigint, part bigint, codes array<bigint>, runs array<bigint>, places array<bigint>"),
                  "repeats-lists")
    return lists.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        merge, "anchor bigint, digest bigint, places array<bigint>").groupBy("anchor", "digest").agg(
        F.flatten(F.collect_list("places")).alias("places"))


def remove_repeats(docs: DataFrame, length: int = 200, with_text: bool = False) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` what is left without strings of ``length`` bytes that begin twice or more anywhere.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256, and with ``with_text`` the kept bytes.  Null texts are
    empty; texts shorter than ``length`` stay whole.  Repeated rows count as
    occurrences of each other.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint"), _text().alias("bytes")).withColumn("doc", F.xxhash64("doc_id", "bytes"))
    runs = saved(_runs(keyed, length), "repeats-runs")
    # Stored before the join, which can then split an anchor that very many runs share.
    anchors = saved(runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).filter(
        "n > 1").select("anchor", "mixed"), "repeats-anchors")
    again = saved(runs.join(anchors, "anchor"), "repeats-again")
    variants = saved(again.filter("mixed").groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start", "strings")).alias("at")), "repeats-variants")
    spread = saved(variants.groupBy("anchor").agg(F.count("*").alias("variants")).select(
        "anchor", F.ceil(F.col("variants") / F.greatest(F.lit(SHARD_RUNS), F.sqrt("variants"))).cast("int").alias("parts")), "repeats-parts")
    # The bytes of one run of each kind.
    wanted = variants.join(spread, "anchor").groupBy("at.doc").agg(F.collect_list(F.struct(
        "anchor", "digest", "parts", F.col("at.start").alias("start"), F.col("at.strings").alias("strings"))).alias("runs"))
    cut = keyed.select("doc", "bytes").join(wanted, "doc").select("doc", "bytes", F.explode("runs").alias("r")).select(
        "r.anchor", "r.digest", "r.parts", F.expr(f"substring(bytes, int(r.start + 1), int(r.strings + {length - 1}))").alias("bytes"))
    cut = saved(cut.dropDuplicates(["anchor", "digest"]).withColumn(
        "shard", F.xxhash64("anchor", F.pmod("digest", "parts"))), "repeats-bytes")
    dealt = cut.repartition("shard").sortWithinPartitions("shard")
    bits = _sort_shards(dealt, length)
    merged = _merge_shards(cut.filter("parts > 1").repartition("shard").sortWithinPartitions("shard"), length)
    found = saved(variants.select("anchor", "digest", "n").join(bits, ["anchor", "digest"]).join(
        merged, ["anchor", "digest"], "left").select("anchor", "digest", F.when(F.col("n") == 1, F.col("bits")).alias("bits"),
                                                     F.when(F.col("n") == 1, F.col("places")).alias("places")), "repeats-found")
    some = again.filter("mixed").join(found, ["anchor", "digest"]).select("doc", "start", "strings", "bits", "places")
    whole = again.filter("not mixed").select("doc", "start", "strings", F.lit(None).cast("binary").alias("bits"),
                                             F.lit(None).cast("array<bigint>").alias("places"))
    marks = some.unionByName(whole).groupBy("doc").agg(F.collect_set(F.struct("start", "strings", "bits", "places")).alias("marks"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(*(c.to_pylist() for c in batch.columns)):
                begins = np.zeros(len(text) + 1, "i4")
                for m in marks or []:
                    if m["bits"] is None:  # all strings of the run
                        places = np.arange(m["strings"])
                    else:
                        places = np.flatnonzero(np.unpackbits(np.frombuffer(m["bits"], "u1"), count=m["strings"]))
                        places = np.union1d(places, np.array(m["places"] or [], "i8")).astype("i8")
                    np.add.at(begins, m["start"] + places, 1)
                    np.add.at(begins, m["start"] + places + length, -1)
                gone = np.cumsum(begins[:-1]) > 0
                kept = np.frombuffer(text, "u1")[~gone].tobytes()
                rows.append((doc_id, len(text), int(gone.sum()), int((np.diff(gone.astype("i1"), prepend=0) == 1).sum()),
                             hashlib.sha256(kept).hexdigest()) + ((kept,) if with_text else ()))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in fields])

    fields = ["doc_id bigint", "n_bytes bigint", "n_removed bigint", "n_spans bigint", "kept_sha256 string"] + ["kept binary"] * with_text
    return keyed.join(marks, "doc", "left").select("doc_id", "bytes", "marks").mapInArrow(strip, ", ".join(fields))


def report_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of 200 bytes or more in all documents."""
    return remove_repeats(read_table(spark, root, "documents"), 200)
