"""Text quality scores from learned subword embeddings.

Words and character n-grams are hashed to buckets, each with a learned
vector.  A document is the mean of its vectors, and a softmax layer turns it
into class probabilities.  Training is stochastic gradient descent in numpy
on a bounded sample of labelled documents.  Since the mean and the layer are
both linear, scoring needs one number per bucket instead of a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.tables import read_table

BUCKET_BITS = 18
NGRAMS = (3, 4)
PIECE_BYTES = 1 << 20
_POWERS = np.cumprod(np.full(256, 0x9E3779B1, "u4"), dtype="u4")


def buckets(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and n-grams in UTF-8 bytes, and the byte at which each begins.

    ``raw`` must begin and end with white space.  An n-gram may include the
    white space on either side of its word, which marks the word's edges.  A
    pair of equal words has one bucket, whatever the word.
    """
    space = raw <= 32
    value = np.where(space, 0, raw).astype("u4") + np.uint32(1)
    found, places = [], []
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts):
        since = np.zeros(len(raw), "i4")
        since[starts] = np.diff(starts, prepend=0)
        weight = _POWERS[(np.arange(len(raw)) - np.cumsum(since)) & 255]
        words = np.add.reduceat(np.where(space, 0, value * weight), starts, dtype="u4")
        again = np.append(False, words[1:] == words[:-1])
        found += [words, np.full(again.sum(), 1, "u4")]
        places += [starts, starts[again]]
    for n in [n for n in NGRAMS if n <= len(raw)]:
        code = value[:len(raw) - n + 1].copy()
        inner = np.zeros(len(code), bool)
        for k in range(1, n):
            code = code * np.uint32(0x01000193) + value[k:len(code) + k]
            if k < n - 1:
                inner |= space[k:len(code) + k]
        at = np.flatnonzero(~inner)
        found.append(code[at] + np.uint32(n))
        places.append(at)
    if not found:
        return np.empty(0, "u4"), np.empty(0, "i8")
    codes = np.concatenate(found)
    codes ^= codes >> np.uint32(15)
    return (codes * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS), np.concatenate(places)


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[int], list[int]]]:
    """Bytes of several texts, white space around each, with text numbers and start offsets; long texts come in parts."""
    held, numbers, starts, size = [], [], [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        at = 0
        while at < len(raw) or not raw:
            end = at + PIECE_BYTES
            if end < len(raw):  # cut at white space if there is any
                cut = max(raw.rfind(b" ", at, end), raw.rfind(b"\n", at, end))
                end = cut if cut > at else end
            numbers.append(i)
            starts.append(size)
            held.append(b" " + raw[at:end] + b" ")
            size += len(held[-1])
            at = end
            if size >= PIECE_BYTES:
                yield np.frombuffer(b"".join(held), "u1"), numbers, starts
                held, numbers, starts, size = [], [], [], 0
            if not raw:
                break
    if held:
        yield np.frombuffer(b"".join(held), "u1"), numbers, starts


@dataclass(frozen=True)
class Training:
    """``per_class`` bounds the labelled documents used of each class, whatever the size of the corpus."""

    per_class: int = 1500
    dimensions: int = 8
    epochs: int = 4
    rate: float = 2.0
    seed: int = 7


def count_buckets(docs: DataFrame) -> DataFrame:
    """Distinct buckets and their counts per row of ``docs(label, text)``; counted where the texts are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = np.zeros(1 << BUCKET_BITS, "i8")
                for raw, _, _ in _pieces([text.as_py()]):
                    total += np.bincount(buckets(raw)[0], minlength=len(total))
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"label": pa.array([label], pa.int32()), "bucket": [used.astype("i4")],
                                                  "n": [total[used]]})

    return docs.select(F.col("label").cast("int"), F.col("text").cast("string")).mapInArrow(
        run, "label int, bucket array<int>, n array<bigint>")


def train(samples: list[tuple[int, np.ndarray, np.ndarray]], setting: Training = Training()) -> np.ndarray:
    """One weight per bucket: how far it moves the log odds of class 1, from (label, buckets, counts) samples."""
    rng = np.random.default_rng(setting.seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, setting.dimensions)).astype("f4") / setting.dimensions
    layer = np.zeros((2, setting.dimensions), "f4")
    shares = [(y, b, (n / n.sum()).astype("f4")) for y, b, n in samples if len(b)]
    steps, done = max(1, setting.epochs * len(shares)), 0
    for _ in range(setting.epochs):
        for k in rng.permutation(len(shares)):
            label, used, share = shares[k]
            rate = setting.rate * (1 - done / steps)
            done += 1
            hidden = share @ vectors[used]
            odds = np.exp(layer @ hidden - (layer @ hidden).max())
            error = odds / odds.sum()
            error[label] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, hidden)
            vectors[used] -= rate * np.outer(share * np.float32(len(used) ** 0.5), back)
    return vectors @ (layer[1] - layer[0])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) per row of ``docs(doc_id, text)``; texts without words score one half."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype("f4"))  # one number per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for raw, numbers, starts in _pieces(batch.column(1).to_pylist()):
                found, places = buckets(raw)
                owner = np.repeat(numbers, np.diff([*starts, len(raw)]))[places]
                total += np.bincount(owner, shared.value[found], batch.num_rows)
                n += np.bincount(owner, minlength=batch.num_rows)
            wordless = np.array([not (t.as_py() or "").strip() for t in batch.column(1)], bool)
            odds = np.where(wordless, 0, total / np.maximum(n, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that never serves training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, setting: Training = Training()) -> np.ndarray:
    """Train on the labelled documents outside the held-out quarter, at most ``per_class`` of each class.

    ``labels(doc_id, quality)``: rows with nulls are ignored; of ids that are
    repeated with different labels, 1 counts.  The sample is chosen by a
    hash of the id, so it does not depend on the order of rows.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").filter(~held_out(F.col("doc_id"))).groupBy(
        F.col("doc_id").alias("_id")).agg(F.max("quality").alias("label"))
    chosen = [usable.filter(F.col("label") == k).orderBy(F.xxhash64("_id"), "_id").limit(setting.per_class) for k in (0, 1)]
    sample = docs.join(chosen[0].unionByName(chosen[1]), F.col("doc_id") == F.col("_id")).select("label", "text", "doc_id")
    found = count_buckets(sample.dropDuplicates(["doc_id"])).toPandas().itertuples(index=False)
    samples = [(r.label, np.asarray(r.bucket), np.asarray(r.n)) for r in found]
    return train(sorted(samples, key=lambda s: (s[0], len(s[1]), s[1].sum(), s[2].sum())), setting)


def classify(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7, setting: Training = Training()) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``keep_from`` on) for every row of ``docs``.

    Null and empty texts score one half; without any labels every text does.
    """
    return score(docs, fit(docs, labels, setting)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"))


def report_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
