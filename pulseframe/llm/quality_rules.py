"""Rule-based quality filter: counts per document, and lines that many documents of one host share."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.simhash import fingerprint
from pulseframe.llm.tables import read_table, saved, unused

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
DIGITS = bytes.maketrans(b"123456789", b"000000000")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class LineLimits:
    """When a line counts as boilerplate, and when a document is left with too little.

    A line goes if more than ``min_documents`` different documents of its
    host hold it and they are more than ``max_share`` of the host's
    documents.  A document is rejected if under ``min_left`` of its words
    stay.  Copies whose SimHash fingerprints lie within ``near_bits`` of one
    of them count as one different document, so copying a page, with or
    without light edits, does not turn its text into boilerplate.  The
    document with the smallest id keeps its lines in any case, so that no
    text disappears from the corpus.
    """

    min_documents: int = 20
    max_share: float = 0.001
    min_left: float = 0.2
    near_bits: int = 10


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    hits = order[np.append(same, False) | np.append(False, same)]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[hits + k] = True
    return int(covered.sum())


def normal_line(line: bytes) -> tuple[int, int]:
    """Signed hash of a line without regard to case, digits and spacing; and its number of words."""
    words = line.lower().translate(DIGITS).split()
    digest = xxhash.xxh64_intdigest(b" ".join(words))
    return digest - (1 << 64) * (digest >> 63), len(words)


def measure(text: str) -> tuple[list[int], dict[int, int]]:
    """The document's counts in the order of MEASURES, and the words per normalised line."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    duplicates, seen, lines = 0, set(), {}
    for line in raw.split(b"\n"):
        code, n = normal_line(line)
        if n:
            duplicates += line in seen
            seen.add(line)
            lines[code] = lines.get(code, 0) + n
    spaces = len(raw) - len(raw.translate(None, SPACES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return [len(words), len(text) - spaces, symbols, duplicates, repeated_words(words)], lines


def _measured(docs: DataFrame) -> DataFrame:
    """One row per document: its counts and its lines as hashes; written out, so row numbers stay fixed."""
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("host", pa.string()), ("content", pa.int64()), ("fingerprint", pa.int64()),
                        *((m, pa.int64()) for m in MEASURES), ("lines", pa.list_(pa.int64())),
                        ("line_words", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py()) for t in batch.column(4)]
            prints = np.fromiter((fingerprint(t.as_py(), 3) for t in batch.column(4)), "u8", batch.num_rows)
            counts = np.array([c for c, _ in found], "i8").reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(prints.view("i8")), *(pa.array(counts[:, k]) for k in range(len(MEASURES))),
                 pa.array([list(x) for _, x in found], pa.list_(pa.int64())),
                 pa.array([list(x.values()) for _, x in found], pa.list_(pa.int64()))], schema=schema)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
                       F.xxhash64(text).alias("content"), text.alias("text"))
    kinds = ", ".join(f"{m} bigint" for m in MEASURES)
    return saved(rows.mapInArrow(run, f"row bigint, doc_id bigint, host string, content bigint, fingerprint bigint, {kinds}, "
                                      "lines array<bigint>, line_words array<bigint>"), "quality-measures")


def _different(held: DataFrame, limits: LineLimits) -> DataFrame:
    """Of the ``prints`` per row of ``held(host, line, prints)``, those far from each other; one more than the limit is enough.

    The most central one comes first each time, so that a group of copies
    goes with few of its members.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for prints in batch.column(2).to_pylist():
                left, apart = np.unique(np.array(prints, "i8")).view("u8"), []
                while len(left) and len(apart) <= limits.min_documents:
                    ones = np.unpackbits(left.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
                    centre = np.packbits(2 * ones > len(left)).view("u8")[0]
                    first = left[np.bitwise_count(left ^ centre).argmin()]
                    apart.append(int(first.view("i8")))
                    left = left[np.bitwise_count(left ^ first) > limits.near_bits]
                chosen.append(apart)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(chosen, pa.list_(pa.int64()))], ["host", "line", "prints"])

    return held.select("host", "line", "prints").mapInArrow(run, "host string, line bigint, prints array<bigint>")


def _frequent_lines(rows: DataFrame, lines: DataFrame, limits: LineLimits) -> DataFrame:
    hosts = rows.groupBy("host").agg((F.count("*") * F.lit(limits.max_share)).alias("most"))
    # Copies fall together in the first, evenly spread step; the second only sums counts.
    spread = lines.select("host", "line", "content").distinct().groupBy("host", "line").count()
    common = saved(spread.filter(F.col("count") > limits.min_documents).join(hosts, "host").filter("count > most").select(
        "host", "line", F.ceil(F.col("count") / 4096).alias("parts")), "quality-common")
    # The documents of a very common line are compared in parts first, then what each part has left.
    held = lines.join(common, ["host", "line"]).select(
        "host", "line", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"), "fingerprint").distinct()
    parts = _different(held.groupBy("host", "line", "part").agg(F.collect_list("fingerprint").alias("prints")), limits)
    whole = _different(parts.groupBy("host", "line").agg(F.flatten(F.collect_list("prints")).alias("prints")), limits)
    return whole.filter(F.size("prints") > limits.min_documents).select("host", "line")


def judge(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Counts and verdict per row of ``docs(doc_id, text, source)``.

    Columns: doc_id, content (hash of the text), host, the MEASURES,
    base_failed (under 50 words, or over half of them in repeated
    three-word windows), removed_words, removed_lines (hashes) and kept.
    Null texts count as empty and fail; a null source is a host of its own;
    repeated rows are each judged, alike.
    """
    rows = _measured(docs)
    lines = rows.select("row", "doc_id", "host", "content", "fingerprint", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "row", "doc_id", "host", "content", "fingerprint", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    frequent = saved(_frequent_lines(rows, lines, limits), "quality-lines")
    first = saved(lines.join(frequent, ["host", "line"], "left_semi").groupBy("host", "line").agg(F.min("doc_id").alias("first")), "quality-first")
    removed = lines.join(first, ["host", "line"]).filter(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy("row").agg(
        F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return rows.drop("lines", "line_words", "fingerprint").join(removed, "row", "left").withColumn(
        "removed_words", F.coalesce("removed_words", F.lit(0))).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= limits.min_left * F.col("n_words"))).drop("row")


def clean_documents(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The documents that are kept, without their boilerplate lines; all columns stay, ``n_chars`` follows the text.

    Null, empty and short texts are not kept; repeated rows all are, if one is.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for i, gone in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if gone:
                    gone = set(gone)
                    texts[i] = "\n".join(x for x in texts[i].split("\n")
                                         if normal_line(x.encode("utf-8", "surrogatepass"))[0] not in gone)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    own, content, host, gone = unused(docs, "own_id", "content", "host", "gone")
    verdicts = saved(judge(docs, limits).filter("kept").select(
        F.col("doc_id").alias(own), F.col("content").alias(content), F.col("host").alias(host),
        F.col("removed_lines").alias(gone)).dropDuplicates([own, content, host]), "quality-verdicts")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = docs.join(verdicts, F.col("doc_id").cast("bigint").eqNullSafe(F.col(own)) & (F.xxhash64(text) == F.col(content))
                     & (F.coalesce(F.col("source").cast("string"), F.lit("")) == F.col(host))).select(docs["*"], gone)
    out = kept.mapInArrow(strip, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def report_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_table(spark, root, "documents")).select("doc_id", *MEASURES, "base_failed", "kept", "removed_words")
