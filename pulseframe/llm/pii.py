"""Personal data in texts: fixed patterns, and spans that a character model adds to them.

The model learns from the patterns' own matches, with their surroundings, on
a bounded sample of windows.  It then tags overlapping windows of every
text; each character takes its tag from the window in which it lies most
centrally, and spans are read from the tags of the whole text.  All kinds
contain a digit or an @, so only windows with one of these are tagged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import tagger
from pulseframe.llm.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE = 96, 48
SAMPLE = 1500

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, which keeps long numbers cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Pattern matches by kind, then start; matches that fail their kind's test are left out."""
    found: list[Span] = []
    last = 0
    at = text.find("@")
    while at >= 0:
        before = text[last:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        last = at + 1
        if domain:
            found.append((0, at - local, domain.end()))
            last = domain.end()
        at = text.find("@", last)
    if not _ANCHOR.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(x := p.lstrip("0")) <= 3 and int(x or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and character codes of the text's windows that hold a digit or an @."""
    codes = tagger.char_codes(text)
    anchors = np.flatnonzero((codes == ord("@") - 31) | ((codes >= ord("0") - 31) & (codes <= ord("9") - 31)))
    number = np.unique(np.concatenate([anchors // STRIDE, np.maximum(anchors // STRIDE - 1, 0)]))
    padded = np.append(codes, np.zeros(WINDOW, "u1"))
    starts = number * STRIDE
    return starts, padded[starts[:, None] + np.arange(WINDOW)] if len(starts) else np.empty((0, WINDOW), "u1")


def labelled_windows(docs: DataFrame) -> DataFrame:
    """``codes``, ``tags`` (one byte per character) and ``has_span`` of every window, labelled by the patterns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                starts, codes = windows(text)
                tags = np.zeros(len(text) + WINDOW, "u1")
                for kind, a, b in pattern_spans(text):
                    tags[a:b] = 2 * kind + 2
                    tags[a] = 2 * kind + 1
                own = tags[starts[:, None] + np.arange(WINDOW)] if len(starts) else codes
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in codes], pa.binary()),
                                                  pa.array([x.tobytes() for x in own], pa.binary()), pa.array(own.any(axis=1))],
                                                 ["codes", "tags", "has_span"])

    return docs.filter(F.col("text").rlike("[0-9@]")).select(F.col("text").cast("string")).mapInArrow(
        run, "codes binary, tags binary, has_span boolean")


def fit(docs: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Train on at most ``sample`` windows with a span and as many without, chosen by a hash of their content."""
    rows = labelled_windows(docs)
    order = (F.xxhash64("codes"), F.col("codes"))
    chosen = rows.filter("has_span").orderBy(*order).limit(sample).unionByName(
        rows.filter("not has_span").orderBy(*order).limit(sample)).collect()
    codes, tags = (np.frombuffer(b"".join(bytes(r[k]) for r in chosen), "u1").reshape(-1, WINDOW) for k in (0, 1))
    return tagger.train(codes, tags, 2 * len(KINDS) + 1)


def read_tags(text: str, starts: np.ndarray, tags: np.ndarray) -> list[Span]:
    """Spans from the tags of overlapping windows; a character's tag is that of the window around it."""
    edge = (WINDOW - STRIDE) // 2
    whole = np.zeros(len(text) + WINDOW, "u1")
    for start, own in zip(starts, tags):
        a = 0 if start == 0 else edge
        whole[start + a:start + WINDOW - edge] = own[a:WINDOW - edge]
    whole = whole[:len(text)]
    kind = (whole.astype("i2") + 1) // 2
    begins = np.flatnonzero((kind > 0) & ((np.diff(kind, prepend=0) != 0) | (whole % 2 == 1)))
    stops = np.flatnonzero(np.diff(kind, append=0) != 0) + 1
    found = []
    for k, a in enumerate(begins):
        b = int(stops[np.searchsorted(stops, a, "right")])
        if k + 1 < len(begins):
            b = min(b, int(begins[k + 1]))
        found.append((int(kind[a]) - 1, int(a), b))
    return found


def _added(text: str, model_spans: list[Span], base: list[Span]) -> list[Span]:
    """Model spans that are whole words, pass their kind's test and touch no pattern match."""
    taken = sorted((a, b) for _, a, b in base)
    out = []
    for kind, a, b in model_spans:
        part = text[a:b]
        a, b = a + len(part) - len(part.lstrip()), b - len(part) + len(part.rstrip())
        digits = "".join(c for c in text[a:b] if c in "0123456789")
        fits = ("@" in text[a + 1:b - 1], text[a:b].count(".") == 3 and len(digits) >= 4,
                13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)[kind]
        whole = not text[max(a - 1, 0):a].isalnum() and not text[b:b + 1].isalnum()
        if fits and whole and not any(x < b and a < y for x, y in taken):
            out.append((kind, a, b))
    return out


def find_spans(texts: Sequence[str | None], model: dict[str, np.ndarray]) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text its pattern matches, and these with the model's spans, in order."""
    base = [pattern_spans(t or "") for t in texts]
    spans = list(base)
    busy = [i for i, t in enumerate(texts) if t and _ANCHOR.search(t)]
    if busy:
        cut = [windows(texts[i]) for i in busy]
        tags = tagger.decode(model, np.concatenate([c for _, c in cut]))
        ends = np.cumsum([len(s) for s, _ in cut])
        for i, (starts, _), end in zip(busy, cut, ends):
            own = read_tags(texts[i], starts, tags[end - len(starts):end])
            spans[i] = sorted(base[i] + _added(texts[i], own, base[i]))
    return base, spans


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, rows):
            yield whole.slice(start, rows)


def detect(docs: DataFrame, model: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Spans per row of ``docs(doc_id, text)``; offsets count code points, ends are exclusive.

    Columns: doc_id; n_email, n_ip, n_card, n_phone (pattern matches);
    base_sha256 (of the pattern matches as text); spans (all, as
    ``kind:start:end`` joined by commas).  Null texts count as empty.
    Repeated rows give equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs) if model is None else model)  # a few thousand weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = find_spans(batch.column(1).to_pylist(), shared.value)
            said = [pa.array([",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans) for spans in each], pa.string()) for each in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), *said], ["doc_id", "base", "spans"])

    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, base string, spans string")
    return found.select("doc_id", *(F.regexp_count("base", F.lit(f"{k}:")).cast("bigint").alias(f"n_{k}") for k in KINDS),
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def _masked(text: str, spans: list[Span]) -> str:
    parts, last = [], 0
    for a, b, kind in sorted((a, b, KINDS[k]) for k, a, b in spans):
        if b > last:
            parts += [text[last:max(a, last)], f"[{kind.upper()}]"]
            last = b
    return "".join(parts) + text[last:]


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; all columns stay, ``n_chars`` follows the text.

    Null and empty texts stay as they are; repeated rows are masked alike.
    Spans are found and replaced in one pass: each pass more would keep
    another Python process per core, which holds its memory long after.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs))  # a few thousand weights
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = batch.column(at).to_pylist()
            texts = [_masked(t, spans) if spans else t for t, spans in zip(texts, find_spans(texts, shared.value)[1])]
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def report_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return detect(read_table(spark, root, "documents"))
