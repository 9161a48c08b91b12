"""WARC archives of web pages with an index, and reads of chosen records by byte range.

Writing makes the index: archive, offset, length, URL and payload digest of
every record.  Reading starts from index rows: they are sorted by place, and
neighbouring records are fetched in one range each.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.tables import read_table, saved
from pulseframe.session import scratch_dir

MIN_SHARED_BYTES = 100
MAX_ARCHIVE_BYTES = 1 << 30
MAX_GAP = 1 << 16
MAX_RANGE = 1 << 23
TASK_BYTES = 1 << 25  # of archives that a task reads
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = ("page_id bigint, url string, archive string, offset bigint, length bigint, payload_bytes bigint, "
         "payload_digest string, record_type string, refers_to bigint")
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"


def encode_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit record that has headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers, the payload's length as its HTTP header states it, and the payload (empty in a revisit)."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    return fields, stated, payload


def choose_records(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with the payload's digest and, for repeated payloads, the page to refer to.

    Of equal payloads of at least 100 bytes the smallest page_id keeps the
    payload.  Only digests that occur twice or more are joined back.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    repeated = saved(rows.filter(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null").select("digest", "first"),
        "warc-repeated")
    return rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", F.expr("if(page_id <=> first, null, first)").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` to archives under ``folder``; return the stored index.

    Null html is an empty payload.  Repeated rows get a record each; rows
    that repeat the smallest page_id of their payload all keep it.  A task
    that is run again writes new archives, and only the index rows of the
    attempt that finished are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, offset = None, "", 0
        try:
            for whole in batches:
                for at in range(0, whole.num_rows, 500):
                    rows = []
                    for r in whole.slice(at, 500).to_pylist():
                        if out is None or offset >= MAX_ARCHIVE_BYTES:
                            if out is not None:
                                out.close()
                            name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                            out = store.open_output_stream(f"{base}/{name}", compression=None)
                        record = encode_record(r["page_id"], r["url"], r["html"], r["digest"], r["refers_to"], date)
                        out.write(record)
                        rows.append((r["page_id"], r["url"], f"{folder}/{name}", offset, len(record), len(r["html"]), r["digest"],
                                     "response" if r["refers_to"] is None else "revisit", r["refers_to"]))
                        offset += len(record)
                    yield _batch(rows, INDEX)
        finally:
            if out is not None:
                out.close()

    return saved(choose_records(pages).mapInArrow(run, INDEX), "warc-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      [n for n, _ in fields])


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Group sorted index rows so that each group is worth one read."""
    group: list[dict] = []
    for r in rows:
        if group and (r["archive"] != group[0]["archive"] or r["offset"] - group[-1]["offset"] - group[-1]["length"] > MAX_GAP
                      or r["offset"] + r["length"] - group[0]["offset"] > MAX_RANGE):
            yield group
            group = []
        group.append(r)
    if group:
        yield group


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point to, each payload checked against its digest.

    Columns as RECORD, then ``payload`` (binary; null for revisits) if
    asked for.  An empty selection reads nothing.  Tasks are as many as the
    records' bytes ask for, however small the index is.
    """
    schema = RECORD + (", payload binary" if with_payload else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple = ("", None)
        for batch in batches:
            for group in _ranges(batch.to_pylist()):
                if group[0]["archive"] != opened[0]:
                    store, path = fs.FileSystem.from_uri(group[0]["archive"])
                    opened = (group[0]["archive"], store.open_input_file(path))
                start = group[0]["offset"]
                data = opened[1].read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
                rows = []
                for r in group:
                    fields, stated, payload = decode_record(data[r["offset"] - start:r["offset"] - start + r["length"]])
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and (len(payload) != stated or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record at {r['archive']}:{r['offset']}")
                    refers = fields.get("WARC-Refers-To")
                    row = (r["page_id"], fields["WARC-Target-URI"], stated, digest, kind,
                           int(refers.removeprefix("<urn:page:").rstrip(">")) if refers else None)
                    rows.append(row + ((payload if kind == "response" else None,) if with_payload else ()))
                yield _batch(rows, schema)

    size = index.agg(F.sum("length")).first()[0] or 0
    placed = index.select("page_id", "archive", "offset", "length").repartitionByRange(1 + size // TASK_BYTES, "archive", "offset")
    return placed.sortWithinPartitions("archive", "offset").mapInArrow(run, schema)


def report_archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    index = write_archives(read_table(spark, root, "pages"), f"{scratch_dir(spark, 'warc')}/archives", "2025-01-01T00:00:00Z")
    return read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
