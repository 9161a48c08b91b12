"""Versioned parquet tables for the jobs that write.

Layout: ``<root>/<table>/<segment>/`` holds the files of one finished Spark
write, and ``<root>/<table>/_lists/<number>.json`` names the segments that
make up the table from that commit on.  Reading a table takes the newest list
and nothing else, however many versions came before.  A write that fails
never gets into a list, so readers see whole writes only; a rewrite leaves
the rows in place that others appended meanwhile.  File operations go
through Hadoop's FileSystem API, so the same code runs on local disk, HDFS
or an object store.

A table may be stored in parts, for example by week: a rewrite then replaces
the parts that it touches and leaves all others as they are.
"""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections.abc import Callable, Collection
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEPT_VERSIONS = 100
_BATCH = re.compile(r"^(batch-[0-9a-f]+)-(\d{12})(.*)$")
_EMPTY: dict[str, Any] = {"segments": [], "done": {}, "marks": {}, "schema": None}
_committing = threading.Lock()


class TableStore:
    """A folder of versioned tables.

    Segments that leave a table stay for ``keep_versions`` more commits, for
    readers that still use them; then the store deletes those that it wrote
    itself.  ``obsolete`` names what earlier runs have left behind.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int = KEPT_VERSIONS):
        self.spark, self.root, self.keep_versions = spark, root.rstrip("/"), keep_versions
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: dict[str, int] = {}  # rows of each segment that this store wrote
        self._leaving: dict[str, list[tuple[int, str]]] = {}

    # lists ---------------------------------------------------------------
    def _numbers(self, name: str) -> list[int]:
        folder = self._Path(f"{self.root}/{name}/_lists")
        try:
            files = self._fs.listStatus(folder)
        except Py4JJavaError as exc:
            if "FileNotFoundException" in str(exc.java_exception):
                return []
            raise
        return sorted(int(f.getPath().getName()[:12]) for f in files if f.getPath().getName().endswith(".json"))

    def _load(self, name: str, number: int) -> dict[str, Any] | None:
        """A list's content; None if its writer was lost before the end."""
        for _ in range(20):
            stream = self._fs.open(self._Path(f"{self.root}/{name}/_lists/{number:012d}.json"))
            try:
                return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:
                time.sleep(0.1)
            finally:
                stream.close()
        return None

    def _state(self, name: str) -> tuple[int, dict[str, Any]]:
        numbers = self._numbers(name)
        for number in reversed(numbers):
            if (found := self._load(name, number)) is not None:
                return numbers[-1], found
        return (numbers[-1] if numbers else 0), json.loads(json.dumps(_EMPTY))

    def _commit(self, name: str, change: Callable[[dict[str, Any]], None]) -> None:
        """Apply ``change`` to the newest list and write the outcome as the next; start over if another writer was first."""
        while True:
            with _committing:
                number, state = self._state(name)
                before = {s["path"] for s in state["segments"]}
                change(state)
                try:
                    stream = self._fs.create(self._Path(f"{self.root}/{name}/_lists/{number + 1:012d}.json"), False)
                except Py4JJavaError as exc:
                    if "FileAlreadyExistsException" in str(exc.java_exception):
                        continue
                    raise
                stream.write(bytearray(json.dumps(state), "utf-8"))
                stream.close()
            self._retire(name, number + 1, before - {s["path"] for s in state["segments"]})
            return

    def _retire(self, name: str, number: int, gone: set[str]) -> None:
        """Delete what this store wrote itself and what left the table ``keep_versions`` commits ago."""
        leaving = self._leaving.setdefault(name, [])
        leaving += [(number, path) for path in gone if path in self._written]
        while leaving and leaving[0][0] <= number - self.keep_versions:
            path = leaving.pop(0)[1]
            del self._written[path]
            self._fs.delete(self._Path(path), True)

    def obsolete(self, name: str) -> list[str]:
        """Segment folders that the table no longer uses, left for the operator's retention policy."""
        live = {s["path"] for s in self._state(name)[1]["segments"]}
        folder = self._Path(f"{self.root}/{name}")
        found = [f"{self.root}/{name}/{s.getPath().getName()}" for s in self._fs.listStatus(folder)]
        return [p for p in found if not p.endswith("/_lists") and not any(x == p or x.startswith(f"{p}/") for x in live)]

    def current_version(self, name: str) -> int | None:
        """Number of the table's newest list."""
        numbers = self._numbers(name)
        return numbers[-1] if numbers else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def segments(self, name: str, segment: str | None = None) -> list[str]:
        """Folders of the table's segments, or of those written under the name ``segment``."""
        return [s["path"] for s in self._state(name)[1]["segments"] if segment is None or s["name"] == segment]

    def has_segment(self, name: str, segment: str) -> bool:
        """Whether a segment of the name was ever committed, replaced since or not.

        Of a stream's batches only the newest is remembered, as they come in order.
        """
        done, batch = self._state(name)[1]["done"], _BATCH.match(segment)
        return done.get(batch[1] + batch[3], -1) >= int(batch[2]) if batch else segment in done

    def marks(self, name: str) -> dict[str, Any]:
        """The greatest value of each column expression that ``append`` was asked to watch."""
        return self._state(name)[1]["marks"]

    # reading and writing --------------------------------------------------
    def read(self, name: str, schema: StructType | None = None, segments: list[str] | None = None) -> DataFrame | None:
        """The table's current rows (or those of ``segments``), or None when it has never been written."""
        state = self._state(name)[1]
        paths = [s["path"] for s in state["segments"]] if segments is None else segments
        if schema is None and state["schema"] is not None:
            schema = StructType.fromJson(state["schema"])
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def is_empty(self, name: str) -> bool:
        return not self.segments(name)  # none is kept without rows

    def count(self, name: str) -> int:
        """Rows of the table, as counted when they were written; those of parts are read from their files' footers."""
        segments = self._state(name)[1]["segments"]
        parts = [s["path"] for s in segments if s["rows"] is None]
        return sum(s["rows"] or 0 for s in segments) + (self.read(name, segments=parts).count() if parts else 0)

    def rows_written(self, path: str) -> int:
        """Rows of a segment that this store wrote."""
        return self._written[path]

    def _write(self, name: str, df: DataFrame, segment: str, watch: dict[str, Column] | None = None, parts: bool = False):
        seen, path = Observation(), f"{self.root}/{name}/{segment}-{uuid.uuid4().hex}"
        watched = [F.max(c).alias(f"mark_{k}") for k, c in (watch or {}).items()]
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), *watched).write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy("_part") if parts else writer).parquet(path)
        found = seen.get
        self._written[path] = int(found.get("rows") or 0)
        return path, {k: v for k in watch or {} if (v := found.get(f"mark_{k}")) is not None}

    @staticmethod
    def _note(state: dict[str, Any], df: DataFrame, segment: str) -> None:
        batch = _BATCH.match(segment)
        if batch:
            key = batch[1] + batch[3]
            state["done"][key] = max(int(batch[2]), state["done"].get(key, -1))
        elif segment not in ("seg", "rewrite"):
            state["done"][segment] = 1
        known = {f["name"]: f for f in (state["schema"] or {"fields": []})["fields"]}
        state["schema"] = {"type": "struct", "fields": list((known | {
            f["name"]: f | {"nullable": True} for f in df.schema.jsonValue()["fields"] if f["name"] != "_part"}).values())}

    def append(self, name: str, df: DataFrame, segment: str = "seg", watch: dict[str, Column] | None = None) -> str:
        """Add ``df`` as a new segment and return its folder.

        Every attempt writes a folder of its own, so a retried write never
        touches an earlier attempt's files.  Without rows nothing is added;
        only a named segment is noted as done.  ``watch`` names columns whose
        greatest value the table remembers.
        """
        path, marks = self._write(name, df, segment, watch)
        rows = self._written[path]

        def change(state: dict[str, Any]) -> None:
            self._note(state, df, segment)
            if rows:
                state["segments"].append({"path": path, "name": segment, "rows": rows, "part": None})
            for key, value in marks.items():
                value = list(value) if isinstance(value, tuple) else value
                state["marks"][key] = max(value, state["marks"].get(key) or value)

        if rows or segment != "seg" or not self.exists(name):
            self._commit(name, change)
        return path

    def replace(self, name: str, df: DataFrame, segments: list[str] | None = None, keep_if_empty: bool = False) -> str:
        """Write ``df`` in place of the rows of ``segments``, by default all that the table has now; return its folder.

        ``df`` may read from the table itself.  Segments appended later stay.
        With ``keep_if_empty`` a ``df`` without rows changes nothing.
        """
        old = set(self.segments(name) if segments is None else segments)
        path, _ = self._write(name, df, "rewrite")
        rows = self._written[path]

        def change(state: dict[str, Any]) -> None:
            state["segments"] = [s for s in state["segments"] if s["path"] not in old]
            state["schema"] = state["schema"] if state["segments"] else None
            self._note(state, df, "rewrite")
            if rows:
                state["segments"].insert(0, {"path": path, "name": "rewrite", "rows": rows, "part": None})

        if rows or not keep_if_empty:
            self._commit(name, change)
        return path

    def replace_parts(self, name: str, df: DataFrame, part: Column | None, touched: Collection[str], segments: Collection[str] = ()) -> str:
        """Write ``df`` in place of the ``touched`` parts, and of ``segments``; all other parts stay as they are.

        ``part`` gives the part of each row as text, never NULL; rows of
        ``df`` lie in touched parts only.  Without it, ``df`` has the column
        ``_part`` and already holds each part's rows in few partitions.
        """
        rows = df if part is None else df.withColumn("_part", part).repartition("_part")
        path, _ = self._write(name, rows, "part", parts=True)
        touched, old = set(touched), set(segments)
        folders = [f.getPath().getName() for f in self._fs.listStatus(self._Path(path)) if f.isDirectory()]
        found = {f"{path}/{f}": f.removeprefix("_part=") for f in folders}
        self._written.update(dict.fromkeys(found, 0))

        def change(state: dict[str, Any]) -> None:
            self._note(state, df, "rewrite")
            state["segments"] = [s for s in state["segments"] if s["part"] not in touched and s["path"] not in old] + [
                {"path": p, "name": "part", "rows": None, "part": value} for p, value in found.items()]

        self._commit(name, change)
        return path

    def parts(self, name: str) -> dict[str, str]:
        """The part that each segment stored in parts holds, by folder."""
        return {s["path"]: s["part"] for s in self._state(name)[1]["segments"] if s["part"] is not None}
