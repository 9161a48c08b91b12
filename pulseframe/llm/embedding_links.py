"""Near-duplicate embeddings by descent through a neighbour graph.

The search keeps a list of near neighbours per distinct vector and improves
it by comparing neighbours' neighbours with each other.  The lists are short
and only steer the search: every comparison also passes on links that connect
all vectors it found linked, whether or not they are in each other's lists.
After the rounds, a sample of vectors is compared with all others, and the search
goes on until nearly all links of the average vector lie within the
components found, also among vectors with few links.  Links run
only within components, so comparing their members in blocks then gives
every vector's full number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.llm.tables import read_table, saved

BLOCK = 256
PAIRS = "a bigint, b bigint, cosine double, spans boolean"


@dataclass(frozen=True)
class Search:
    """``neighbours`` per list; sort ``orders`` per round; rounds until ``recall``, measured on ``audit`` vectors.

    The target holds for vectors with few links (up to ``neighbours``) and
    with many alike.  If the audit holds under ``proof`` vectors with few
    links, it cannot show that the search is complete, and all rounds run.
    After every audit that misses the target, lists full of links may grow
    to twice their length.
    """

    neighbours: int = 8
    orders: int = 3
    audit: int = 8000
    proof: int = 100
    recall: float = 0.995
    min_rounds: int = 3
    max_rounds: int = 8


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors from a binary column that holds double-precision vectors of one length."""
    ends = np.frombuffer(column.buffers()[1], "<i4")[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2], "u1")[ends[0]:ends[-1]].view("<f8").reshape(len(column), -1)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)  # keeps squares in range
    return raw / np.sqrt((raw * raw).sum(axis=1, keepdims=True))


def load_vectors(table: DataFrame, signatures: int) -> DataFrame:
    """``node``, ``vec_id``, ``kind`` (label and length; null if the vector links with nothing), ``v`` and ``sides``.

    Each 64-bit number in ``sides`` tells on which side of 64 random planes the vector lies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            packed, sides = [], []
            for value in batch.column(3).to_pylist():
                v = np.array(value or [], "<f8")
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(len(v)).standard_normal((64 * signatures, len(v)))
                packed.append(v.tobytes())
                sides.append(np.packbits(planes[len(v)] @ v > 0, bitorder="little").view("<i8"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(packed, pa.binary()), pa.array(sides, pa.list_(pa.int64()))],
                ["node", "vec_id", "kind", "v", "sides"])

    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0),
        F.lit(False))
    return saved(table.select(
        F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("bigint"),
        F.when(usable, F.concat_ws(":", F.col("label").cast("string"), F.size(vector).cast("string"))).alias("kind"),
        F.when(usable, vector).alias("vector")).mapInArrow(
            run, "node bigint, vec_id bigint, kind string, v binary, sides array<bigint>"), "links-vectors")


def _runs(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by their first column, one key at a time; with ``limit``, at most so many at once."""
    held = None
    for batch in chain(batches, [None]):
        rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
        held = None
        if rows is None or not rows.num_rows:
            continue
        key = rows.column(0).to_numpy()
        starts = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1).tolist()
        for start, end in zip(starts, [*starts[1:], len(key)]):
            while limit and end - start >= limit:
                yield rows.slice(start, limit)
                start += limit
            if end == len(key) and batch is not None:
                held = rows.slice(start) if end > start else None
            elif end > start:
                yield rows.slice(start, end - start)


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect each group of ``linked`` rows once, without listing all its pairs."""
    left = np.flatnonzero(linked.any(axis=1))
    a, b = [np.empty(0, "i8")], [np.empty(0, "i8")]
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()
            near = linked[x, left]
            if near.any():
                a.append(left[near])
                b.append(np.full(len(a[-1]), x))
                todo.extend(a[-1])
                left = left[~near]
    return np.concatenate(a), np.concatenate(b)


def _compare(rows: DataFrame, best: int, min_cosine: float) -> DataFrame:
    """Compare ``rows(key, node, v)`` of each key, in blocks.

    Gives the best few partners of each row, and with ``spans`` pairs that
    connect all rows of the block with a cosine of at least ``min_cosine``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0), np.empty(0, bool))]
        size = 0
        for block in _runs(batches, BLOCK):
            nodes, units = block.column(1).to_numpy(), _units(block.column(2))
            cosine = units @ units.T
            np.fill_diagonal(cosine, -2)
            k = min(best, len(nodes) - 1)
            if k > 0:
                b = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                a = np.repeat(np.arange(len(nodes)), k)
                found.append((nodes[a], nodes[b.ravel()], cosine[a, b.ravel()], np.zeros(len(a), bool)))
                a, b = _spanning(cosine >= min_cosine)
                found.append((nodes[a], nodes[b], cosine[a, b], np.ones(len(a), bool)))
                size += len(nodes) * k + len(a)
            if size > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["a", "b", "cosine", "spans"])
                found, size = found[:1], 0
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                         ["a", "b", "cosine", "spans"])

    return rows.select("key", "node", "v").mapInArrow(run, PAIRS).filter("a != b")


def _audit(vectors: DataFrame, components: DataFrame, min_cosine: float, search: Search) -> dict[bool, tuple[int, float]]:
    """Number and mean recall of audited vectors with few links (True) and with many (False).

    A hash chooses the vectors, which are compared with every other.  A
    vector's recall is the share of its links that lie in its component, so
    large groups do not outweigh small ones.
    """
    placed = vectors.join(components, "node", "left").select("node", "v", "kind", F.coalesce("component", "node").alias("component"))
    by_kind: dict[str, list] = {}
    for row in placed.orderBy(F.xxhash64("node"), "node").limit(search.audit).collect():
        by_kind.setdefault(row["kind"], []).append((row["node"], row["component"], bytes(row["v"])))
    asked = {k: (*np.array([x[:2] for x in rows]).T, _units(pa.array([x[2] for x in rows], pa.binary()))) for k, rows in by_kind.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                kinds = np.array(batch.column(2).to_pylist(), object)
                for kind in set(kinds.tolist()) & set(shared.value):
                    nodes, groups, units = shared.value[kind]
                    rows = batch.take(pa.array(np.flatnonzero(kinds == kind)))
                    linked = units @ _units(rows.column(1)).T >= min_cosine
                    linked &= nodes[:, None] != rows.column(0).to_numpy()
                    held = linked & (groups[:, None] == rows.column(3).to_numpy())
                    some = np.flatnonzero(linked.any(axis=1))
                    yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (nodes, linked.sum(axis=1), held.sum(axis=1))],
                                                     ["node", "links", "held"])

    found = placed.mapInArrow(run, "node bigint, links bigint, held bigint").groupBy("node").agg(
        F.sum("links").alias("links"), F.sum("held").alias("held"))
    return {r["few"]: (r["vectors"], r["recall"]) for r in found.groupBy((F.col("links") <= search.neighbours).alias("few")).agg(
        F.count("*").alias("vectors"), F.avg(F.col("held") / F.col("links")).alias("recall")).collect()}


def find_components(vectors: DataFrame, min_cosine: float, search: Search = Search()) -> DataFrame:
    """``(node, component)`` for the linked rows of ``vectors(node, kind, v, sides)``.

    Fails if the audit still misses its target after the last round.
    """
    proof = search.proof if vectors.count() > search.audit else 0  # an audit of all vectors needs no more proof
    lists, growth = None, 1
    for r in range(search.max_rounds):
        # Vectors in the order of their sides lie near others by chance; ranges split even one crowded place.
        side = vectors.select("kind", "node", "v", F.posexplode(F.slice("sides", r * search.orders + 1, search.orders)).alias(
            "order", "side")).select(F.xxhash64("kind", "order").alias("key"), "side", "node", "v")
        found = _compare(side.repartitionByRange("key", "side", "node").sortWithinPartitions("key", "side", "node"),
                         search.neighbours * growth, min_cosine)
        if lists is not None:
            near = lists.filter("near")
            both = near.select("a", "b").unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
            around = both.join(vectors.select(F.col("node").alias("b"), "v"), "b").select(
                F.col("a").alias("key"), F.col("b").alias("node"), "v")
            own = vectors.select(F.col("node").alias("key"), "node", "v")
            found = found.unionByName(lists.drop("near")).unionByName(
                _compare(around.unionByName(own).repartition("key").sortWithinPartitions("key"), 2 * growth, min_cosine))
        order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
        ranked = found.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("spans").alias("spans"))
        room = F.when(F.col("cosine") >= min_cosine, search.neighbours * growth).otherwise(search.neighbours)
        lists = saved(ranked.withColumn("near", F.row_number().over(order) <= room).filter("near or spans"), "links-lists")
        if r + 1 < search.min_rounds:
            continue
        components = saved(connected_components(lists.filter("spans")), "links-components")
        audit = _audit(vectors, components, min_cosine, search)
        met = all(recall >= search.recall for _, recall in audit.values())
        if met and (r + 1 == search.max_rounds or audit.get(True, (0, 1.0))[0] >= proof):
            return components
        growth *= 1 if met else 2
    raise RuntimeError(f"links are still missing after {search.max_rounds} rounds; vectors audited and their recall, "
                       f"by whether they have few links: {audit}")


def count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """``node`` and ``links``: the copies of the other vectors linked to each of ``members(node, component, copies, v)``.

    Members of a component are dealt into blocks, and each pair of blocks is
    compared in a task of its own.  Large components get at least 32 blocks,
    and more when a block would exceed 2048 rows.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.greatest(F.ceil(F.col("size") / 2048), F.least(F.lit(32), F.ceil(F.col("size") / 32)))
    dealt = members.join(saved(sizes.select("component", blocks.cast("int").alias("blocks")), "links-blocks"), "component").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sides = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "node", "copies", "v",
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, None):
            nodes, copies, side = (rows.column(k).to_numpy() for k in (1, 2, 4))
            units = _units(rows.column(3))
            linked = units @ units.T >= min_cosine
            linked &= (side[:, None] != side[None, :]) | (side == 0)[:, None]
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked @ copies)], ["node", "links"])

    return sides.repartition("key").sortWithinPartitions("key").mapInArrow(run, "node bigint, links bigint").groupBy(
        "node").agg(F.sum("links").alias("links"))


def link_embeddings(table: DataFrame, min_cosine: float, search: Search = Search()) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row of ``table(vec_id, embedding, label)``.

    Rows link if their labels are equal and their cosine is at least
    ``min_cosine``.  Rows without a label, and vectors that are null, empty,
    zero or hold null or non-finite numbers, link with nothing; so do vectors
    of different length.  Repeated rows link with each other.  component_id
    is the smallest vec_id reachable over links.
    """
    rows = load_vectors(table, search.max_rounds * search.orders)
    usable = rows.filter("kind is not null")
    distinct = saved(usable.groupBy("kind", "v").agg(F.min("node").alias("node"), F.min("vec_id").alias("first_id"), F.count("*").alias(
        "copies"), F.any_value("sides").alias("sides")), "links-distinct")
    components = find_components(distinct, min_cosine, search)
    members = saved(distinct.join(components, "node"), "links-members")
    names = members.groupBy("component").agg(F.min("first_id").alias("smallest"))
    groups = members.select("node", "component").join(saved(names, "links-names"), "component").join(
        saved(count_links(members, min_cosine), "links-counts"), "node", "left")
    found = saved(distinct.join(groups, "node", "left").select(
        "kind", "v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("smallest", "first_id").alias("component_id")), "links-found")
    linked = usable.join(found, ["kind", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("kind is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def report_embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links among all embeddings with one label and a cosine of at least 0.98."""
    return link_embeddings(read_table(spark, root, "embeddings"), 0.98)
