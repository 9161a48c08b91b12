"""Conversations that begin alike, as a tree: what they share, where they part, and what sharing saves.

Every different sequence of first turns is a node.  What depends on a
node's whole subtree is summed by centroid decomposition: a component of the
parent-edge forest is split at the node that leaves no part with over half
of its weight, and the total below that node is added to the nodes on the
path from it to the component's top.  So the number of rounds follows the
logarithm of the tree's size, however deep it is.  Large components are
split by Spark joins, which find a path among the turns of one of its
conversations; those of bounded size are finished in one task each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.tables import saved

ROOT = bytes(16)
COMPONENT_NODES = 16_384
_MEASURES = ["leaves", "saved"]


class Trie(NamedTuple):
    """``nodes`` of the tree, and ``endings``: each conversation (``conv_id``) with its last turn's ``node``."""

    nodes: DataFrame
    endings: DataFrame


def _steps(turns: DataFrame) -> DataFrame:
    """One row per turn: its node, the node before it, and the conversation's first node.

    A node's name is a digest of all turns up to it.  A conversation's turns
    stream through one task in order; only digests of their texts do.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text))).alias("key"),
        F.octet_length(text).cast("bigint").alias("bytes"))
    own = Window.partitionBy("conv_id")
    ordered = slim.select("conv_id", "key", "bytes", F.row_number().over(own.orderBy(F.asc_nulls_first("turn"), "key")).cast(
        "bigint").alias("depth"), F.count("*").over(own).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = top = ROOT
        for batch in batches:
            keys, depths = batch.column(1).to_pylist(), batch.column(3).to_pylist()
            nodes, parents, tops = [], [], []
            for key, depth in zip(keys, depths):
                parent = ROOT if depth == 1 else node
                node = hashlib.md5(parent + key).digest()
                top = node if depth == 1 else top
                nodes.append(node)
                parents.append(parent)
                tops.append(top)
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *(pa.array(x, pa.binary()) for x in (nodes, parents, tops))],
                                             ["conv_id", "bytes", "depth", "turns", "node", "parent", "top"])

    return saved(ordered.mapInArrow(run, "conv_id bigint, bytes bigint, depth bigint, turns bigint, node binary, parent binary, top binary"),
                 "trie-steps")


def sum_subtrees(parents: np.ndarray, depths: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parents`` holds the place of each node's parent, or -1; ``weights`` is
    any positive measure summed over each subtree.
    """
    parents, weights, sums = parents.copy(), weights.copy(), values.copy()
    alive = np.argsort(depths, kind="stable")
    tops = _tops(parents)
    while len(alive):
        heavy = alive[2 * weights[alive] >= weights[tops[alive]]]
        centre = np.full(len(parents), -1)
        centre[tops[heavy]] = heavy  # the deepest is written last
        centres = centre[centre >= 0]
        above = parents[centres]
        child = np.flatnonzero(np.isin(parents, centres))
        head_of = np.full(len(parents), -1)
        head_of[child] = parents[child]
        parents[child] = parents[centres] = -1
        tops = _tops(parents)
        totals = np.zeros_like(sums)
        below = alive[head_of[tops[alive]] >= 0]
        np.add.at(totals, head_of[tops[below]], values[below])
        sums[centres] += totals[centres]
        gain, loss = totals[centres] + values[centres], weights[centres]
        while (on := above >= 0).any():
            above, gain, loss = above[on], gain[on], loss[on]
            sums[above] += gain
            weights[above] -= loss
            above = parents[above]
        done = np.zeros(len(parents), bool)
        done[centres] = True
        alive = alive[~done[alive]]
    return sums


def _tops(parents: np.ndarray) -> np.ndarray:
    """The top of every node's component, by pointer doubling."""
    tops = np.where(parents < 0, np.arange(len(parents)), parents)
    while (tops[tops] != tops).any():
        tops = tops[tops]
    return tops


def _split_large(forest: DataFrame, steps: DataFrame, limit: int) -> DataFrame:
    """``forest`` with every component of over ``limit`` nodes split at centroids until none is left."""
    while True:
        large = saved(forest.groupBy("component").agg(F.count("*").alias("nodes"), F.max("weight").alias("total"), F.min("depth").alias("first"))
                      .filter(F.col("nodes") > limit).drop("nodes"), "trie-large")
        if large.isEmpty():
            return forest
        # Both tables below have a row per large component, so at most a row per ``limit`` nodes.
        centres = saved(forest.join(F.broadcast(large), "component").filter(2 * F.col("weight") >= F.col("total")).groupBy("component").agg(
            F.max(F.struct("depth", "node", "conv_id", "weight", *_MEASURES)).alias("c"), F.first("first").alias("first")), "trie-centroids")
        beyond = steps.join(F.broadcast(centres), F.col("parent") == F.col("c.node")).select(
            steps["conv_id"], "component", steps["node"].alias("head"), F.col("c.depth").alias("cut"))
        cut = saved(forest.join(beyond, ["conv_id", "component"], "left").withColumn("head", F.when(F.col("depth") > F.col("cut"), F.col("head"))),
                    "trie-cut")
        totals = cut.filter("head is not null").groupBy("component").agg(*(F.sum(m).alias(f"below_{m}") for m in _MEASURES))
        found = saved(centres.join(totals, "component", "left").na.fill(0), "trie-totals")
        at = F.col("depth") == F.col("c.depth")
        path = steps.select("conv_id", "depth", "node").join(F.broadcast(found), (F.col("conv_id") == F.col("c.conv_id")) & F.col("depth").between(
            F.col("first"), F.col("c.depth"))).select("node", at.alias("centre"), F.col("c.weight").alias("loss"), *(
                (F.col(f"below_{m}") + F.when(at, 0).otherwise(F.col(f"c.{m}"))).alias(f"gain_{m}") for m in _MEASURES))
        component = F.when(F.col("centre"), F.col("node")).otherwise(F.coalesce("head", "component"))
        forest = saved(cut.join(path, "node", "left").select(
            "node", "parent", "conv_id", "depth", component.alias("component"), *_MEASURES,
            (F.col("weight") - F.when(F.col("centre"), 0).otherwise(F.coalesce("loss", F.lit(0)))).alias("weight"),
            *((F.col(f"sum_{m}") + F.coalesce(f"gain_{m}", F.lit(0))).alias(f"sum_{m}") for m in _MEASURES)), "trie-forest")


def _finish(forest: DataFrame, limit: int) -> DataFrame:
    """Subtree sums per node, component by component; whole ones share a round while they have few nodes."""
    names = ["node", *(f"sum_{m}" for m in _MEASURES)]

    def solve(rows: pa.Table) -> pa.RecordBatch:
        components, nodes, parents = (rows.column(k).to_pylist() for k in range(3))
        place = {key: i for i, key in enumerate(zip(components, nodes))}
        above = np.array([place.get(key, -1) for key in zip(components, parents)])
        depths, weights, *numbers = (c.to_numpy() for c in rows.columns[3:])
        sums = sum_subtrees(above, depths, weights, np.stack(numbers[:2], axis=1)) + np.stack(numbers[2:], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), *(pa.array(sums[:, k]) for k in range(2))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, limit):
                part = batch.slice(at, limit)
                held.append(part)
                if sum(x.num_rows for x in held) >= limit:
                    rows = pa.Table.from_batches(held)
                    last, components = rows.column(0)[-1].as_py(), rows.column(0).to_pylist()
                    whole = components.index(last)
                    if whole:
                        yield solve(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    rows = forest.select("component", "node", "parent", "depth", "weight", *_MEASURES, *(f"sum_{m}" for m in _MEASURES))
    return rows.repartition("component").sortWithinPartitions("component").mapInArrow(run, "node binary, sum_leaves bigint, sum_saved bigint")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, component_nodes: int = COMPONENT_NODES) -> Trie:
    """The prefix tree of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first, those of one number by
    content.  A null role or text counts as empty; turns without a conv_id
    belong to no conversation and are left out.  ``conversations(conv_id)``
    adds conversations that may have no turns; they end at the root.
    Without any conversation there are no nodes.

    Columns of the nodes: node (digest), conv_id (smallest member), depth,
    parent, parent_conv_id, n_convs, n_children, n_leaves (childless nodes
    in the subtree) and saved_bytes (of the texts in the subtree, those that
    sharing saves).
    """
    steps = _steps(turns)
    ids = steps.filter("depth = 1").select("conv_id", "turns")
    if conversations is not None:
        known = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.lit(0).cast("bigint").alias("turns"))
        ids = saved(ids.unionByName(known).groupBy("conv_id").agg(F.max("turns").alias("turns")), "trie-conversations")
    root = F.lit(ROOT)
    counted = saved(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("top").alias("component"), F.first("bytes").alias("bytes"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight")), "trie-nodes")
    families = saved(counted.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "trie-children")
    nodes = saved(counted.join(families, "node", "left").na.fill(0, ["n_children"]).withColumn(
        "leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "trie-nodes")
    forest = nodes.select("node", "parent", "conv_id", "depth", "component", "weight", *_MEASURES,
                          *(F.lit(0).cast("bigint").alias(f"sum_{m}") for m in _MEASURES))
    sums = _finish(_split_large(forest, steps, component_nodes), component_nodes)
    whole = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    inner = nodes.filter("depth > 1").join(named, "parent").unionByName(
        nodes.filter("depth = 1").withColumn("parent_conv_id", F.lit(whole["conv_id"]).cast("bigint"))).join(sums, "node").withColumnsRenamed(
        {"sum_leaves": "n_leaves", "sum_saved": "saved_bytes"}).select(*columns)
    none, zero = F.lit(None), F.lit(0).cast("bigint")
    top = nodes.agg(F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).filter(
        F.lit(whole["n_convs"] > 0)).select(
        root.alias("node"), F.lit(whole["conv_id"]).cast("bigint").alias("conv_id"), zero.alias("depth"), none.cast("binary").alias("parent"),
        none.cast("bigint").alias("parent_conv_id"), F.lit(whole["n_convs"]).cast("bigint").alias("n_convs"), "n_children",
        F.greatest(F.coalesce("leaves", zero), F.lit(1)).cast("bigint").alias("n_leaves"), F.coalesce("saved", zero).alias("saved_bytes"))
    endings = steps.filter("depth = turns").select("node", "conv_id").unionByName(ids.filter("turns = 0").select(root.alias("node"), "conv_id"))
    return Trie(inner.unionByName(top), endings)


def member_digests(endings: DataFrame, span: int = 1024) -> DataFrame:
    """SHA-256 per node of the ``endings(node, conv_id)`` in ascending order, comma-joined, as ``node`` and ``sha256``.

    Ids are joined in spans of ``span`` numbers first; the spans of a node
    then stream through its digest one by one.
    """
    joined = endings.groupBy("node", F.floor(F.col("conv_id") / span).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != node:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                             ["node", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "sha256"])

    return joined.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(run, "node binary, sha256 string")
