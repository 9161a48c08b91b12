"""Stretches of text that repeat themselves: every maximal run of words with a period, and texts without the repeats.

Generated and scraped texts get stuck in loops of any length.  A run is
found from its Lyndon root: the longest Lyndon word that starts at some word
of the run, under one of the two orders of the alphabet.  Each such word is
a candidate period, and extends to both sides as far as the text equals
itself one period on.  Suffix trees of the words and of their reversal,
built by Ukkonen's method, answer how far in constant time, through the
lowest common ancestor of two leaves in an Euler tour.

Only stretches in which short word sequences come back soon enough enter a
tree; no run reaches beyond them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12


class SuffixTree:
    """The suffix tree of ``codes`` (whole numbers from 1 up), with common prefixes of its suffixes."""

    def __init__(self, codes: list[int]):
        self.size = len(codes)
        self._build([*codes, 0])
        self.ranks = self.tour(self.symbols)
        self._index()

    def _build(self, text: list[int]) -> None:
        """Ukkonen's construction; an edge is found by its node and first symbol."""
        size, width = len(text), max(text) + 1
        edges: dict[int, int] = {}
        begin, stop, link = [0], [0], [0]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting, fresh = waiting + 1, 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    begin.append(i)
                    stop.append(size)
                    link.append(0)
                    if fresh:
                        link[fresh], fresh = node, 0
                else:
                    at = begin[child]
                    span = min(stop[child], i + 1) - at
                    if length >= span:
                        edge, length, node = edge + span, length - span, child
                        continue
                    if text[at + length] == symbol:
                        length += 1
                        if fresh:
                            link[fresh] = node
                        break
                    inner = len(begin)
                    edges[key], edges[inner * width + symbol], edges[inner * width + text[at + length]] = inner, inner + 1, child
                    begin += at, i
                    stop += at + length, size
                    link += 0, 0
                    begin[child] = at + length
                    if fresh:
                        link[fresh] = inner
                    fresh = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1
        keys = np.fromiter(edges.keys(), "i8", len(edges))
        ends = np.fromiter(edges.values(), "i8", len(edges))
        self.parents, self.symbols = np.zeros((2, len(begin)), "i8")
        self.parents[ends], self.symbols[ends] = np.divmod(keys, width)
        self.spans = np.minimum(np.array(stop), size) - np.array(begin)

    def inverse(self) -> np.ndarray:
        """The symbols' places under the inverse order; the end of the text stays first."""
        return np.where(self.symbols > 0, self.symbols.max() + 1 - self.symbols, 0)

    def tour(self, places: np.ndarray) -> np.ndarray:
        """The rank of every suffix when the children of each node are entered by ``places``."""
        by_parent = np.lexsort((-places[1:], self.parents[1:])) + 1
        first = np.searchsorted(self.parents[by_parent], np.arange(len(self.parents) + 1)).tolist()
        children, visited, depths = by_parent.tolist(), [], [0] * len(self.parents)
        spans, todo = self.spans.tolist(), [0]
        while todo:
            node = todo.pop()
            visited.append(node)
            a, b = first[node], first[node + 1]
            if a < b:
                depth = depths[node]
                for child in children[a:b]:
                    depths[child] = depth + spans[child]
                todo += children[a:b]
        self.visited, self.depths = np.array(visited), np.array(depths)
        leaves = self.visited[np.diff(first)[self.visited] == 0]
        ranks = np.empty(self.size + 1, "i8")
        ranks[self.size + 1 - self.depths[leaves]] = np.arange(self.size + 1)
        return ranks

    def _index(self) -> None:
        """Least depths between the leaves of the tour, over every stretch of a power of two."""
        above = self.depths[self.parents[self.visited]]  # a step of the tour into a node leaves from its parent
        leaf = np.flatnonzero(np.isin(self.visited, self.parents[1:], invert=True))
        lows = np.minimum.reduceat(above, leaf[:-1] + 1).astype("i4") if self.size else np.zeros(0, "i4")
        self.least = [lows]
        while len(lows) > (half := 1 << (len(self.least) - 1)):
            lows = np.minimum(lows[:-half], lows[half:])
            self.least.append(lows)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` and from ``b`` on are equal; the two differ and may be the text's end."""
        low, high = np.sort([self.ranks[a], self.ranks[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), "i8")
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def _lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from every place: up to the next smaller suffix."""
    values, waiting, ends = ranks.tolist(), [], [0] * len(ranks)
    for i, rank in enumerate(values):
        while waiting and values[waiting[-1]] > rank:
            ends[waiting.pop()] = i
        waiting.append(i)
    return np.array(ends[:-1]) - np.arange(len(ranks) - 1)  # the end of the text is smaller than all


def runs(codes: list[int], min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (start, length, period) of the runs of ``codes``, by start, then period."""
    tree, n = SuffixTree(codes), len(codes)
    periods = np.concatenate([_lyndon_lengths(tree.ranks), _lyndon_lengths(tree.tour(tree.inverse()))])
    starts = np.tile(np.arange(n), 2)
    right = tree.common(starts, starts + periods)
    del tree  # two trees of a long text need not fit at once
    left = SuffixTree(codes[::-1]).common(n - starts, n - starts - periods)
    found = np.stack([starts - left, periods, periods + right + left], axis=1)
    return np.unique(found[found[:, 2] >= np.maximum(min_length, 2 * periods)], axis=0)[:, [0, 2, 1]]


def _stretches(words: list[bytes], min_length: int) -> list[tuple[int, int]]:
    """Parts of ``words`` that hold all runs.

    A run equals itself one period on, over half its length at least.  So
    sequences of half the least length that come back within a period cover
    it, and the period is at most half of the part that they cover.
    """
    size = (min_length + 1) // 2
    if len(words) < min_length:
        return []
    codes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    grams = np.zeros(len(words) - size + 1, "u8")
    for k in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(grams)]
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order][1:] == grams[order][:-1])
    if not len(again):
        return []
    distance = np.full(len(grams), len(words))
    gaps = order[again + 1] - order[again]
    distance[order[again]] = gaps
    distance[order[again + 1]] = np.minimum(distance[order[again + 1]], gaps)
    at = np.flatnonzero(distance < len(words))
    while len(at):
        new = np.flatnonzero(np.diff(at) > size) + 1
        first, last = at[np.append(0, new)], at[np.append(new, len(at)) - 1] + size
        lengths = np.repeat(last - first, np.diff(np.concatenate([[0], new, [len(at)]])))
        near = (2 * distance[at] <= lengths) & (lengths >= min_length)
        if near.all():
            return list(zip(first.tolist(), last.tolist()))
        at = at[near]
    return []


def word_runs(words: list[bytes], min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``min_length`` words and two periods at least."""
    found = [np.empty((0, 3), "i8")]
    for first, last in _stretches(words, min_length):
        codes: dict[bytes, int] = {}
        part = runs([codes.setdefault(w, len(codes) + 1) for w in words[first:last]], min_length)
        found.append(part + [first, 0, 0])
    return np.concatenate(found)


def collapse(words: list[bytes], found: np.ndarray) -> list[bytes]:
    """``words`` with the first period of every run only."""
    if not len(found):
        return words
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of every whole text of ``docs(doc_id, text)``, and the text with one period left of each.

    Columns: doc_id, ``runs`` (start, length and period in words, by start,
    then period) and ``collapsed`` (the words that stay, one blank between
    them).  Words are what stands between ASCII white space.  Null, empty
    and blank texts have no runs and collapse to an empty text; repeated
    rows are searched each; a null doc_id stays null.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, found, texts = whole.slice(at, 256), [], []
                for text in batch.column(1):
                    words = text.as_py().split()
                    rows = word_runs(words, min_length)
                    found.append([dict(zip(("start", "length", "period"), row)) for row in rows.tolist()])
                    texts.append(b" ".join(collapse(words, rows)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(texts, pa.binary())],
                                                 ["doc_id", "runs", "collapsed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        run, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))
