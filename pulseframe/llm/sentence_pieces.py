"""Sentence-piece token ids of whole texts, and texts back from ids, for vocabularies of scored merges.

A text becomes a row of characters.  Adjacent pairs that form a piece of the
vocabulary wait in an agenda; the pair with the best score merges first, of
equal ones the leftmost, and its new neighbours join the agenda.  What is
left when the agenda is empty are the tokens.  Merges never cross a place
that no piece of the vocabulary spans, so texts are cut there and every
different part is merged once per task.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.tables import read_table

SPACE = "▁"  # stands for a blank in the vocabulary
GUARD = "\x01"
NO_PIECE = float("inf")
SHORT_PART = 40  # characters
CACHED_PARTS = 1_500_000
LONG_PART = 200  # characters; longer parts hardly come back and are not remembered
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _pack(number: int) -> bytes:
    return number.to_bytes(4, "little")


def _replace_each(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _replace_each)


class PieceCodec:
    """Encodes and decodes with the vocabulary file at ``path``.

    Takes merge-type models with byte fallback that add a blank before the
    text and otherwise leave it as it is; others raise a ValueError.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=path)
        ids = range(lib.get_piece_size())
        special = {i for i in ids if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self.bytes = {int(lib.id_to_piece(i)[3:5], 16): i for i in special if lib.is_byte(i)}
        probe = " Ａ b  é "  # would come back changed from a model that folds characters or blanks
        if len(self.bytes) != 256 or lib.decode(lib.encode(probe)) != probe or any(map(lib.is_unused, ids)):
            raise ValueError(f"{path}: not a model of merges with byte fallback that keeps texts unchanged")
        self.ids = {lib.id_to_piece(i): i for i in ids if i not in special}
        self.packed = {piece: _pack(i) for piece, i in self.ids.items()}
        self.ranks = {piece: -lib.get_score(i) for piece, i in self.ids.items()}  # the best score is the lowest rank
        self.start, self.end = lib.bos_id(), lib.eos_id()
        self.surfaces = [b"" if lib.is_control(i) else " ⁇ ".encode() if lib.is_unknown(i)
                         else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        self.blank = np.array([lib.id_to_piece(i).startswith(SPACE) for i in ids])
        self.control = np.array([lib.is_control(i) for i in ids])
        self.known: dict[str, bytes] = {}
        inside = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(GUARD in pair for pair in inside):
            raise ValueError(f"{path}: pieces hold control characters")
        self.whole = any(b == SPACE != a for a, b in inside)  # pieces span words, so texts cannot be cut
        self.signs = "".join(c for c in punctuation if not any(b == c and a.isalpha() for a, b in inside))

    def merge(self, part: str) -> bytes:
        """Ids of ``part``, little-endian 32 bits each, by the agenda of its adjacent pairs."""
        symbols = self._merge_short(part) if len(part) <= SHORT_PART else self._merge_long(part)
        ids = [*map(self.packed.get, symbols)]
        if None in ids:  # characters that the vocabulary lacks become their bytes
            ids = [self.packed.get(s) or b"".join(_pack(self.bytes[b]) for b in s.encode("utf-8")) for s in symbols]
        return b"".join(ids)

    def _merge_short(self, part: str) -> list[str]:
        """The agenda of a few pairs is a list in text order, of which the lowest rank goes first."""
        symbols, rank = list(part), self.ranks.get
        agenda = [rank(a + b, NO_PIECE) for a, b in zip(part, part[1:])]
        while agenda and (best := min(agenda)) < NO_PIECE:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], NO_PIECE)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """The agenda of many pairs is a heap; those that have merged with others since are skipped."""
        symbols, ranks = list(part), self.ranks
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in ranks]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in ranks:
                    heappush(agenda, (ranks[new], i, new))
            h = before[i]
            if h >= 0 and (new := symbols[h] + pair) in ranks:
                heappush(agenda, (ranks[new], h, new))
        return [*filter(None, symbols)]

    def _learn(self, parts: list[str]) -> None:
        """Merge new parts, and compare them with the sentencepiece library in one call."""
        known = self.known
        for part in parts:
            stem = part.rstrip(self.signs)
            if len(stem) < len(part) and stem[-1:].isalpha():  # no piece joins a letter and the sign after it
                tail = part[len(stem):]
                for piece in (stem, tail):
                    if piece not in known:
                        known[piece] = self.merge(piece)
                known[part] = known[stem] + known[tail]
            else:
                known[part] = self.merge(part)
        # The library adds a blank before a text; behind the guard, a part is encoded as within a text.
        theirs = np.fromiter(chain.from_iterable(self.library.encode([GUARD + part for part in parts], num_threads=1)), "<u4").tobytes()
        lead = self.merge(SPACE) + self.merge(GUARD)
        if theirs != b"".join(lead + known[part] for part in parts):
            raise ValueError(f"ids differ from the sentencepiece library's in a batch of parts from {parts[0][:80]!r} on")

    def _parts(self, text: str) -> list[str]:
        """``text`` cut before every blank that follows another character."""
        if not text:
            return []
        spaced = SPACE + text.replace(" ", " " + SPACE)
        if self.whole:
            return [spaced.replace(" ", "")]
        if f"{SPACE} {SPACE}" in spaced:
            return _WORDS.findall(spaced.replace(" ", ""))
        return spaced.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text between the begin and the end id, little-endian 32 bits each."""
        if len(self.known) > CACHED_PARTS:
            self.known = {}
        known = self.known
        cut = [self._parts(text) for text in texts]
        new = set(chain.from_iterable(cut)).difference(known)
        if new:
            self._learn(list(new))
        found = [[*map(known.__getitem__, parts)] for parts in cut]
        for part in new:
            if len(part) > LONG_PART:
                del known[part]
        first, last = _pack(self.start), _pack(self.end)
        return [b"".join([first, *ids, last]) for ids in found]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: without the blank that encoding adds; bytes that are no UTF-8 become U+FFFD each."""
        breaks = self.control[ids]
        inner = ids[~breaks]
        rows = np.split(ids, np.flatnonzero(breaks)) if breaks[1:-1].any() else [inner]
        text = "".join(b"".join(map(self.surfaces.__getitem__, row.tolist())).decode("utf-8", "replace-each-byte") for row in rows)
        return text[1:] if len(inner) and self.blank[inner[0]] else text


_codecs: dict[str, PieceCodec] = {}


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32 bits each, begin and end id included), ``n_tokens`` and ``decoded``, the text of the ids.

    Whole texts are encoded.  Null and empty texts give the begin and the end
    id alone; repeated rows are encoded each; a null doc_id stays null.
    Every different part of the texts is checked against the sentencepiece
    library when a task first meets it, a batch at a time, and every text
    against what its ids decode to; a difference raises a ValueError.
    """
    names = ["doc_id", "ids", "n_tokens", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _codecs:
            _codecs[model_path] = PieceCodec(model_path)
        codec = _codecs[model_path]
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                batch = whole.slice(at, 128)
                texts = batch.column(1).to_pylist()
                encoded = codec.encode(texts)
                decoded = [codec.decode(np.frombuffer(ids, "<u4")) for ids in encoded]
                for text, back in zip(texts, decoded):
                    if back != text.replace(SPACE, " "):
                        raise ValueError(f"ids do not give back a text that begins {text[:80]!r}")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(encoded, pa.binary()), pa.array([len(x) // 4 for x in encoded], pa.int64()),
                     pa.array(decoded, pa.string())], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit(""))).mapInArrow(
        run, "doc_id bigint, ids binary, n_tokens bigint, decoded string")


def report_token_ids(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """All documents encoded and decoded again; checksums stand for ids and texts."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, root, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
