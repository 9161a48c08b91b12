"""Token sequences of one length, cut from the concatenation of all documents.

The first pass tokenizes and keeps, with each document, its offset within
its partition.  Prefix sums over the partitions' token totals turn these
into offsets in the whole corpus.  The second pass cuts at every multiple of
the sequence length; a document that crosses a boundary gives a piece to
each side.  Only the last sequence can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.tables import read_table, saved

SEQUENCE_LENGTH = 4096
END_ID = 2
CACHED_WORDS = 1_600_000
BATCH_BYTES = 8 << 20  # text tokenized at once; each different word in it is looked up once
_SEPARATOR = "\x01"
_LETTER = r"[0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}]"  # not the dotted capital I: its dot comes off
_SIGN = r"[!-&(-/:-@\[-`{-~]"  # signs that never share a token with a letter or digit; not the apostrophe


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembering words.

    For tokenizers whose tokens never cross white space: a text's ids are
    then its words' ids in a row, and most words have been seen before.
    If the tokenizer splits signs from letters and folds case itself, texts
    are split and folded before words are looked up, so that fewer differ.
    New words are encoded many in one call.  Words of Latin letters end with
    the only token that may end a word, which tells them apart; between all
    others stands a mark with a known id.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.packed = [i.to_bytes(4, "little") for i in range(max(vocabulary.values()) + 1)]
        self.ends = np.zeros(len(self.packed), bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        word = [token.id for token in self.tokenizer.model.tokenize("word")]
        folds = self._encode("(Word.\t").tolist() == [*self._encode("("), *word, *self._encode(".")]
        special = all(token.content.startswith("<|") for token in self.tokenizer.get_added_tokens_decoder().values())
        self.plain = folds and special and int(self.ends[self._encode("words")].sum()) == 1
        mark = self._encode(_SEPARATOR)
        self.mark = mark[0] if len(mark) == 1 else None

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        if not self.plain:
            return self._learn_marked(words)
        simple, latin, rest = [], [], []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                simple.append(word)
            elif (stem := word.lower()).isalpha() and max(stem) < "\u0250":
                latin.append(word)
            else:
                rest.append(word)
        model = self.tokenizer.model  # lower-case ASCII letters reach it unchanged
        for word in simple:
            self.known[word] = b"".join([self.packed[token.id] for token in model.tokenize(word)])
        for at in range(0, len(latin), 20_000):
            some = latin[at:at + 20_000]
            ids = self._encode(" ".join(some))
            cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(cuts) == len(some):
                raw = ids.tobytes()
                self.known.update(zip(some, (raw[a:b] for a, b in zip([0, *cuts], cuts))))
            else:
                self._learn_marked(some)
        self._learn_marked(rest)

    def _learn_marked(self, words: list[str]) -> None:
        plain = [w for w in words if self.mark is not None and w.isprintable() and "<|" not in w]
        for at in range(0, len(plain), 20_000):
            part = plain[at:at + 20_000]
            ids = self._encode(f" {_SEPARATOR} ".join(part))
            cuts = np.flatnonzero(ids == self.mark)
            if len(cuts) != len(part) - 1:  # a word holds the mark's own id
                for word in part:
                    self.known[word] = self._encode(word).tobytes()
                continue
            raw, edges = ids.tobytes(), [-1, *cuts.tolist(), len(ids)]
            for word, a, b in zip(part, edges, edges[1:]):
                self.known[word] = raw[4 * a + 4:4 * b]
        for word in set(words).difference(plain):
            self.known[word] = self._encode(word).tobytes()

    def _split(self, texts: pa.Array) -> pa.ListArray:
        if not self.plain:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        # Some small letters form one character with an accent that follows, where their capitals do not.
        accents = pc.match_substring_regex(texts, r"[\x{300}-\x{36f}]")
        parts = pc.if_else(accents, texts, pc.ascii_lower(texts))
        parts = pc.replace_substring_regex(parts, f"({_LETTER})({_SIGN})", r"\1 \2")
        parts = pc.replace_substring_regex(parts, f"({_SIGN})({_LETTER})", r"\1 \2")
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, parts))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, without an end token."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        split = self._split(texts)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in different if word not in self.known]:
            self._learn(new)
        ids = pa.array([*map(self.known.get, different)], pa.binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")


_tokenizers: dict[str, WordTokenizer] = {}


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``ids`` (32-bit little-endian, ``end_id`` last), their number, and the offset within the partition."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "ids", "doc_tokens", "part", "part_start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            read = np.cumsum(pc.binary_length(whole.column(1)).to_numpy(), dtype="i8") // BATCH_BYTES
            starts = np.flatnonzero(np.diff(read, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], whole.num_rows]):
                batch = whole.slice(a, b - a)
                ids = pc.binary_join_element_wise(_tokenizers[tokenizer_path].encode(batch.column(1)), end, b"")
                tokens = pc.binary_length(ids).to_numpy().astype("i8") // 4
                ends = start + np.cumsum(tokens)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), ids, pa.array(tokens),
                     pa.array(np.full(len(ids), part, "i4")), pa.array(ends - tokens)], names)
                start = int(ends[-1])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit(""))).mapInArrow(
        run, "doc_id bigint, ids binary, doc_tokens bigint, part int, part_start bigint")


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` in sequences of ``length`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids (32-bit little-endian), doc_tokens, sequence_id, offset (in the
    sequence).  Null and empty texts give one piece with the end token.
    Repeated rows are packed once each; a null doc_id stays null.
    """
    tokens = saved(tokenize(docs, tokenizer_path, end_id), "packing-tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass: small, and written out so that its size is known.
    bases = saved(totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")).coalesce(1),
                  "packing-offsets")
    at = F.col("base") + F.col("part_start")
    placed = tokens.join(bases, "part").select("doc_id", "ids", "doc_tokens", at.alias("at"), F.explode(F.sequence(
        F.floor(at / length), F.floor((at + F.col("doc_tokens") - 1) / length))).alias("sequence_id"))
    start = F.greatest(F.col("sequence_id") * length - F.col("at"), F.lit(0))
    stop = F.least((F.col("sequence_id") + 1) * length - F.col("at"), F.col("doc_tokens"))
    return placed.withColumn("start", start).withColumn("length", stop - F.col("start")).select(
        "doc_id", "start", "length", F.expr("substring(ids, int(4 * start + 1), int(4 * length))").alias("ids"), "doc_tokens",
        "sequence_id", (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"))


def report_packing(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; a checksum stands for each piece's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
