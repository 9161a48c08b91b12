"""Sentence-piece ids against the sentencepiece library, on made-up texts of difficult characters."""

import os
import random

import numpy as np
import pytest

from pulseframe.llm import sentence_pieces

DIFFICULT = "ab  \n\t\r▁é中🎉\x00<s>/ 　'The and in ing0"


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_codec_equals_library(path):
    rng, codec = random.Random(1), sentence_pieces.PieceCodec(path)
    texts = ["".join(rng.choice(DIFFICULT) for _ in range(rng.randint(0, 30))) for _ in range(5000)] + ["x" * 3000, " " * 99, "the " * 2000]
    theirs = codec.library.encode(texts, add_bos=True, add_eos=True)
    encoded = codec.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded] == theirs
    assert [codec.decode(np.frombuffer(x, "<u4")) for x in encoded] == codec.library.decode(theirs)
    # Any ids decode alike, byte pieces that are no UTF-8 included.
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, rng.randint(3, 258), rng.randint(259, 31_999), 28_705]) for _ in range(rng.randint(0, 6))]
        assert codec.decode(np.array(ids, "i8")) == codec.library.decode(ids), ids


def test_difference_raises(path):
    codec = sentence_pieces.PieceCodec(path)
    codec.ranks = {piece: -rank for piece, rank in codec.ranks.items()}  # deliberately wrong: the worst score first
    with pytest.raises(ValueError, match="differ"):
        codec.encode(["oferoresin enerteen thouedat blendsh"])


def test_documents_keep_their_text(spark, path):
    texts = [None, "", " ", "two  words\n", "same", "same", "long " * 30_000, "é▁x"]
    rows = [(i if i != 4 else None, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, decoded string").repartition(2)
    got = {(r["doc_id"], r["decoded"]): r for r in sentence_pieces.encode_documents(docs, path).collect()}
    assert set(got) == {(i, (t or "").replace("▁", " ")) for i, t, *_ in rows}
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in got.values()) and got[0, ""]["n_tokens"] == got[1, ""]["n_tokens"] == 2
    assert sentence_pieces.encode_documents(docs.limit(0), path).collect() == []
