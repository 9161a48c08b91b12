"""Periodic runs against brute force over all periods, on made-up word sequences."""

import random

import pytest

from pulseframe.llm import periodic_runs


def all_runs(words, least):
    """Every stretch of least period q that no neighbour extends, of ``least`` words and two periods or more."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            # A multiple of a run's period covers the same stretch again.
            if j > i and length >= max(least, 2 * q) and not any(s <= i and s + n >= i + length for s, n, _ in found):
                found[i, length, q] = True
            i = max(j, i + 1) if j == i else j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    rng = random.Random(least)
    for _ in range(700):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.6 and len(words) > 4:
            start, period = rng.randrange(len(words) // 2), rng.randint(1, len(words) // 3)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        assert [tuple(r) for r in periodic_runs.word_runs(words, least).tolist()] == all_runs(words, least), words


def test_documents(spark):
    loop = "one two three " * 6
    texts = [None, "", " \n ", "plain words only", f"start {loop}end", f"start {loop}end", "x " * 40_000,
             f"{loop} " + " ".join(map(str, range(50))) + " b" * 12]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string, collapsed string")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.collapse_runs(docs.repartition(3)).collect()}
    assert got[0] == got[1] == got[2] == ([], "")
    assert got[3] == ([], "plain words only")
    assert got[4] == got[5] == ([(1, 18, 3)], "start one two three end")
    assert got[6] == ([(0, 40_000, 1)], "x")
    assert got[7] == ([(0, 18, 3), (68, 12, 1)], "one two three " + " ".join(map(str, range(50))) + " b")
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
