"""Corpus operators against brute force, round trips and held-out rows, on small made-up tables with odd rows."""

import collections
import hashlib
import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulseframe.llm import (embedding_links, mixing, packing, pii, quality_model, quality_rules, repeats, sharding, simhash,
                            tables, tagger, warc)
from pulseframe.llm.components import connected_components
from pulseframe.store import TableStore

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bytes string, count string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, and null, empty, wordless, repeated and long ones."""
    rng = random.Random(3)
    base = [words(rng, 80) for _ in range(20)]
    shared = words(rng, 60)
    near = [" ".join([*base[0].split()[:79], str(k)]) for k in range(5)]
    passages = [f"{words(rng, 30)}\n{shared}\n{words(rng, 30)}" for _ in range(6)]
    odd = [None, "", " \n\t ", "é", "aaaa " * 300, "x" * 3000, words(rng, 20_000), base[1], base[1]]
    return base + near + passages + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"host{i % 2}" if i % 7 else None, len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id " * 60, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (4, 3), (10, 11), (5, 5), (None, 7), (2, 1)], "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (10, 10), (11, 10)}


@pytest.mark.parametrize("limit", [4096, 1])
def test_close_fingerprints(spark, limit):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 40, "u8")
    prints = np.unique(np.concatenate([seeds] + [seeds ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b))
                                                 for a, b in rng.integers(0, 63, (12, 2))]))
    table = spark.createDataFrame([(int(x),) for x in prints.view("i8")], "fingerprint bigint")
    found = connected_components(simhash.close_fingerprints(table, 3, bucket_limit=limit)).collect()
    group = {r.node: r.component for r in found}
    for x in prints:
        for y in prints[np.bitwise_count(prints ^ x) <= 3]:
            if x != y:
                assert group[int(x.view("i8"))] == group[int(y.view("i8"))]


def test_near_duplicates_keep_one(docs, empty):
    found = simhash.near_duplicates(docs, 3, 3).collect()
    assert len(found) == docs.count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {31}
    kept = simhash.keep_one_per_group(docs, 3, 3)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) == len({r.component_id for r in found})
    assert simhash.near_duplicates(empty, 3, 3).count() == 0


def test_packing_round_trip(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = sorted(packing.pack(docs, path, length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for p in pieces:  # no gap and no overlap
        assert p.sequence_id * 64 + p.offset == at and p.offset + p.length <= 64 and len(p.ids) == 4 * p.length
        at += p.length
    for i in (0, 31, 32, 35, 36, 37):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
    assert packing.pack(empty, path).count() == 0


def test_sharding(spark, docs, empty):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shards-"))
    rows = sharding.shard_documents(docs, 4, store, slots=64).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    before = {r.virtual_slot: r.shard for r in store.read("slot_map").collect()}
    sharding.shard_documents(docs, 5, store, slots=64)
    after = {r.virtual_slot: r.shard for r in store.read("slot_map").collect()}
    assert store.current_version("slot_map") == 2 and before != after
    assert sharding.shard_documents(empty, 4, store).count() == 0
    sizes = np.random.default_rng(0).integers(1, 100, 500).astype(float)
    load = np.bincount(sharding.rebalance(np.zeros(500, int), sizes, 7), sizes)
    assert load.max() - load.min() <= 2


def test_quality_rules(spark, docs, empty):
    rng = random.Random(5)
    menu = words(rng, 12)
    rows = [(i, f"{menu} {i}\n{words(rng, 80)}" if i % 2 else "\n".join([f"{menu} {i}"] * 6), "en", "h", 0, "", "") for i in range(60)]
    site = spark.createDataFrame(rows, SCHEMA)
    limits = quality_rules.LineLimits(min_documents=5)
    judged = {r.doc_id: r for r in quality_rules.judge(site, limits).collect()}
    assert all(judged[i].kept == bool(i % 2) for i in range(60))
    cleaned = quality_rules.clean_documents(site, limits)
    assert cleaned.columns == site.columns and cleaned.filter(F.col("text").contains(menu)).count() == 0 and cleaned.count() == 30
    assert quality_rules.judge(docs).count() == docs.count() and quality_rules.judge(empty).count() == 0
    assert quality_rules.repeated_words(b"a b c d a b c".split()) == 6 and quality_rules.repeated_words(b"a a a a".split()) == 4


def test_one_of_many_edited_copies_survives(spark):
    rng = random.Random(7)
    page = [words(rng, 30).split() for _ in range(9)]
    rows = []
    for i in range(30):  # made-up copies with one word replaced
        lines = [list(x) for x in page]
        lines[i % 9][rng.randrange(30)] = words(rng, 1) + "xyz"[i % 3]
        rows.append((i, "\n".join(map(" ".join, lines)), "en", "h", 0, "", ""))
    site = spark.createDataFrame(rows, SCHEMA)
    cleaned = corpus_pipeline.apply_quality_rules(spark, site, "")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()}
    assert 0 in left and all(text == rows[i][1] for i, text in left.items())


def test_quality_model_on_held_out_rows(spark, docs, empty):
    rng = random.Random(9)
    rows = [(i, words(rng, 60) if i % 2 else words(rng, 60).upper(), "en", "h", 0, "", "") for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    found = quality_model.classify(spark.createDataFrame(rows, SCHEMA), labels).filter("held_out").collect()
    assert len(found) > 30 and all(r.predicted == r.doc_id % 2 for r in found)
    scores = quality_model.classify(docs, labels.limit(0)).collect()  # nothing to learn from
    assert len(scores) == docs.count() and {r.score for r in scores} == {0.5}
    assert quality_model.classify(empty, labels).count() == 0


def test_tagger_gradients():
    rng = np.random.default_rng(0)
    model = {k: v.astype("f8") for k, v in tagger.new_model(5, hidden=4).items()}
    codes, tags = rng.integers(0, 98, (3, 7)).astype("u1"), rng.integers(0, 5, (3, 7))
    _, grads = tagger.gradients(model, codes, tags)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        ends = []
        for step in (0.01, -0.02):
            model[name][at] += step
            ends.append(tagger.gradients(model, codes, tags)[0])
        model[name][at] += 0.01
        assert grad[at] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=1e-3, abs=1e-5)


def test_personal_data(spark, docs, empty):
    # Made-up addresses and numbers.
    text = "é a.b@c.example.org, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or 4111111111111112, +1 (555) 010-9999 @ x@y"
    cut = [text[a:b] for _, a, b in pii.pattern_spans(text)]
    assert cut == ["a.b@c.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    rows = docs.limit(5).unionByName(docs.limit(1).withColumn("text", F.lit(text)).withColumn("doc_id", F.lit(99).cast("bigint")))
    model = tagger.new_model(9)
    found = {r.doc_id: r for r in pii.detect(rows, model).collect()}
    base = ",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in pii.pattern_spans(text))
    assert found[99].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and found[99].n_card == 1
    assert set(base.split(",")) <= set(found[99].spans.split(","))
    assert pii.detect(docs, model).count() == docs.count() and pii.detect(empty).count() == 0


def test_masking_takes_one_python_process_per_core(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = ["write to a.b@c.example.org or call +1 (555) 010-9999", "no data here", None, "", "host 10.0.0.255"]
    made = spark.createDataFrame([(i, t, "en", "h", 0, "", "") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    made.write.parquet(f"{tmp_path}/docs")
    masked = pii.mask(spark.read.parquet(f"{tmp_path}/docs"))
    assert masked._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.text for r in masked.collect()} == {
        0: "write to [EMAIL] or call [PHONE]", 1: "no data here", 2: None, 3: "", 4: "host [IP]"}


def test_mixing_meets_targets(spark, docs, empty):
    rng = random.Random(2)
    word = {"a": "alpha beta gamma delta".split(), "b": "eins zwei drei vier".split()}
    rows = [(i, " ".join(rng.choice(word["a" if i % 4 else "b"]) for _ in range(50)), "a" if i % 4 else "b", "h", 0, "", "") for i in range(200)]
    made = spark.createDataFrame(rows, SCHEMA)
    labelled = made.limit(60).select("doc_id", F.col("lang").alias("domain"))
    mixed = mixing.mix(made, labelled, {"a": 0.5, "b": 0.5}).collect()
    total = sum(r.words * r.rate for r in mixed)
    assert sum(r.words * r.rate * r.p[1] for r in mixed) / total == pytest.approx(0.5, abs=1e-3)
    whole = mixing.repeat_documents(made, labelled, {"a": 0.5, "b": 0.5}, least=1.0, growth=None)
    assert whole.columns == made.columns and whole.select("doc_id").distinct().count() == 200
    assert mixing.mix(docs, labelled, {"a": 1, "b": 1}).count() == docs.count()
    assert mixing.mix(empty, labelled.limit(0), {"a": 1, "b": 1}).count() == 0


def test_repeated_texts_leave_room_for_all_domains(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SAMPLE", 3)
    rows = [(k, f"{d} text {k}", d) for d in "ab" for k in range(5)]
    copies = [(10 * i + k, text, d) for k, (_, text, d) in enumerate(rows) for i in range(10)]

    def weights(made):
        table = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(made)], "doc_id bigint, text string, domain string")
        return mixing.fit_domains(table, table.select("doc_id", "domain"), ["a", "b", "c"])

    assert [len(set(w)) > 1 for w in weights(copies)] == [True, True, False]
    assert weights(copies) == weights(rows)


@pytest.mark.parametrize("limit", [1, 16_384])
def test_rows_are_found_in_their_files(spark, monkeypatch, limit):
    monkeypatch.setattr(tables, "BROADCAST_BITMAPS", limit)  # 1 reads the files one by one
    folder = tempfile.mkdtemp(prefix="rows-")
    spark.range(100_000).repartition(3).write.parquet(f"{folder}/t")
    placed = tables.with_place(spark.read.parquet(f"{folder}/t"), "file", "row")
    wanted = placed.filter("id % 7 = 0").select("file", "row")
    assert sorted(r.id for r in tables.rows_at(placed, wanted, "file", "row").collect()) == list(range(0, 100_000, 7))
    assert tables.rows_at(placed, wanted.limit(0), "file", "row").count() == 0


def test_stages_keep_columns_that_clash(spark):
    """Columns named like those that the operators add for themselves."""
    names = ["_own_id", "own_id", "content", "host", "gone", "_base", "_spans", "base", "spans", "file", "row", "_file", "copies", "p", "words",
             "_kept", "_first", "_copies", "_in", "_bits"]
    text = " ".join(f"w{k}" for k in range(80)) + " a.b@c.example.org"
    made = [(i, text.replace("w7", f"v{i}" * 9), "en", "h", 1, *names) for i in range(3)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{n}` string" for n in names))
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    for out in (quality_rules.clean_documents(docs), simhash.keep_one_per_group(docs, 3, 3), pii.mask(docs),
                mixing.repeat_documents(docs, labelled, {"en": 1.0}, least=1.0)):
        assert out.columns == docs.columns and [tuple(r)[5:] for r in out.limit(1).collect()] == [tuple(names)]


def test_no_text_vanishes_with_its_copies(spark):
    """Large groups of edited copies on one host, all made up."""
    rng = random.Random(4)
    lines = [" ".join(words(rng, 9).split()) for _ in range(6)]
    made = []
    for k in range(400):
        edited = [x.split() for x in lines]
        for _ in range(2):
            edited[rng.randrange(6)][rng.randrange(9)] = f"edit{'x' * (k % 90)}{rng.randrange(10**6)}"
        made.append((k + 1, "\n".join(map(" ".join, edited)), "en", "host", 0, "", ""))
    made.append((0, "\n".join(lines), "en", "host", 0, "", ""))
    kept = {r.doc_id: r.text for r in quality_rules.clean_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    assert kept[0] == "\n".join(lines)


def test_warc_round_trip(spark):
    page = "<p>é</p>" * 30
    rows = [(1, "http://a.example/x y", page), (2, "http://b.example/", page), (3, None, None), (4, "u", ""), (5, "u\r\nv", "short"),
            (6, "u", "short"), (None, "n", page), (7, "u", "z" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(2)
    index = warc.write_archives(pages, "file://" + tempfile.mkdtemp(prefix="warc-"), "2025-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert found[2].refers_to == 1 and found[2].record_type == found[None].record_type == "revisit" and found[2].payload is None
    for i, _, html in rows:
        raw = (html or "").encode()
        assert found[i].payload_bytes == len(raw) and found[i].payload_digest == hashlib.sha256(raw).hexdigest()
        assert found[i].payload is None or bytes(found[i].payload) == raw
    assert warc.read_records(index.filter("page_id = 7")).count() == 1 and warc.read_records(index.limit(0)).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((6, 16))
    made = [(k, (centre[k % 6] + 0.03 * rng.standard_normal(16)).tolist(), k % 2) for k in range(150)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, made[0][1], None), (204, made[0][1], 0),
           (205, [1.0, 2.0], 0), (206, [None] * 16, 0), (207, [], 0)]
    table = spark.createDataFrame(made + odd, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_links.link_embeddings(table, 0.98).collect()}
    usable = [(i, np.array(v, "f4").astype("f8"), y) for i, v, y in made + odd[4:5]]
    for i, v, y in usable:
        near = [j for j, w, z in usable if z == y and j != i and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
        assert found[i].n_links == len(near) and found[i].component_id <= min(near, default=i)
    assert all(found[i].n_links == 0 and found[i].kept for i in (200, 201, 202, 203, 205, 206, 207))
    assert embedding_links.link_embeddings(table.limit(0), 0.98).count() == 0


def test_embedding_groups_that_only_touch(spark):
    """Tight groups whose members all link across, though each has many closer partners in its own group."""
    rng = np.random.default_rng(6)
    made = []
    for _ in range(12):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        for centre in (a, 0.986 * a + (1 - 0.986 ** 2) ** 0.5 * b):
            made += [centre + 0.0002 * rng.standard_normal(64) for _ in range(60)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], "vec_id bigint, embedding array<double>, label int")
    found = embedding_links.link_embeddings(table, 0.98).collect()
    assert all(r.n_links == 119 and r.component_id == r.vec_id // 120 * 120 for r in found)


def test_embedding_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(8)
    a, b = rng.standard_normal((2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.981 * a + (1 - 0.981 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    group = rng.standard_normal(64) + 0.01 * rng.standard_normal((1000, 64))
    made = enumerate(np.concatenate([a, b, group]).tolist())
    table = spark.createDataFrame([(i, v, 0) for i, v in made], "vec_id bigint, embedding array<double>, label int")
    vectors = embedding_links.load_vectors(table, 24).filter("kind is not null")
    ids = {r.node: r.vec_id for r in vectors.select("node", "vec_id").collect()}
    found = {ids[r.node]: r.component for r in embedding_links.find_components(vectors, 0.98).collect()}
    assert sum(i in found and found[i] == found.get(i + 4000) for i in range(4000)) >= 0.995 * 4000
    with pytest.raises(RuntimeError, match="still missing"):
        embedding_links.find_components(vectors, 0.98, embedding_links.Search(orders=1, min_rounds=1, max_rounds=1))


@pytest.mark.parametrize("runs,strings", [(200, 4096), (1, 4096), (200, 64), (1, 7)])
def test_repeats(docs, empty, texts, monkeypatch, runs, strings):
    monkeypatch.setattr(repeats, "SHARD_RUNS", runs)  # 1 deals every anchor over several shards
    monkeypatch.setattr(repeats, "RUN_STRINGS", strings)  # small numbers cut every run
    rows = docs.collect()
    raw = [(r.text or "").encode() for r in rows]
    seen = collections.Counter(b[j:j + 200] for b in raw for j in range(len(b) - 199))
    want = collections.Counter()
    for r, b in zip(rows, raw):
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - 199):
            if seen[b[j:j + 200]] > 1:
                gone[j:j + 200] = True
        want[r.doc_id, len(b), int(gone.sum()), hashlib.sha256(np.frombuffer(b, "u1")[~gone].tobytes()).hexdigest()] += 1
    found = repeats.remove_repeats(docs, 200).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_very_long_periodic_texts_take_little_room(spark):
    # Made-up texts of 3 MB: one letter, a short period, and one that is followed by an end of its own.
    rows = [(1, "a" * 3_000_000), (2, "abc" * 1_000_000), (3, "a" * 3_000_000 + "".join(map(str, range(1000))))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    runs = repeats._runs(table.selectExpr("doc_id as doc", "cast(text as binary) as bytes"), 200)
    assert runs.select("anchor", "digest").distinct().count() < 300
    found = {r.doc_id: (r.n_bytes - r.n_removed, r.n_spans) for r in repeats.remove_repeats(table, 200).collect()}
    assert found == {1: (0, 1), 2: (0, 1), 3: (2890, 1)}


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    rows = [(k, "u", " ".join(str(k * j) for j in range(500))) for k in range(1, 61)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    index = warc.write_archives(pages, "file://" + tempfile.mkdtemp(prefix="warc-"), "2025-01-01T00:00:00Z")
    size = index.agg(F.sum("length")).first()[0]
    monkeypatch.setattr(warc, "TASK_BYTES", size // 5)
    found = warc.read_records(index, with_payload=False).withColumn("task", F.spark_partition_id())
    assert found.count() == 60 and found.select("task").distinct().count() >= 5


def test_embedding_lists_grow_while_links_are_missing(spark):
    """Lists of one neighbour miss links at first; as they grow, the search still finds each group whole."""
    rng = np.random.default_rng(11)
    made = [c + 0.02 * rng.standard_normal(32) for c in rng.standard_normal((40, 32)) for _ in range(25)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], "vec_id bigint, embedding array<double>, label int")
    search = embedding_links.Search(neighbours=1, orders=1, min_rounds=1, max_rounds=8)
    found = embedding_links.link_embeddings(table, 0.98, search).collect()
    assert all(r.n_links == 24 and r.component_id == r.vec_id // 25 * 25 for r in found)


def test_checksum_of_ids_matches(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for r in packing.pack(docs, path).select("ids", F.crc32("ids").alias("c")).limit(5).collect():
        assert zlib.crc32(bytes(r.ids)) == r.c


def test_words_are_learnt_once_whatever_their_case_and_signs():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode(pa.array(["(word) Word, WORD.\tword; word-word", "", "\"Word\""]))
    assert set(tokenizer.known) == {"", "word", "(", ")", ",", ".", ";", "-", '"'}


def test_odd_texts_get_the_ids_of_the_library():
    """Random strings made up for the test: signs, accents apart from their letters, special tokens, several scripts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    rng = random.Random(5)
    pools = ["abXY don't 's'll", "JHTjhtI\u0331\u030c\u0308\u0307.", "aB.,:!?()[]<>|=~`^_-+*/\\\"'#$%&@", "019aZ.,\u0663\u00b2",
             "\u0130I\u0131i.,'\u00df\u0149", "\u00c9\u00e9\u0152\u00d7\u00f7\u00aa.,('", "\t\n\r\x0b\x0c \x1c\x85\u00a0\u2028a.B",
             "\u03a3\u03c3\u0416;.'`\u212a", "\u4e2d\u3002\ud55c\u304b\u3099", "\x00\x01 a", "\U0001f600\u200d\u0338<>=.a"]
    ends = [""] * 9 + ["<|endoftext|>a.", "<|EndOfText|>"]
    texts = []
    for _ in range(5000):
        letters = "".join(rng.sample(pools, rng.randint(1, 3))) + " " * rng.choice((0, 4))
        texts.append("".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) + rng.choice(ends))
    found = packing.WordTokenizer(path).encode(pa.array(texts)).to_pylist()
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)
