"""Mix documents so that domains reach target shares of all words.

A classifier learned from a labelled table gives every document soft
membership in the domains.  Projected-gradient least squares then fits one
rate per document, so that the expected words per domain match the targets.
Everything runs as DataFrame expressions; the driver sees one number per
domain and round, and the classifier's table, whose size is fixed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.tables import read_table, saved

BUCKETS = 4096
SAMPLE = 1000
SHARPNESS = 8.0
ROUNDS = 15
TOLERANCE = 1e-4


def _words(text: str = "text") -> Column:
    """Buckets of the lower-case words of a text; blanks between words give none."""
    spaced = F.translate(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), "\n\t\r", "   ")
    return F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""),
                       lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> list[list[float]]:
    """Log probability of every word bucket per domain, from the texts of ``labelled(doc_id, domain)``.

    At most SAMPLE different texts of each domain serve, chosen by a hash:
    first without their texts, which only a last scan fetches.  Rows with
    other domains are ignored; a domain without rows gets even weights.
    """
    own, key = F.col("doc_id").cast("bigint"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    keyed = saved(docs.select(own.alias("doc_id"), key.alias("key")).join(labelled.filter(F.col("domain").isin(domains)).select(
        own.alias("doc_id"), "domain"), "doc_id").groupBy("domain", "key").agg(F.min("doc_id").alias("id")), "mixing-labelled")
    chosen = reduce(DataFrame.unionByName, (keyed.filter(F.col("domain") == d).orderBy("key").limit(SAMPLE) for d in domains))
    chosen = saved(chosen.coalesce(1), "mixing-chosen")
    rows = docs.select(own.alias("id"), key.alias("key"), "text").join(F.broadcast(chosen), ["id", "key"]).dropDuplicates(["domain", "key"])
    counts = rows.select("domain", F.explode(_words()).alias("bucket")).groupBy("domain", "bucket").count().collect()
    table = {d: [0.5] * BUCKETS for d in domains}
    for r in counts:
        table[r["domain"]][r["bucket"]] += r["count"]
    return [[math.log(x / sum(row)) for x in row] for row in (table[d] for d in domains)]


def memberships(docs: DataFrame, domains: list[str], weights: list[list[float]], *kept: Column) -> DataFrame:
    """``doc_id``, the columns ``kept``, ``words`` and ``p``, the document's probability of each domain.

    The evidence is averaged over the words, so that a text that mixes
    domains belongs to each in part.  Texts without words belong to all
    domains alike.
    """
    table = F.from_json(F.lit(json.dumps([[round(x, 5) for x in row] for row in weights])), "array<array<double>>")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct(*kept).alias("_kept"), _words().alias("_w"))

    def evidence(row: Column) -> Column:
        return F.aggregate("_w", F.lit(0.0), lambda total, w: total + F.get(row, w))

    sums = [evidence(F.get(table, F.lit(k))) for k in range(len(domains))]
    scaled = rows.select("doc_id", "_kept", F.size("_w").cast("bigint").alias("words"), F.array(*sums).alias("_s"))
    mean = scaled.withColumn("_s", F.transform("_s", lambda x: SHARPNESS * x / F.greatest(F.col("words"), F.lit(1))))
    odds = mean.withColumn("_s", F.transform("_s", lambda x: F.exp(x - F.array_max("_s"))))
    return odds.select("doc_id", "_kept.*", "words", F.transform(
        "_s", lambda x: x / F.aggregate("_s", F.lit(0.0), lambda a, b: a + b)).alias("p"))


def fit_rates(members: DataFrame, shares: list[float], least: float = 0.0, growth: float = 1.0) -> Column:
    """The rate of each row of ``members(words, p)``, as an expression over its columns.

    Minimises the squared distance of the domains' expected words from
    ``shares`` of all words times ``growth``, each scaled by the domain's
    present size, over rates from ``least`` up.  The gradient is the same
    for all documents but for their memberships, so a round needs one
    aggregate and no stored rates.
    """
    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("words") * rate * F.get("p", F.lit(k))) for k in range(len(shares))]
        return [x or 0.0 for x in members.agg(*(s.alias(f"t{k}") for k, s in enumerate(sums))).first()]

    rate = F.lit(1.0)
    have = totals(rate)
    reachable = sum(s for s, h in zip(shares, have) if h > 0)
    if not reachable:
        return rate
    want = [growth * sum(have) * s / reachable if h > 0 else 0.0 for s, h in zip(shares, have)]
    size, now = have, have
    for _ in range(ROUNDS):
        if all(abs(n - w) <= TOLERANCE * sum(want) for n, w in zip(now, want)):
            break
        step = [(n - w) / s if s > 0 else 0.0 for n, w, s in zip(now, want, size)]
        slope = reduce(lambda a, b: a + b, (F.lit(c) * F.get("p", F.lit(k)) for k, c in enumerate(step)))
        rate = F.greatest(F.lit(least), rate - slope)
        now = totals(rate)
    return rate


def _mixed(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float, growth: float | None, *kept: Column) -> DataFrame:
    domains = list(targets)
    shares = [targets[d] / sum(targets.values()) for d in domains]
    members = saved(memberships(docs, domains, fit_domains(docs, labelled, domains), *kept), "mixing-members")
    if growth is None:
        sizes = members.agg(*(F.sum(F.col("words") * F.get("p", F.lit(k))) for k in range(len(domains)))).first()
        growth = max([1.0] + [(x or 0.0) / s / sum(y or 0.0 for y in sizes) for x, s in zip(sizes, shares) if s and x])
    drawn = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit("copies")), F.lit(1 << 20)) / F.lit(1 << 20)
    return members.withColumn("rate", fit_rates(members, shares, least, growth)).withColumn(
        "copies", F.floor(F.col("rate") + drawn).cast("int"))


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0,
        growth: float | None = 1.0) -> DataFrame:
    """Membership and rate per row of ``docs(doc_id, text, source)``; ``targets`` maps domains to their share of words.

    ``labelled(doc_id, domain)`` names the documents to learn from.
    Columns: doc_id, source, words, p (in the order of ``targets``), rate,
    and copies, the whole number that a hash of the id draws around the
    rate.  ``growth`` None chooses the smallest total at which no domain
    shrinks.  Null and empty texts have no words and do not count towards
    any total.  Repeated rows are rated each; those of one text alike.
    """
    return _mixed(docs, labelled, targets, least, growth, F.col("source").cast("string").alias("source"))


def repeat_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0,
                     growth: float | None = 1.0) -> DataFrame:
    """Each row of ``docs`` as often as ``mix`` says, with all its columns.

    The rows are written once, next to their memberships, and repeated where
    they lie.  An empty table stays empty.
    """
    mixed = _mixed(docs, labelled, targets, least, growth, F.struct(*docs.columns).alias("row"))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled table: documents that reviewers have seen, with their language as domain.

    Documents without an id or a language label nothing; repeated labels count once.
    """
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def report_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Rates of all documents for fixed language shares."""
    docs = read_table(spark, root, "documents")
    mixed = mix(docs, language_labels(docs, read_table(spark, root, "labels")), LANGUAGE_SHARES)
    return mixed.select("doc_id", "source", "words", *(F.get("p", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(LANGUAGE_SHARES)),
                        "rate", "copies")
