"""From a crawled corpus to packed training sequences.

Each stage takes ``(spark, docs, root)`` and works on all documents that the
stage before it kept.  Between stages the documents are written and read
back, so a stage can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import mixing, packing, pii, quality_rules, simhash
from pulseframe.llm.tables import read_table, saved


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document at least once, and those of scarce languages repeated until the shares are met."""
    labelled = mixing.language_labels(docs, read_table(spark, root, "labels"))
    return mixing.repeat_documents(docs, labelled, mixing.LANGUAGE_SHARES, least=1.0, growth=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
