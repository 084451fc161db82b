"""A corpus for language-model training, from raw documents to token counts.

Toxic documents go first, then exact copies, then near copies; what is left is mixed to target
weights and encoded.  Each stage takes (spark, docs, folder) and works on all rows it is given;
``folder`` holds the labels that the toxicity model learns from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridwarp.llm import bpe, exact_dedup, mixing, simhash, toxicity
from gridwarp.llm.common import documents, labels, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.reject(docs, toxicity.fit(docs, labels(spark, folder)))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs, mixing.source_tree(), mixing.WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.token_digests(docs, bpe.read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each one's result is written before the next begins."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
