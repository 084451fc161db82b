"""Exact duplicates found by progressive refinement: length, then a hash of the beginning, then the full digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import attach_groups, documents, saved

#: Characters of the normalised text that the second refinement hashes.
PREFIX_CHARS = 256


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty.

    Single spaces already have that form, so the pattern leaves them alone.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_digest(text: Column | str) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def duplicate_rows(docs: DataFrame) -> DataFrame:
    """Documents whose normalised text occurs more than once: (doc_id, keep_id, group_size).

    The first pass gives each document two short keys, length and prefix hash.  Only groups that
    share both go on, and only their texts are hashed in full.  ``keep_id`` is the group's smallest
    doc_id.  Rows without a doc_id are left out; a repeated row counts as a copy of itself.
    An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    text = normalised("text")
    short = saved(
        docs.select("doc_id", F.struct(F.length(text).alias("n"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("h")).alias("short")),
        "dedup-short",
    )
    # A length that one document has alone is a group of one here too: one aggregation refines by both keys.
    alike = short.groupBy("short").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    survivors = attach_groups(short, alike, "short", "n").select("doc_id").distinct()
    full = saved(docs.join(survivors, "doc_id", "left_semi").select("doc_id", text_digest("text").alias("digest")), "dedup-full")
    groups = full.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return attach_groups(full, groups, "digest", "group_size").select("doc_id", "keep_id", "group_size")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest doc_id; all columns stay.

    Rows that repeat a kept doc_id and its text count as copies of it.  Rows without a doc_id stay.
    """
    found = saved(duplicate_rows(docs), "dedup-found")
    gone = found.filter("doc_id <> keep_id").select("doc_id").distinct()
    repeated = found.filter("doc_id = keep_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(gone.unionByName(repeated), "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text: (doc_id, keep_id, group_size, kept, text_sha256)."""
    docs = documents(spark, folder)
    found = duplicate_rows(docs).dropDuplicates(["doc_id"])
    return (
        docs.select("doc_id", text_digest("text").alias("text_sha256"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )
