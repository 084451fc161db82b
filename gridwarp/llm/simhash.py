"""Near duplicates by SimHash: 64-bit fingerprints, linked when few bits differ, grouped into components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridwarp.session import ship_package

from .common import Texts, attach_groups, documents, saved, slices
from .graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one candidate bucket that are compared in one piece; larger buckets are split into pairs of pieces.
BLOCK = 8192


def _hashes(text: bytes, words: int) -> np.ndarray:
    tokens = text.lower().split()
    if len(tokens) <= words:
        shingles, n = [b" ".join(tokens)] if tokens else [], min(1, len(tokens))
    else:
        shingles, n = map(b" ".join, zip(*(tokens[k:] for k in range(words)))), len(tokens) - words + 1
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)


def simhash(texts: Texts, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Per text the 64 bits that are set in over half the hashes of its word shingles; zero without words."""
    out = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts.raw()):
        hashes, ones = _hashes(text, words), np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
        out[k] = np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype(np.uint64).view(np.int64)
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row; null texts count as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(simhash(texts, words))], ["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def ring_keys(max_bits: int) -> list:
    """Bucket keys such that any two fingerprints within ``max_bits`` bits share at least one.

    The 64 bits form a ring of ``max_bits`` + 1 segments.  If at most ``max_bits`` bits differ, some
    segment starts a chain in which every first k segments hold at most their share of the
    differences, k * max_bits / (max_bits + 1).  So that segment is equal, and the next one differs in
    one bit at most, which leaves one of its halves equal.  A key is the equal segment with one such half.
    """
    cuts = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    segments = list(zip(cuts, cuts[1:]))
    bits = lambda a, b: F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) if b - a < 64 else F.col("fingerprint")
    keys = []
    for k, (a, b) in enumerate(segments):
        c, d = segments[(k + 1) % len(segments)]
        for half, (x, y) in enumerate(((c, (c + d) // 2), ((c + d) // 2, d))):
            keys.append(F.struct(F.lit(2 * k + half).alias("chain"), bits(a, b).alias("first"), bits(x, y).alias("second")))
    return keys


def chain_budgets(start: int, max_bits: int) -> list[tuple[np.uint64, int]]:
    """For growing chains of segments from ``start`` on: the bits they cover and how many of these may differ.

    The last chain is the whole ring, so its budget is ``max_bits``.  The first segment is equal
    within a bucket, so chains begin with two.
    """
    n = max_bits + 1
    cuts = [64 * k // n for k in range(n + 1)]
    masks = [(1 << cuts[k % n + 1]) - (1 << cuts[k % n]) for k in range(start, start + n)]
    return [(np.uint64(sum(masks[:k])), k * max_bits // n) for k in range(min(2, n), n + 1)]


def spanning_links(values: np.ndarray, start: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints whose chain from segment ``start`` keeps all budgets, just enough to connect what all such links connect.

    Each longer chain is only measured for fingerprints that kept the budgets before it.
    """
    budgets = chain_budgets(start, max_bits)
    left, heads, tails = values.view(np.uint64), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at, near = queue.pop(), slice(None)
            for mask, budget in budgets:
                kept = np.flatnonzero(np.bitwise_count((left[near] ^ at) & mask) <= budget)
                near = kept if isinstance(near, slice) else near[kept]
            if len(near):
                found, left = left[near], np.delete(left, near)
                heads.append(np.full(len(found), at))
                tails.append(found)
                queue.extend(found)
    joined = lambda parts: np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return joined(heads), joined(tails)


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Any two such fingerprints have a segment whose chain keeps all budgets, and meet in a bucket of it.
    Buckets beyond ``BLOCK`` fingerprints are cut into pieces and every two pieces compared in a
    group of their own, so no group outgrows a task and no link is lost.
    """
    ship_package(distinct.sparkSession)
    keyed = saved(distinct.select("fingerprint", F.explode(F.array(*ring_keys(max_bits))).alias("key")), "simhash-keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    pieces = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    other = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))
    rows = attach_groups(keyed, shared, "key", "n").select("key", "fingerprint", own.alias("own"), other.alias("other"))
    groups = rows.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(F.collect_set("fingerprint").alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, members in zip(batch.column("start").to_pylist(), batch.column("members")):
                a, b = spanning_links(members.values.to_numpy(), start, max_bits)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return groups.filter(F.size("members") > 1).select(F.shiftright("key.chain", 1).alias("start"), "members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its group of near duplicates: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links reach.  Equal fingerprints are one node, so
    large groups of copies cost one comparison.  Texts without words share the fingerprint zero.
    """
    rows = saved(fingerprints(docs, words), "simhash-rows")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "simhash-distinct")
    roots = components(links(distinct, max_bits))
    nodes = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    nodes = saved(nodes.withColumn("root", F.coalesce("root", "fingerprint")), "simhash-nodes")
    smallest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("parts"))
    classes = saved(attach_groups(nodes, smallest, "root", "parts").select("fingerprint", "component_id", "n"), "simhash-classes")
    return attach_groups(rows, classes, "fingerprint", "n").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; all columns stay.

    All rows that share a kept doc_id stay, and so do rows without one.
    """
    gone = near_duplicates(docs, words, max_bits).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash as 16 hex digits, and its group: (doc_id, fingerprint, component_id)."""
    found = near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
