"""Removal of long strings that occur more than once anywhere in a corpus.

Two strings can only be equal if the rarest part of both is.  So every start of a string is filed
under the hash of its string's smallest 64-byte part, and only starts under one hash are compared:
equal stretches of text by a digest, the others by a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridwarp.session import ship_package

from .common import Texts, attach_groups, digest128, documents, saved, slices
from .suffixes import packed, repeated_starts

LENGTH = 200
PART = 64
#: Bytes that one suffix array covers, about.
BLOCK_BYTES = 2 << 20
#: Different stretches under one hash beyond which their strings are counted by digest instead: too many for one task.
CROWDED = 4000
#: Low bits of a ranked part that hold its position, enough for the longest string that Spark can hold.
POSITION = np.uint64((1 << 31) - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    value = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return value ^ (value >> np.uint64(29))


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same smallest part: (text, first start, number of starts, hash of the part)."""
    data, span = texts.data, length - PART + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    parts = packed(data)
    for width in (8, 16, 32):
        parts = _mix(parts[:-width], parts[width:])
    parts = parts[: len(data) - PART + 1]
    least, covered = (parts & ~POSITION) | np.arange(len(parts), dtype=np.uint64), 1
    while covered < span:
        step = min(covered, span - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    place, owner = (least & POSITION).astype(np.int64), texts.owner()
    inside = owner[: len(place)] == owner[length - 1 :]
    new = np.append(True, (place[1:] != place[:-1]) | (owner[1 : len(place)] != owner[: len(place) - 1]))
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.append((new | ~inside)[1:], True)) + 1
    ends = ends[np.searchsorted(ends, first, "right")]
    return owner[first].astype(np.int64), first, ends - first, parts[place[first]].view(np.int64)


def _find_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                owner, first, count, part = stretches(texts, length)
                view = memoryview(texts.data)
                digest = np.fromiter((xxh3_64_intdigest(view[a : a + n + length - 1]) for a, n in zip(first.tolist(), count.tolist())), np.uint64, len(first))
                ids = batch.column("document").take(pa.array(owner + texts.first))
                columns = (first - texts.starts[owner], count, part, digest.view(np.int64))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["document", "start", "count", "part", "digest"])

    return run


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return list(zip(starts[cuts].tolist(), np.diff(np.append(cuts, len(starts))).tolist()))


def _compare(length: int):
    def run(table: pa.Table) -> pa.Table:
        found = repeated_starts(table.column("bytes").to_pylist(), length)
        keep = [k for k, starts in enumerate(found) if len(starts)]
        out = table.select(["part", "digest"]).take(pa.array(keep, pa.int64()))
        runs = pa.array([[{"start": a, "count": n} for a, n in _runs(found[k])] for k in keep], pa.list_(pa.struct({"start": pa.int64(), "count": pa.int64()})))
        return out.append_column("runs", runs)

    return run


def _string_digests(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column("bytes").to_pylist()):
                n, view = len(text) - length + 1, memoryview(text)
                string = np.fromiter((xxh3_64_intdigest(view[a : a + length]) for a in range(n)), np.uint64, n).view(np.int64)
                columns = [pa.array(np.full(n, batch.column(c)[k].as_py())) for c in ("part", "digest")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(n)), pa.array(string)], ["part", "digest", "at", "string"])

    return run


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where texts repeat: (document, start, count) for runs of starts whose strings start elsewhere too.

    ``docs`` holds (document, text), the first a pair of longs; rows that share it must share the text.
    """
    ship_package(docs.sparkSession)
    rows = saved(docs.mapInArrow(_find_stretches(length), "document struct<a: long, b: long>, start long, count long, part long, digest long"), "stretches")
    shared = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = saved(attach_groups(rows, shared, "part", "n").drop("n"), "stretches-shared")
    kinds = saved(rows.groupBy("part", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("document", "start", "count")).alias("one")), "stretch-kinds")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("one.count").alias("count")))
    copied = kinds.filter("copies > 1").select("part", "digest", "copies", whole.alias("runs"))

    # One example of each different stretch under a hash is fetched from its document and compared with the others.
    mixed = saved(kinds.groupBy("part").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1"), "stretch-mixed")
    wanted = attach_groups(kinds, mixed, "part", "kinds").groupBy("one.document").agg(F.collect_list(F.struct("part", "digest", "kinds", "one.start", "one.count")).alias("wanted"))
    cut = F.transform("wanted", lambda w: F.struct(w.part.alias("part"), w.digest.alias("digest"), w.kinds.alias("kinds"), F.substring(F.col("bytes"), (w.start + 1).cast("int"), (w["count"] + length - 1).cast("int")).alias("bytes")))
    texts = docs.select("document", F.col("text").cast("binary").alias("bytes")).join(wanted, "document")
    examples = saved(texts.select(F.inline(cut)), "stretch-examples")
    size = examples.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    block = F.pmod(F.xxhash64("part"), F.lit(1 + size // BLOCK_BYTES))
    runs = "part long, digest long, runs array<struct<start: long, count: long>>"
    sparse = examples.filter(F.col("kinds") <= CROWDED).select("part", "digest", "bytes", block.alias("block")).groupBy("block").applyInArrow(_compare(length), runs)
    strings = examples.filter(F.col("kinds") > CROWDED).mapInArrow(_string_digests(length), "part long, digest long, at long, string long")
    strings = saved(strings.select("part", "digest", "at", F.struct("part", "string").alias("string")), "strings")
    repeated = saved(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "strings-repeated")
    run = F.struct(F.col("at").alias("start"), F.lit(1).cast("long").alias("count"))
    crowded = attach_groups(strings, repeated, "string", "n").groupBy("part", "digest").agg(F.collect_list(run).alias("runs"))

    single = kinds.filter("copies = 1").select("part", "digest", "copies")
    partly = single.join(sparse.unionByName(crowded), ["part", "digest"])
    found = saved(copied.unionByName(partly).select(F.struct("part", "digest").alias("kind"), "copies", "runs"), "stretch-runs")
    placed = attach_groups(rows.select("document", F.col("start").alias("base"), F.struct("part", "digest").alias("kind")), found, "kind", "copies")
    return placed.select("document", "base", F.inline("runs")).select("document", (F.col("base") + F.col("start")).alias("start"), "count")


def _cut(text: bytes, runs: list[dict], length: int) -> tuple[int, int, bytes]:
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, [r["start"] for r in runs], 1)
    np.add.at(edges, [r["start"] + r["count"] + length - 1 for r in runs], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame, length: int = LENGTH, digest: bool = False) -> DataFrame:
    """Every document without the bytes that repeated strings of ``length`` bytes cover.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept), where ``kept`` holds the remaining bytes, or
    their SHA-256 in hexadecimal with ``digest``.  All copies of a string go, the first one too.  Null
    texts count as empty, and strings never reach over the end of a document.  Every row is a document:
    rows that repeat another one are copies of it, and those without a doc_id, or with one that other
    texts have too, are treated like all others.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), digest128("doc_id", text).alias("document"))
    runs = repeated_runs(docs.select("document", "text"), length).groupBy("document").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                text = text.encode()
                removed, spans, kept = _cut(text, cuts, length) if cuts else (0, 0, text)
                out.append((len(text), removed, spans, sha256(kept).hexdigest() if digest else kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*out))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = "string" if digest else "binary"
    return docs.join(runs, "document", "left").mapInArrow(run, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {kind}")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    return remove_repeats(documents(spark, folder), digest=True).withColumnRenamed("kept", "kept_sha256")
