"""Toxicity scores from character n-grams: a linear classifier on naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import ship_package

from .common import Texts, documents, labelled_sample, labels, remainder, saved, slices

SIZES = (3, 4, 5)
BUCKET_BITS = 20
#: Labelled documents that training reads at most, about.
TRAINING_ROWS = 20_000
#: Of each label, the n-grams that the classifier weighs: those whose document counts differ most between the labels.
FEATURES = 4096
#: A document counts as toxic from this score on.
THRESHOLD = 0.7
SPLIT, HELD_OUT = 3, 1


@dataclass
class ToxicityModel:
    """Hash buckets of the n-grams that count, the weight of each one's presence, and the intercept."""

    intercept: float
    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))


def ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the number of the text and the bucket of every n-gram of code points, A-Z lower-cased."""
    decoded = [raw.decode("utf-8", "replace") for raw in texts.raw()]
    chars = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) for text in decoded])
    chars = np.where((chars >= 65) & (chars <= 90), chars + 32, chars).astype(np.uint32)
    value = chars
    for n in range(2, max(SIZES) + 1):
        if len(chars) < n:
            return
        value = value[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1 :]
        if n in SIZES:
            inside = owner[: len(value)] == owner[n - 1 :]
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield owner[: len(value)][inside], (mixed >> np.uint32(32 - BUCKET_BITS))[inside]


def present(texts: Texts, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (text, slot) of the n-grams that occur, each once; ``slot`` is -1 for buckets that don't count."""
    size, pairs = int(slot.max(initial=0)) + 1, []
    for owner, bucket in ngrams(texts):
        at = slot[bucket]
        pairs.append(owner[at >= 0].astype(np.int64) * size + at[at >= 0])
    found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return found // size, found % size


def _slots(buckets: np.ndarray) -> np.ndarray:
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    slot[buckets] = np.arange(len(buckets))
    return slot


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, counts = np.arange(1 << BUCKET_BITS), np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for texts in slices(batch.column("text")):
            owner, bucket = present(texts, every)
            for k in (0, 1):
                counts[k] += np.bincount(bucket[label[texts.first + owner] == k], minlength=1 << BUCKET_BITS)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["bucket", "clean", "toxic"])


def _features(buckets: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = _slots(buckets)
        for batch in batches:
            for texts in slices(batch.column("text")):
                owner, at = present(texts, slot)
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(at.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(texts.first, len(texts)), lists], ["label", "present"])

    return run


def fit(docs: DataFrame, marks: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the documents that ``marks`` (doc_id, toxic) labels, about ``max_rows`` at most.

    An n-gram's value is log((p / |p|) / (q / |q|)), where p and q count the toxic and the clean
    documents that hold it, plus one; logistic regression then weighs these values.  Without rows
    of both labels the model gives every document the same score.
    """
    ship_package(docs.sparkSession)
    sample = saved(labelled_sample(docs, marks, "toxic", max_rows, SPLIT, HELD_OUT), "toxicity-sample")
    clean, toxic = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    prior = ToxicityModel(float(np.log((toxic + 1) / (clean + 1))))
    if not clean or not toxic:
        return prior
    counts = saved(
        sample.coalesce(8).mapInArrow(_count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "toxicity-counts",
    )
    all_clean, all_toxic = counts.agg(F.sum(F.col("clean") + 1), F.sum(F.col("toxic") + 1)).first() or (None, None)
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    gap = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) + 1 / (clean + toxic))
    best = counts.filter(F.col("clean") + F.col("toxic") >= 3).orderBy(gap.desc(), "bucket").limit(FEATURES).collect()
    if not best:
        return prior
    buckets = np.array([r.bucket for r in best])
    ratio = np.log([(r.toxic + 1) / all_toxic / ((r.clean + 1) / all_clean) for r in best])
    size = len(best)
    vector = F.udf(lambda at: Vectors.sparse(size, at, ratio[at]), VectorUDT())
    rows = saved(sample.mapInArrow(_features(buckets), "label int, present array<int>"), "toxicity-rows")
    rows = rows.select(F.col("label").cast("double").alias("label"), vector("present").alias("features"))
    model = LogisticRegression(maxIter=50, regParam=1e-3, standardization=False).fit(rows)
    return ToxicityModel(float(model.intercept), buckets, model.coefficients.toArray() * ratio)


def _scores(model: ToxicityModel, column: pa.Array, slot: np.ndarray) -> np.ndarray:
    out = np.zeros(len(column))
    for texts in slices(column):
        owner, at = present(texts, slot) if len(model.buckets) else (np.zeros(0, np.int64),) * 2
        out[texts.first : texts.first + len(texts)] = np.bincount(owner, model.weights[at], len(texts))
    return 1 / (1 + np.exp(-np.clip(out + model.intercept, -500, 500)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row: the chance from 0 to 1 that its text is toxic.

    Null counts as empty, and bytes that are no UTF-8 as one replacement character or more.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        slot = _slots(model.buckets)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch.column("text"), slot))], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, docs.select("doc_id", F.lit(0.0).alias("score")).schema)


def reject(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    ship_package(docs.sparkSession)

    def run(batches):
        slot = _slots(model.buckets)
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column("text"), slot) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from part of the labels: (doc_id, held_out, score, predicted)."""
    docs = documents(spark, folder)
    scored = score(docs, fit(docs, labels(spark, folder)))
    return scored.select("doc_id", (remainder("doc_id", SPLIT) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
