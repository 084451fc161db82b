"""Quality scores from document statistics: gradient-boosted trees on binned values, read out as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import ship_package

from .common import Texts, documents, labelled_sample, labels, remainder, saved, slices

#: Labelled documents that training reads at most, about.
TRAINING_ROWS = 20_000
THRESHOLD = 0.7
SPLIT, HELD_OUT = 4, 2

#: Kinds of bytes whose shares are counted; anything else (mostly parts of non-ASCII letters) is kind 0.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:?'\"()-", b"!", b"#$%&*@^~", b"|/\\<>[]{}=+_`")


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for k, chars in enumerate(KINDS, 1):
        table[list(chars)] = k
    return table


def _word_statistics(text: bytes) -> tuple[float, ...]:
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return n, len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), len(text) / len(lines)


def statistics(texts: Texts) -> np.ndarray:
    """One row of numbers per text: shares of byte kinds, then word and line counts, lengths and repetition."""
    size = len(KINDS) + 1
    kinds = np.bincount(texts.owner() * size + _kind_table()[texts.data], minlength=len(texts) * size).reshape(-1, size)
    return np.hstack([kinds / np.maximum(1, kinds.sum(1, keepdims=True)), [_word_statistics(t) for t in texts.raw()]])


@dataclass
class Trees:
    """Boosted trees as arrays over all nodes; a leaf is its own child, so every row can take the same number of steps."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    depth: int = 0

    def add(self, node, weight: float) -> int:
        """Append a fitted node and all below it; returns its number."""
        at = len(self.feature)
        inner = node.subtreeDepth() > 0
        for column, x in ((self.feature, 0), (self.threshold, 0.0), (self.left, at), (self.right, at), (self.value, weight * node.prediction())):
            column.append(x)
        if inner:
            self.feature[at], self.threshold[at] = node.split().featureIndex(), node.split().threshold()
            self.left[at], self.right[at] = self.add(node.leftChild(), weight), self.add(node.rightChild(), weight)
        return at

    def score(self, x: np.ndarray) -> np.ndarray:
        feature, threshold, left, right, value = map(np.array, (self.feature, self.threshold, self.left, self.right, self.value))
        at, rows = np.tile(np.array(self.roots, np.int64), (len(x), 1)), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
        return 1 / (1 + np.exp(-2 * value[at].sum(1)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            x = statistics(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(texts.first, len(texts)), lists], ["label", "x"])


def fit(docs: DataFrame, marks: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Learn from the documents that ``marks`` (doc_id, quality) labels, about ``max_rows`` at most.

    Without rows of both labels the result is a single leaf that gives every text the same score.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, marks, "quality", max_rows, SPLIT, HELD_OUT)
    rows = saved(sample.mapInArrow(_measure, "label int, x array<double>"), "quality-rows")
    bad, good = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not bad or not good:
        return Trees([0], [0.0], [0], [0], [0.5 * float(np.log((good + 1) / (bad + 1)))], [0])
    model = GBTClassifier(maxIter=20, maxDepth=4, maxBins=64, stepSize=0.3, seed=1).fit(
        rows.select(F.col("label").cast("double").alias("label"), array_to_vector("x").alias("features"))
    )
    trees = Trees(depth=4)
    for tree, weight in zip(model.trees, model.treeWeights):
        trees.roots.append(trees.add(tree._call_java("rootNode"), weight))
    return trees


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, score) for every row: the chance from 0 to 1 that its text is good; null counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(trees.score(statistics(texts)))], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, docs.select("doc_id", F.lit(0.0).alias("score")).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from part of the labels: (doc_id, held_out, score, predicted)."""
    docs = documents(spark, folder)
    scored = score(docs, fit(docs, labels(spark, folder)))
    return scored.select("doc_id", (remainder("doc_id", SPLIT) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
