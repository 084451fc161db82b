"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import scratch_table_path
from gridwarp.tables import read_table

#: Text bytes that one numpy step works on; bounds the memory of a task whatever the batch or document sizes are.
SLICE_BYTES = 1 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps start from those files, so neither a lost executor nor a second use repeats the work before them.
    """
    path = scratch_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def digest128(*columns: Column | str) -> Column:
    """A 128-bit hash of the columns as a pair of longs; unlike with 64 bits, no two of some trillion values will share one."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def remainder(doc_id: Column | str, n: int) -> Column:
    """crc32 of the id's decimal text modulo ``n``: a split of documents that no table order can change."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % n


def labelled_sample(docs: DataFrame, marks: DataFrame, label: str, bound: int, split: int, held_out: int) -> DataFrame:
    """About ``bound`` labelled documents at most, as (label, text), without those held out.

    Documents are chosen by a hash of their id, so the sample does not depend on partitions.
    ``held_out`` is the remainder (see :func:`remainder`) that stays out of training.
    """
    rows = marks.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (remainder("doc_id", split) != held_out))
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, bound / max(1, rows.count()))
    rows = rows.filter(F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(rows, "doc_id").select("label", F.coalesce("text", F.lit("")).alias("text"))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, hot: int = 500) -> DataFrame:
    """Inner join of ``rows`` to one row per group, when a few groups may hold most rows.

    The ``hot`` largest groups are broadcast (a fixed number of narrow rows), so their rows stay where
    they are.  Any other group then holds under 1/``hot`` of all rows and can be shuffled by its key.
    ``groups`` is used twice and must give the same rows each time.
    """
    largest = groups.orderBy(F.desc(size), key).limit(hot)
    rest = groups.join(F.broadcast(largest.select(key)), key, "left_anti")
    cold = rows.join(F.broadcast(largest.select(key)), key, "left_anti").join(rest, key)
    return rows.join(F.broadcast(largest), key).unionByName(cold)


def finite_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds neither null nor non-finite entries."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col(column).isNotNull() & finite)


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """Elementwise sum of arrays of ``size`` numbers that tasks give as rows (slot, value).

    Each task adds up its own rows first, so the shuffle carries ``size`` rows a task and the driver takes ``size`` numbers.
    """
    found = parts.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, found.column("value").type.to_pandas_dtype())
    out[found.column("slot").to_numpy()] = found.column("value").to_numpy()
    return out


def as_slots(values: np.ndarray) -> pa.RecordBatch:
    """One task's array as the rows that :func:`summed` adds up."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values.ravel())], ["slot", "value"])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column without nulls, all lists ``width`` long, as rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), width)


@dataclass
class Texts:
    """Some whole texts of a batch: their rows, their UTF-8 bytes one after the other, and where each begins and ends."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def raw(self) -> list[bytes]:
        return [self.data[a:b].tobytes() for a, b in zip(self.starts.tolist(), self.ends.tolist())]

    def owner(self) -> np.ndarray:
        """For each byte, the number of its text."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.ends - self.starts)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column (null: empty) in runs of about ``size`` bytes, or a single longer text."""
    if not len(column):
        return
    column = pc.fill_null(pc.cast(column, pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        base = offsets[at]
        yield Texts(at, data[base : offsets[to]], offsets[at:to] - base, offsets[at + 1 : to + 1] - base)
        at = to
