"""Lines that many documents share, such as menus and notices, taken out of all of them."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import ship_package

from .common import attach_groups, digest128, documents, saved

#: A line goes if this many documents have it.
MIN_DOCUMENTS = 10
#: Shorter lines always stay; with 1, only blank ones do.
MIN_CHARS = 1
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: without ASCII white space at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Where lines stand that at least ``min_documents`` documents have: (document, position), positions from 0.

    ``docs`` holds (document, text).  A document counts once for a line, however often it repeats it.
    """
    lines = docs.select("document", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).filter(F.char_length("line") >= min_chars)
    lines = saved(lines.select("document", "position", digest128("line").alias("line")), "lines")
    counts = lines.select("line", "document").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
    common = saved(counts.filter(F.col("documents") >= min_documents), "lines-common")
    return attach_groups(lines, common, "line", "documents").select("document", "position")


def _without(text: pa.Array, positions: pa.Array) -> pa.Array:
    """Each text without the lines at ``positions`` (null: none), and how many lines it had and lost."""
    lines = pc.split_pattern(text.cast(pa.string()), "\n")
    offsets, keep = lines.offsets.to_numpy(), np.ones(len(lines.values), bool)
    keep[offsets[pc.list_parent_indices(positions).to_numpy()] + pc.list_flatten(positions).to_numpy()] = False
    after = np.append(0, np.cumsum(keep, dtype=np.int32))[offsets].astype(np.int32)
    kept = pa.ListArray.from_arrays(after, lines.values.filter(pa.array(keep)))
    n, left = np.diff(offsets).astype(np.int64), np.diff(after)
    return pa.StructArray.from_arrays([pc.binary_join(kept, "\n"), pa.array(n), pa.array(n - left)], ["text", "n_lines", "n_dropped"])


def cut_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(row, text, n_lines, n_dropped): every row of ``docs`` and its text without the lines that many documents share.

    Lines end at ``\\n`` only; what stays is joined by it again.  Null counts as an empty text, and an
    empty text as one blank line.  Rows with the same doc_id and text are one document and get the same
    result; so are rows without a doc_id whose texts are equal.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"), digest128("doc_id", text).alias("document"))
    cuts = common_lines(docs.select("document", "text"), min_documents, min_chars)
    cuts = cuts.groupBy("document").agg(F.collect_set("position").alias("positions"))
    without = F.arrow_udf(_without, "text string, n_lines long, n_dropped long")
    return docs.join(cuts, "document", "left").select("row", without("text", "positions").alias("cut")).select("row", "cut.*")


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the same rows and columns, texts cut as in :func:`cut_lines`."""
    cut = cut_lines(docs, min_documents, min_chars)
    return cut.select(*[F.col("text") if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps: (doc_id, n_lines, n_dropped, kept_sha256)."""
    cut = cut_lines(documents(spark, folder).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
