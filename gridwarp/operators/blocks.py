"""Gathering warped cells into blocks of 256 x 256.

A task first packs the cells it holds for a block into one compressed piece, so a block's cells travel and
wait as a few short byte strings instead of one object each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwarp.session import ship_package

SIDE = 256
PLACE = ["raster_id", "band", "x", "y"]
PIECES = "raster_id string, band int, x int, y int, n int, data binary"


def pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, count: int, dtype: str = "float64") -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


def piece(at: np.ndarray, values: np.ndarray) -> bytes:
    """Cells numbered ``at`` within their block, as one compressed string."""
    # Neighbours differ by 1, which compresses better than their numbers.
    steps = np.diff(at, prepend=0).astype(np.int32)
    return pack(np.concatenate([steps.view(np.uint8), values.view(np.uint8)]))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(PLACE, use_threads=False).aggregate([("i", "list"), ("value", "list")]).combine_chunks()
        sizes, data = [], []
        for at, values in zip(groups["i_list"], groups["value_list"]):
            sizes.append(len(at))
            data.append(piece(at.values.to_numpy(), values.values.to_numpy()))
        if sizes:
            columns = [groups[k].combine_chunks() for k in PLACE]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int32()), pa.array(data, pa.binary())], [*PLACE, "n", "data"])


def gather(cells: DataFrame) -> DataFrame:
    """The cells (raster_id, band, row, col, value) of each block in column x and row y, as a list of ``pieces``."""
    ship_package(cells.sparkSession)
    place = [F.floor(F.col(k) / SIDE).cast("int").alias(name) for k, name in (("col", "x"), ("row", "y"))]
    number = (F.col("row") % SIDE * SIDE + F.col("col") % SIDE).cast("int").alias("i")
    return collected(cells.select("raster_id", "band", *place, number, F.col("value").cast("double").alias("value")).mapInArrow(_pieces, PIECES))


def collected(pieces: DataFrame) -> DataFrame:
    """All ``pieces`` of each block."""
    return pieces.groupBy(*PLACE).agg(F.collect_list(F.struct("n", "data")).alias("pieces"))


def block_values(pieces: pa.ListScalar) -> np.ndarray:
    """The values of a gathered block, row by row; NaN stands for none."""
    values = np.full(SIDE * SIDE, np.nan)
    for piece in pieces.as_py():
        raw, n = unpack(piece["data"], 12 * piece["n"], "uint8"), piece["n"]
        values[np.cumsum(raw[:4 * n].copy().view(np.int32))] = raw[4 * n:].copy().view(np.float64)
    return values
