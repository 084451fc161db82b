"""Warped cells gathered into blocks, and how little room they take on the way."""

import numpy as np
from pyspark.sql import functions as F

from gridwarp.operators.blocks import block_values, gather


def test_gathered_blocks_are_small_and_whole(spark):
    cells = spark.range(300 * 256).select(
        F.lit("r").alias("raster_id"), F.lit(1).alias("band"), F.floor(F.col("id") / 256).cast("int").alias("row"),
        (F.col("id") % 256).cast("int").alias("col"), (F.col("id") % 7).cast("double").alias("value"))
    blocks = gather(cells).toArrow()
    got = {(x, y): block_values(pieces) for x, y, pieces in zip(blocks["x"].to_pylist(), blocks["y"].to_pylist(), blocks["pieces"])}
    want = np.full(512 * 256, np.nan)
    want[:300 * 256] = np.arange(300 * 256) % 7
    assert got.keys() == {(0, 0), (0, 1)}
    assert np.array_equal(np.concatenate([got[0, 0], got[0, 1]]), want, equal_nan=True)
    assert blocks.nbytes < 300 * 256
