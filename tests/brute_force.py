"""A plain nearest-neighbour warp to compare results with."""

import numpy as np
from pyspark.sql import functions as F

from gridwarp.functions import crs as C


def cells_under_centres(spark, px, transform, nodata, src, dst, grid, size):
    """{(band, row, col): value} by projecting the centre of every cell of the grid, without any search."""
    w, h = size
    cells = spark.range(w * h).select(
        F.floor(F.col("id") / w).alias("row"), (F.col("id") % w).alias("col"), F.lit(dst).alias("d"), F.lit(src).alias("s"))
    a, b, c, d, e, f = grid
    cells = cells.withColumns({"x": a * (F.col("col") + 0.5) + c, "y": e * (F.col("row") + 0.5) + f})
    found = C.transform_points(cells, "d", "x", "y", "s", "lon", "lat").filter("lon IS NOT NULL").select("row", "col", "lon", "lat").toArrow()
    row, col, lon, lat = (found.column(k).to_numpy() for k in range(4))
    u, v = (np.floor(t).astype(int) for t in ((lon - transform[2]) / transform[0], (lat - transform[5]) / transform[4]))
    inside = (u >= 0) & (v >= 0) & (u < px.shape[2]) & (v < px.shape[1])
    out = {}
    for k in np.flatnonzero(inside):
        for band in range(len(px)):
            value = float(px[band, v[k], u[k]])
            if value != nodata and value == value:
                out[band + 1, int(row[k]), int(col[k])] = value
    return out
