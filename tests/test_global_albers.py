"""A raster around the whole globe on the Albers plane, whose cut at 84 E crosses tiles."""

import math

import numpy as np
import pytest

from gridwarp.functions import crs as C
from gridwarp.operators.grid import as_warp_grid, default_grid
from gridwarp.operators.warp import warp

E2 = (1 / 298.257222101) * (2 - 1 / 298.257222101)
E = math.sqrt(E2)


def lonlat(x, y):
    """Inverse Albers on the ellipsoid by bisection on the latitude, apart from the library's series."""
    q_of = lambda p: (1 - E2) * (np.sin(p) / (1 - E2 * np.sin(p) ** 2) - np.log((1 - E * np.sin(p)) / (1 + E * np.sin(p))) / (2 * E))
    rho, theta = np.hypot(x, C.ALB_RHO0 - y), np.arctan2(x, C.ALB_RHO0 - y)
    q = (C.ALB_C - (rho * C.ALB_N / C.R) ** 2) / C.ALB_N
    ok = (np.abs(q) <= C.ALB_QP) & (np.abs(theta) <= C.ALB_N * math.pi)
    lo, hi = np.full_like(q, -math.pi / 2), np.full_like(q, math.pi / 2)
    for _ in range(50):
        mid = (lo + hi) / 2
        lo, hi = np.where(q_of(mid) < q, mid, lo), np.where(q_of(mid) < q, hi, mid)
    lon = (np.degrees(theta / C.ALB_N) - 96 + 180) % 360 - 180
    return np.where(ok, lon, np.nan), np.where(ok, np.degrees(lo), np.nan)


@pytest.fixture(scope="module")
def world(spark):
    width, height, size = 180, 90, 2.0
    values = np.arange(width * height, dtype=float).reshape(height, width) % 997 + 1
    tiles = []
    for r in range(0, height, 64):
        for c in range(0, width, 64):
            block = values[r : r + 64, c : c + 64]
            tiles.append(("w", 1, r // 64, c // 64, block.shape[1], block.shape[0], block.ravel().tolist()))
    tiles = spark.createDataFrame(tiles, "raster_id string, band int, tile_row int, tile_col int, tile_width int, tile_height int, pixels array<double>")
    info = spark.createDataFrame(
        [("w", 4326, size, 0.0, -180.0, 0.0, -size, 90.0, width, height, 1, "float64", None)],
        "raster_id string, src_code int, a double, b double, c double, d double, e double, f double, width int, height int, band_count int, dtype string, nodata double",
    )
    grid = as_warp_grid(default_grid(info, "EPSG:5070")).first()
    cols, rows = np.meshgrid(np.arange(grid.gw) + 0.5, np.arange(grid.gh) + 0.5)
    lon, lat = lonlat(grid.ga * cols + grid.gc, grid.ge * rows + grid.gf)
    return info, tiles, values, (lon + 180) / size, (90 - lat) / size


def warped(spark, world, method):
    info, tiles, _, u, _ = world
    out = np.full(u.shape, np.nan)
    for r in warp(info, as_warp_grid(default_grid(info, "EPSG:5070")), tiles, method).collect():
        out[r.row, r.col] = r.value
    return out


def test_nearest_covers_all_longitudes(spark, world):
    _, _, values, u, v = world
    inside = (u >= 0) & (u < values.shape[1]) & (v >= 0) & (v < values.shape[0])
    want = np.full(u.shape, np.nan)
    want[inside] = values[np.floor(v[inside]).astype(int), np.floor(u[inside]).astype(int)]
    got = warped(spark, world, "nearest")
    near_edge = (np.abs(u - np.round(u)) < 1e-6) | (np.abs(v - np.round(v)) < 1e-6)
    same = (got == want) | (np.isnan(got) & np.isnan(want)) | near_edge
    assert same.all() and inside.sum() > 10_000


def test_bilinear_and_average_cover_the_same_cells(spark, world):
    _, _, values, u, v = world
    inside = (u >= 1) & (u < values.shape[1] - 1) & (v >= 1) & (v < values.shape[0] - 1)
    c, r = np.floor(np.where(inside, u, 1) - 0.5).astype(int), np.floor(np.where(inside, v, 1) - 0.5).astype(int)
    fu, fv = u - 0.5 - c, v - 0.5 - r
    want = (values[r, c] * (1 - fu) + values[r, c + 1] * fu) * (1 - fv) + (values[r + 1, c] * (1 - fu) + values[r + 1, c + 1] * fu) * fv
    got = warped(spark, world, "bilinear")
    assert np.allclose(got[inside], want[inside], atol=1e-3)
    average = warped(spark, world, "average")
    assert not np.isnan(average[inside]).any()
    # A cell across the date line averages pixels near it, not the whole row.
    assert (np.abs(average[inside] - got[inside]) < 997).all()
