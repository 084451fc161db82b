"""The lake's nearest warp to Web Mercator compared cell by cell with a brute-force numpy warp."""

import math
import os

import duckdb
import numpy as np
import pytest

from gridwarp.plans import lake

R = 6378137.0


def merc(lon, lat):
    with np.errstate(divide="ignore", invalid="ignore"):
        y = np.where(np.abs(lat) < 90, R * np.log(np.tan(np.pi / 4 + np.radians(lat) / 2)), np.nan)
    return R * np.radians(lon), y


def lake_arrays(folder):
    con = duckdb.connect()
    cat = con.sql(f"SELECT raster_id, upper(trim(crs)) AS crs, width, height, band_count, nodata, transform, dtype "
                  f"FROM '{folder}/scene_catalog.parquet'").fetchall()
    tiles = con.sql(f"SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) raster_id, band, tile_row, tile_col, "
                    f"tile_width, tile_height, pixels FROM '{folder}/scene_tiles.parquet'").fetchall()
    return cat, tiles


INT_RANGES = {"uint8": (0, 255), "uint16": (0, 65535), "int16": (-32768, 32767), "uint32": (0, 4294967295),
              "int32": (-2147483648, 2147483647)}


def bilinear(grid, valid, u, v, dtype):
    """Weighted mean of the valid cells among the 2 x 2 taps, renormalised; NaN where undefined."""
    h, w = grid.shape
    c0, r0 = np.floor(u - 0.5).astype(int), np.floor(v - 0.5).astype(int)
    sw = np.zeros(u.shape)
    swv = np.zeros(u.shape)
    for dr in (0, 1):
        for dc in (0, 1):
            cc, rr = c0 + dc, r0 + dr
            inside = (cc >= 0) & (cc < w) & (rr >= 0) & (rr < h)
            ci, ri = np.clip(cc, 0, w - 1), np.clip(rr, 0, h - 1)
            ok = inside & valid[ri, ci]
            wt = np.clip(1 - np.abs(cc + 0.5 - u), 0, None) * np.clip(1 - np.abs(rr + 0.5 - v), 0, None)
            sw += np.where(ok, wt, 0.0)
            swv += np.where(ok, wt * np.where(ok, grid[ri, ci], 0.0), 0.0)
    with np.errstate(invalid="ignore", divide="ignore"):
        out = np.where(sw >= 1e-6, swv / sw, np.nan)
    if dtype in INT_RANGES:
        lo, hi = INT_RANGES[dtype]
        out = np.clip(np.floor(out + 0.5), lo, hi)
    return out


def expected_cells(folder, max_cells=2_000_000, method="nearest"):
    cat, tiles = lake_arrays(folder)
    by_raster = {}
    for rid, band, tr, tc, tw, th, px in tiles:
        by_raster.setdefault(rid, []).append((band, tr, tc, tw, th, px))
    out, edges, checked = {}, set(), set()
    for rid, crs, w, h, bands, nodata, t, dtype in cat:
        if crs not in ("EPSG:4326", "EPSG:4269", "EPSG:3857"):
            continue
        a, c, e, f = t["a"], t["c"], t["e"], t["f"]
        i, j = np.meshgrid(np.arange(21), np.arange(21))
        x = c + i * (a * w) / 20
        y = (f + e * h) + j * (-e * h) / 20
        gx, gy = (x, y) if crs == "EPSG:3857" else merc(x, y)
        ok = np.isfinite(gx) & np.isfinite(gy)
        dx, dy = gx[ok].max() - gx[ok].min(), gy[ok].max() - gy[ok].min()
        res = math.hypot(dx, dy) / math.hypot(w, h)
        gw, gh = max(1, math.ceil(dx / res - 1e-9)), max(1, math.ceil(dy / res - 1e-9))
        if gw * gh > max_cells:
            continue
        checked.add(rid)
        xmin, ymax = gx[ok].min(), gy[ok].max()
        grid = np.full((bands, h, w), np.nan if nodata is None else nodata, dtype=float)
        for band, tr, tc, tw, th, px in by_raster.get(rid, []):
            if 1 <= band <= bands and len(px) == tw * th:
                grid[band - 1, tr * 64:tr * 64 + th, tc * 64:tc * 64 + tw] = np.asarray(px, float).reshape(th, tw)
        cc, rr = np.meshgrid(np.arange(gw) + 0.5, np.arange(gh) + 0.5)
        ox, oy = xmin + cc * res, ymax - rr * res
        if crs == "EPSG:3857":
            sx, sy = ox, oy
        else:
            sx, sy = np.degrees(ox / R), np.degrees(2 * np.arctan(np.exp(oy / R)) - np.pi / 2)
        u, v = (sx - c) / a, (sy - f) / e
        col, row = np.floor(u).astype(int), np.floor(v).astype(int)
        inside = (col >= 0) & (col < w) & (row >= 0) & (row < h)
        near_edge = (np.abs(u - np.round(u)) < 1e-6) | (np.abs(v - np.round(v)) < 1e-6)
        near_edge |= (np.abs(u - 0.5 - np.round(u - 0.5)) < 1e-6) | (np.abs(v - 0.5 - np.round(v - 0.5)) < 1e-6)
        for r_, c_ in zip(*np.nonzero(near_edge)):
            edges.add((rid, int(r_), int(c_)))
        for b in range(bands):
            vals = grid[b][np.clip(row, 0, h - 1), np.clip(col, 0, w - 1)]
            masked = np.isnan(vals) | (vals == (nodata if nodata is not None else np.nan))
            keep = inside & ~masked
            if method == "bilinear":
                valid = ~(np.isnan(grid[b]) | (grid[b] == (nodata if nodata is not None else np.nan)))
                vals = bilinear(grid[b], valid, u, v, dtype)
                keep = keep & ~np.isnan(vals)
            for r_, c_ in zip(*np.nonzero(keep)):
                out[(rid, b + 1, int(r_), int(c_))] = float(vals[r_, c_])
    return out, edges, checked


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("method", ["nearest", "bilinear"])
def test_warp_matches_brute_force(spark, data_dir, scale, method):
    folder = os.path.join(data_dir, scale)
    expected, edges, checked = expected_cells(folder, method=method)
    assert checked
    query = lake.resample_nearest if method == "nearest" else lake.resample_bilinear
    got = {(r.raster_id, r.band, r.row, r.col): r.value for r in query(spark, folder).collect() if r.raster_id in checked}
    differ = {k for k in expected.keys() ^ got.keys()} | {
        k for k in expected.keys() & got.keys() if abs(expected[k] - got[k]) > 1e-6 * max(1.0, abs(expected[k]))
    }
    assert all((k[0], k[2], k[3]) in edges for k in differ)
    assert len(got) > 0
