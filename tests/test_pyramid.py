"""Coarser levels of rasters: plain halving, web map tiles and GeoTIFFs with overviews, over a small made-up lake."""

import struct
from collections import defaultdict

import numpy as np
import pytest
from brute_force import cells_under_centres
from gridwarp.plans import lake
from gridwarp.sources import geotiff as G

WORLD = (0.5, 0.0, -60.0, 0.0, -0.5, 75.0)


def halve(cells, whole):
    """{(band, row, col): value} one level up."""
    four = defaultdict(list)
    for (band, row, col), value in sorted(cells.items()):
        four[band, row // 2, col // 2].append(value)
    return {k: float(np.floor(np.mean(v) + 0.5)) if whole else float(np.mean(v)) for k, v in four.items()}


@pytest.fixture(scope="module")
def heights():
    px = np.random.default_rng(2).integers(0, 900, (2, 200, 700)).astype(float)
    px[1, 50:120, 300:420] = -1
    return px


@pytest.fixture(scope="module")
def folder(spark, heights, tmp_path_factory):
    at, transform = f"file://{tmp_path_factory.mktemp('lake')}", dict(zip("abcdef", WORLD))
    catalog = [(k, k, crs, 700, 200, 2, "int16", -1.0, transform, {"units": "m"}) for k, crs in (("s3://lake/a.tif", "EPSG:4326"), ("s3://lake/b.tif", None))]
    spark.createDataFrame(catalog, "raster_id string, path string, crs string, width int, height int, band_count int, dtype string, nodata double, "
                          "transform struct<a: double, b: double, c: double, d: double, e: double, f: double>, tags map<string, string>").write.parquet(f"{at}/scene_catalog.parquet")
    tiles = [("s3://lake/a.tif", b + 1, r, c, t.shape[1], t.shape[0], t.ravel().tolist()) for b in range(2) for r in range(4) for c in range(11)
             for t in [heights[b, r * 64:r * 64 + 64, c * 64:c * 64 + 64]]]
    tiles = spark.createDataFrame(tiles, "raster_id string, band int, tile_row int, tile_col int, tile_width int, tile_height int, pixels array<double>")
    tiles.unionByName(tiles.limit(3)).write.parquet(f"{at}/scene_tiles.parquet")
    return at


def test_web_map_tiles(spark, folder, heights, tmp_path):
    rows = {(r.band, r.z, r.x, r.y): (r.valid, r.value_min, r.value_max, r.value_sum) for r in lake.web_map_tiles(spark, folder, f"file://{tmp_path}/tiles").collect()}
    base, edge = max(z for _, z, _, _ in rows), lake.WEB_MAP_EDGE
    res = lake.default_grid(spark, folder, ["EPSG:3857"]).first().res
    assert edge / 128 / 2**base <= 1.000001 * res < edge / 128 / 2 ** (base - 1)
    cell, side = edge / 128 / 2**base, 256 * 2**base
    cells, want = cells_under_centres(spark, heights, WORLD, -1, 4326, 3857, (cell, 0.0, -edge, 0.0, -cell, edge), (side, side)), {}
    for z in range(base, -1, -1):
        tiles = defaultdict(list)
        for (band, row, col), value in cells.items():
            tiles[band, z, col // 256, row // 256].append(value)
        want |= {k: (len(v), min(v), max(v), sum(v)) for k, v in tiles.items()}
        cells = halve(cells, True)
    assert rows == want
    assert spark.read.parquet(f"file://{tmp_path}/tiles").count() == len(rows)


def images(data):
    """All images of a BigTIFF, each read as if it were the first."""
    at = struct.unpack("<Q", data[8:16])[0]
    while at:
        whole = G.big_start(at) + data[16:]
        yield G.read_header(whole), G.read_pixels(whole), G._read_ifd(whole, "<").get(G.NEW_SUBFILE_TYPE)
        n = struct.unpack("<Q", data[at:at + 8])[0]
        at = struct.unpack("<Q", data[at + 8 + 20 * n:at + 16 + 20 * n])[0]


def test_files_carry_their_overviews(spark, folder, heights, tmp_path):
    (r,) = lake.overview_files(spark, folder, f"file://{tmp_path}").collect()
    with open(r.dst_path.removeprefix("file://"), "rb") as file:
        assert file.read() == r.content
    levels = list(images(bytes(r.content)))
    h = levels[0][0]
    assert (r.width, r.height, r.overviews) == (h.width, h.height, len(levels) - 1) and r.overviews == 2
    assert (h.band_count, h.dtype, h.nodata, h.tags) == (2, "int16", -1, {"units": "m"})
    cells = cells_under_centres(spark, heights, WORLD, -1, 4326, 3857, h.transform, (h.width, h.height))
    for k, (header, px, reduced) in enumerate(levels):
        assert (header.width, header.height, reduced) == (-(-h.width // 2**k), -(-h.height // 2**k), (int(k > 0),))
        want = np.full(px.shape, -1.0)
        for (band, row, col), value in cells.items():
            want[band - 1, row, col] = value
        assert np.array_equal(px, want)
        cells = halve(cells, True)
