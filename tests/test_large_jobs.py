"""Files held as chunks, warped and written; every output cell is compared with the pixel under its centre."""

import numpy as np
import pytest
from brute_force import cells_under_centres
from pyspark.sql import functions as F

from gridwarp.functions import crs as C
from gridwarp.operators.warp import warp
from gridwarp.plans import large
from gridwarp.plans.lake import AUSTRALIAN_ALBERS, POLISH_GRID
from gridwarp.sinks.large import file_pieces, write_large_files
from gridwarp.sources import geotiff as G

EUROPE = (0.1, 0.0, -14.0, 0.0, -0.1, 66.0)


@pytest.fixture(scope="module")
def europe():
    """Made-up heights with a lake of nodata; the raster reaches beyond the projections' domains on all sides."""
    px = np.random.default_rng(9).integers(0, 3000, (2, 330, 520)).astype("int16")
    px[0, 100:140, 200:260] = -1
    return px


@pytest.fixture(scope="module")
def chunks(spark, europe):
    good, far = (G.encode(europe, "int16", crs, EUROPE, -1.0, {"units": "m"}) for crs in ("EPSG:4326", "EPSG:2193"))
    rows = [(path, at, len(data[at:at + 60_000]), data[at:at + 60_000]) for path, data in (("s3://a/eu.tif", good), ("s3://a/nz.tif", far)) for at in range(0, len(data), 60_000)]
    return spark.createDataFrame(rows + rows[:2], "path string, offset long, length long, content binary").repartition(4)


def test_reprojected_file_holds_every_cell(spark, chunks, europe, tmp_path):
    rows = large.reproject_chunked_files(chunks, f"file://{tmp_path}/out", f"file://{tmp_path}/rejected").collect()
    assert [r.reason for r in spark.read.parquet(f"file://{tmp_path}/rejected").collect()] == ["unsupported crs EPSG:2193"]
    (path,) = {r.dst_path for r in rows}
    with open(path.removeprefix("file://"), "rb") as file:
        data = file.read()
    h, px = G.read_header(data), G.read_pixels(data)
    assert (h.crs, h.nodata, h.tags, h.dtype, h.compress) == ("EPSG:3857", -1, {"units": "m"}, "int16", "deflate")
    want = np.full(px.shape, -1.0)
    for (band, row, col), value in cells_under_centres(spark, europe, EUROPE, -1, 4326, 3857, h.transform, (h.width, h.height)).items():
        want[band - 1, row, col] = value
    assert np.array_equal(px, want)
    for r in rows:
        block = want[r.band - 1, r.block_row * 256:, r.block_col * 256:][:256, :256]
        block = block[block != -1]
        assert (r.valid, r.value_min, r.value_max, r.value_sum) == (block.size, block.min(), block.max(), block.sum())


def test_writing_in_order_gives_the_same_bytes(spark, tmp_path):
    """One writer or many; no piece is larger than a block or the directory, and empty blocks share one copy."""
    shape = {"a": 1.0, "b": 0.0, "c": 0.0, "d": 0.0, "e": -1.0, "f": 0.0}
    files = [(k, 1000, 600, 2, "uint8", None, shape, nodata, None, f"file://{tmp_path}/{k}.tif") for k, nodata in (("x", None), ("y", 7.0), ("none", 3.0))]
    headers = spark.createDataFrame(files, "raster_id string, width int, height int, band_count int, dtype string, crs string, transform struct<a: double, b: double, "
                                    "c: double, d: double, e: double, f: double>, nodata double, tags map<string, string>, dst_path string")
    pick = np.random.default_rng(2)
    px = {(k, b, r, c): pick.integers(0, 9, (256, 256)).astype("uint8") for k in "xy" for b in (1, 2) for r in range(3) for c in range(4) if (b + r + c) % 3}
    blocks = spark.createDataFrame([(*key, bytearray(G.compress_block(v, "uint8"))) for key, v in px.items()],
                                   "raster_id string, band int, block_row int, block_col int, data binary").repartition(5).cache()
    lengths = []
    for shared in (True, False):
        written = write_large_files(headers, blocks, {}, shared=shared).collect()
        lengths.append(sorted((r.dst_path, r.length) for r in written))
        for k, nodata in (("x", 0), ("y", 7), ("none", 3)):
            with open(tmp_path / f"{k}.tif", "rb") as file:
                got = G.read_pixels(file.read())
            want = np.full((2, 768, 1024), nodata)
            for (name, b, r, c), v in px.items():
                if name == k:
                    want[b - 1, r * 256:][:256, c * 256:][:, :256] = v
            assert np.array_equal(got, want[:, :600, :1000])
    assert lengths[0] == lengths[1] and len(lengths[0]) == 3
    assert file_pieces(headers, blocks).agg(F.max(F.octet_length("data"))).first()[0] <= 1 + max(len(G.compress_block(v, "uint8")) for v in px.values())


def test_tiles_at_undefined_points_search_a_small_part_of_the_grid(spark, monkeypatch):
    """A global raster on a UTM grid: a quarter turn from its zone, the projection has no value."""
    from gridwarp.operators import warp as operator

    monkeypatch.setattr(operator, "LARGE_BOX", 500)
    px, world, grid, size = np.arange(90 * 180.0).reshape(1, 90, 180), (2.0, 0.0, -180.0, 0.0, -2.0, 90.0), (30000.0, 0.0, -2500000.0, 0.0, -30000.0, 8800000.0), (200, 260)
    tiles = [("r", 1, r, c, t.shape[1], t.shape[0], t.ravel().tolist()) for r in range(6) for c in range(12) for t in [px[0, r * 16:r * 16 + 16, c * 16:c * 16 + 16]]]
    tiles = spark.createDataFrame(tiles, "raster_id string, band int, tile_row int, tile_col int, tile_width int, tile_height int, pixels array<double>")
    info = spark.createDataFrame([("r", 4326, *world, 180, 90, "float64", None)], "raster_id string, src_code int, a double, b double, c double, d double, e double, "
                                 "f double, width int, height int, dtype string, nodata double")
    grids = spark.createDataFrame([("r", 32633, *grid, *size)], "raster_id string, dst_code int, ga double, gb double, gc double, gd double, ge double, gf double, gw int, gh int")
    searched, found = [], operator.descend
    monkeypatch.setattr(operator, "descend", lambda boxes, *rest: searched.extend([boxes, found(boxes, *rest)]) or searched[-1])
    got = {(r.band, r.row, r.col): r.value for r in operator.warp(info, grids, tiles, tile_size=16, unique=True).collect()}
    assert got == cells_under_centres(spark, px, world, None, 4326, 32633, grid, size) and len(got) > 0.9 * size[0] * size[1]
    before, after = (b.selectExpr("sum((c_hi - c_lo + 1) * (r_hi - r_lo + 1))").first()[0] for b in searched)
    cells = size[0] * size[1]
    assert cells < after < 1.6 * cells and before > 2.8 * cells


@pytest.mark.parametrize("projection, grid, size", [
    (large.BRITISH_GRID, (9000.0, 0.0, -200000.0, 0.0, -9000.0, 1500000.0), (150, 190)),
    (POLISH_GRID, (9000.0, 0.0, -300000.0, 0.0, -9000.0, 1300000.0), (170, 200)),
    (AUSTRALIAN_ALBERS, (50000.0, 0.0, -20000000.0, 0.0, -50000.0, 2500000.0), (200, 260)),
])
def test_supplied_projections_reach_every_cell(spark, europe, projection, grid, size):
    tiles = [("r", b + 1, r, c, t.shape[1], t.shape[0], t.ravel().tolist()) for b in range(2) for r in range(6) for c in range(9)
             for t in [europe[b, r * 64:r * 64 + 64, c * 64:c * 64 + 64].astype(float)]]
    tiles = spark.createDataFrame(tiles, "raster_id string, band int, tile_row int, tile_col int, tile_width int, tile_height int, pixels array<double>")
    info = spark.createDataFrame([("r", 4326, *EUROPE, 520, 330, "int16", -1.0)], "raster_id string, src_code int, a double, b double, c double, d double, e double, "
                                 "f double, width int, height int, dtype string, nodata double")
    grids = spark.createDataFrame([("r", projection.code, *grid, *size)], "raster_id string, dst_code int, ga double, gb double, gc double, gd double, ge double, gf double, gw int, gh int")
    with C.supplied([projection]):
        got = {(r.band, r.row, r.col): r.value for r in warp(info, grids, tiles, unique=True).collect()}
        assert got == cells_under_centres(spark, europe, EUROPE, -1, 4326, projection.code, grid, size) and got
