"""What lake and landing jobs write and report, compared with the tables' own pixels and bytes."""

import json
import os
import shutil
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwarp import tables
from gridwarp.plans import lake, tiling
from gridwarp.session import STORE_CONF
from gridwarp.sources import geotiff as G
from gridwarp.streaming import landing_stream


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Buckets mirrored to a local folder; gives the local path of a URI."""
    before, root = spark.conf.get(STORE_CONF, ""), tmp_path_factory.mktemp("store")
    spark.conf.set(STORE_CONF, json.dumps({"s3://": f"file://{root}"}))
    yield lambda uri: root / uri.removeprefix("s3://")
    spark.conf.set(STORE_CONF, before) if before else spark.conf.unset(STORE_CONF)


@pytest.fixture(scope="module")
def rasters(folder):
    """Header and pixels of every lake raster small enough to hold, absent tiles filled."""
    out = {}
    for rid, w, h, bands, dtype, nodata in duckdb.sql(f"SELECT raster_id, width, height, band_count, dtype, nodata FROM '{folder}/scene_catalog.parquet'").fetchall():
        if w * h < 1 << 22:
            out[rid] = np.full((bands, h, w), 0 if nodata is None else nodata, dtype)
    for rid, band, r, c, w, h, px in duckdb.sql(f"SELECT raster_id, band, tile_row, tile_col, tile_width, tile_height, pixels FROM '{folder}/scene_tiles.parquet'").fetchall():
        if rid in out:
            out[rid][band - 1, r * 64:r * 64 + h, c * 64:c * 64 + w] = np.reshape(px, (h, w))
    return out


def test_encoded_files_hold_the_stored_pixels(spark, folder, rasters):
    found = {r.raster_id: r for r in lake.encode_geotiff(spark, folder).collect() if r.raster_id in rasters}
    assert found
    for rid, r in found.items():
        assert np.array_equal(G.read_pixels(bytes(r.content)), rasters[rid], equal_nan=rasters[rid].dtype.kind == "f") and len(r.content) == r.length


def test_children_hold_their_windows(spark, folder, rasters):
    small = tables.catalog(spark, folder).filter(F.col("raster_id").isin(list(rasters)))
    rows = tiling.retile_rasters(small, tables.tiles(spark, folder), 128).collect()
    assert len(rows) == sum(-(-px.shape[1] // 128) * -(-px.shape[2] // 128) for px in rasters.values())
    for r in rows:
        want = rasters[r.raster_id][:, r.child_row * 128:][:, :128, r.child_col * 128:][:, :, :128]
        assert np.array_equal(G.read_pixels(bytes(r.content)), want, equal_nan=want.dtype.kind == "f")


def test_copied_trees_keep_bytes_and_places(spark, folder, store):
    rows = tiling.copy_tiles_to_store(spark, folder).collect()
    sources = dict(duckdb.sql(f"SELECT path, content FROM '{folder}/tif_files.parquet' WHERE path LIKE '%/raw/elevation/%'").fetchall())
    assert {r.src_path for r in rows} == set(sources)
    for r in rows:
        assert r.dst_path.split("/staged/")[1] == r.src_path.split("/raw/")[1] and store(r.dst_path).read_bytes() == sources[r.src_path]


def test_reports_agree_with_the_warped_cells(spark, folder):
    cells, grids = defaultdict(list), {r.raster_id: r for r in lake.default_grid(spark, folder, ["EPSG:3857"]).collect()}
    for r in lake.resample_nearest(spark, folder).collect():
        cells[r.raster_id, r.band].append(r.value)
    catalog = {r.raster_id: r for r in tables.catalog(spark, folder).collect()}
    for r in lake.fill_nodata(spark, folder).collect():
        g, valid = grids[r.raster_id], len(cells[r.raster_id, r.band])
        assert (r.cells, r.valid, r.filled) == (g.width * g.height, valid, g.width * g.height - valid)
        assert str(r.header_nodata) == str(catalog[r.raster_id].nodata)
    for r in lake.reproject_bands(spark, folder).collect():
        mine = cells[r.raster_id, r.band]
        assert r.valid == len(mine) and (r.value_sum == pytest.approx(sum(mine)) if mine else r.value_sum is None)
    profiles = lake.output_profile(spark, folder).collect()
    assert {p.raster_id for p in profiles} == set(grids)
    for p in profiles:
        g, c = grids[p.raster_id], catalog[p.raster_id]
        assert (p.crs, p.width, p.height, p.layout.compress) == ("EPSG:3857", g.width, g.height, "deflate")
        assert p.transform == (g.res, 0, g.xmin, 0, -g.res, g.ymax)
        assert (p.band_count, p.dtype, p.tags, str(p.nodata), p.layout.block_width) == (c.band_count, c.dtype, c.tags, str(c.nodata), c.layout.block_width)


def test_a_stopped_stream_takes_up_late_files_once(spark, folder, tmp_path):
    """The second file arrives after a stop, with a modification time years before the first one's."""
    landing, out, checkpoint = tmp_path / "landing", f"file://{tmp_path}/out", f"file://{tmp_path}/checkpoint"
    landing.mkdir()
    reports = []
    for name, day in (("new.tif", 1_600_000_000), ("late.tif", 1_300_000_000), (None, 0)):
        if name:
            (tmp_path / name).write_bytes(G.encode(np.ones((1, 9, 9), "uint8"), "uint8", "EPSG:4326", (1.0, 0.0, 0.0, 0.0, -1.0, 9.0), None))
            os.utime(tmp_path / name, (day, day))
            shutil.move(tmp_path / name, landing / name)
        landing_stream.start_ingest_stream(spark, f"file://{landing}", out, checkpoint).awaitTermination()
        reports.append(sorted(r.raster_id.rsplit("/", 1)[-1] for r in landing_stream.ingest_results(spark, out).collect()))
    assert reports == [["new.tif"], ["late.tif", "new.tif"], ["late.tif", "new.tif"]]


def test_small_files_share_a_batch(spark, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    for k in range(60):
        (landing / f"{k}.tif").write_bytes(G.encode(np.ones((1, 2, 2), "uint8"), "uint8", "EPSG:4326", (1.0, 0.0, 0.0, 0.0, -1.0, 2.0), None))
    landing_stream.start_ingest_stream(spark, f"file://{landing}", f"file://{out}", f"file://{tmp_path}/checkpoint").awaitTermination()
    assert landing_stream.ingest_results(spark, f"file://{out}").count() == 60
    assert len(list((out / "report").glob("batch=*"))) == 1
