"""Files held as chunks: decoded like whole ones, cut into child files, rejected when bytes are missing."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwarp.plans import tiling
from gridwarp.sources import chunked
from gridwarp.sources import geotiff as G

SCHEMA = "path string, offset long, length long, content binary"


def big_tiff(px, strip_rows, compress, byte_order=">"):
    """A BigTIFF assembled field by field: strips first, then their tables, the directory last; the pixels are made up."""
    bands, height, width = px.shape
    e, dt = byte_order, px.dtype.newbyteorder(byte_order)
    body, offsets, counts = bytearray(16), [], []
    for r in range(0, height, strip_rows):
        data = np.moveaxis(px[:, r:r + strip_rows], 0, 2).astype(dt).tobytes()
        data = zlib.compress(data) if compress else data
        offsets.append(len(body))
        counts.append(len(data))
        body += data
    codes = {3: "H", 4: "I", 12: "d", 16: "Q"}
    bits, kind = G.DTYPE_CODES[px.dtype.name]
    tags = [(256, 4, [width]), (257, 4, [height]), (258, 3, [bits] * bands), (259, 3, [8 if compress else 1]), (273, 16, offsets), (277, 3, [bands]),
            (278, 3, [strip_rows]), (279, 16, counts), (339, 3, [kind] * bands), (33550, 12, [0.5, 0.5, 0]), (33922, 12, [0, 0, 0, 10.0, 60.0, 0]),
            (34735, 3, [1, 1, 0, 1, 2048, 0, 1, 4326])]
    entries = b""
    for tag, kind, values in tags:
        data = struct.pack(e + codes[kind] * len(values), *values)
        if len(data) > 8:
            where, at = data, struct.pack(e + "Q", len(body))
            body += where
        else:
            at = data.ljust(8, b"\0")
        entries += struct.pack(e + "HHQ", tag, kind, len(values)) + at
    body[:16] = (b"MM" if e == ">" else b"II") + struct.pack(e + "HHHQ", 43, 8, 0, len(body))
    return bytes(body + struct.pack(e + "Q", len(tags)) + entries + bytes(8))


def as_chunks(path, data, size, skip=()):
    return [(path, at, len(data[at:at + size]), data[at:at + size]) for k, at in enumerate(range(0, len(data), size)) if k not in skip]


@pytest.fixture(scope="module")
def rasters():
    pick = np.random.default_rng(8)
    return {
        "s3://a/plain.tif": pick.integers(-500, 500, (1, 700, 300)).astype("int16"),
        "s3://a/packed.tif": pick.integers(0, 200, (2, 90, 1100)).astype("uint8"),
        "s3://a/real.tif": pick.normal(size=(3, 40, 50)).astype("float32"),
    }


@pytest.fixture(scope="module")
def files(rasters):
    plain, packed, real = rasters
    return {plain: big_tiff(rasters[plain], 700, False), packed: big_tiff(rasters[packed], 7, True, "<"),
            real: G.encode(rasters[real], "float32", "EPSG:4326", (0.5, 0.0, 10.0, 0.0, -0.5, 60.0), float("nan"), {"units": "mm"})}


@pytest.fixture()
def chunks(spark, files, monkeypatch):
    # Small ranges, so that strips and headers lie across many of them.
    monkeypatch.setattr(chunked, "FETCH", 1500)
    monkeypatch.setattr(chunked, "PART", 5000)
    monkeypatch.setattr(chunked, "SLOT", 4096)
    rows = [row for path, data in files.items() for row in as_chunks(path, data, 3001)]
    lost = files["s3://a/plain.tif"]
    rows += rows[::5] + as_chunks("s3://a/hole.tif", lost, 3001, skip=(4,)) + as_chunks("s3://a/headless.tif", lost, 3001, skip=(0,))
    # Damaged on purpose for the test: the compressed strips begin with the wrong bytes.
    rows += as_chunks("s3://a/corrupt.tif", files["s3://a/packed.tif"].replace(b"x\x9c", b"xx"), 3001) + [("s3://a/empty.tif", 0, 0, b"")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_big_tiff_reads_like_a_classic_one(rasters, files):
    for path, px in rasters.items():
        h = G.read_header(files[path])
        assert (h.crs, h.transform) == ("EPSG:4326", (0.5, 0.0, 10.0, 0.0, -0.5, 60.0))
        assert np.array_equal(G.read_pixels(files[path], h), px)


def test_chunks_decode_to_the_same_pixels(chunks, rasters):
    headers, tiles = chunked.decode_chunks(chunks, 64)
    status = {r.raster_id: (r.status, r.reason) for r in headers.collect()}
    assert {k for k, (s, _) in status.items() if s == "ok"} == set(rasters) and len(status) == 7
    assert "missing" in status["s3://a/hole.tif"][1] and "missing" in status["s3://a/headless.tif"][1]
    assert "deflate" in status["s3://a/corrupt.tif"][1] and status["s3://a/empty.tif"][1]
    got = {k: np.full(px.shape, np.inf) for k, px in rasters.items()}
    for t in tiles.collect():
        at = got[t.raster_id][t.band - 1, t.tile_row * 64:, t.tile_col * 64:]
        at[:t.tile_height, :t.tile_width] = np.reshape(t.pixels, (t.tile_height, t.tile_width))
    assert all(np.array_equal(got[k], px) for k, px in rasters.items())


def test_index_bounds_what_a_task_reads(chunks):
    """A single strip of 420,000 bytes is read in parts; no step gets more than one part or chunk of it."""
    blocks = chunked.block_index(chunked.read_headers(chunks)).filter(F.col("raster_id").endswith("plain.tif"))
    assert blocks.agg(F.max("bytes"), F.sum("bytes")).first()[:] == (4800, 420_000)


def test_split_writes_georeferenced_children(chunks, rasters, tmp_path):
    rows = tiling.split_chunked_files(chunks, f"file://{tmp_path}/out", f"file://{tmp_path}/rejected", 256).collect()
    assert len({r.dst_path for r in rows}) == len(rows) == 3 * 2 + 1 * 5 + 1
    for r in rows:
        with open(r.dst_path.removeprefix("file://"), "rb") as file:
            data = file.read()
        h, px = G.read_header(data), G.read_pixels(data)
        want = rasters[r.raster_id][:, r.child_row * 256:][:, :256, r.child_col * 256:][:, :, :256]
        assert np.array_equal(px, want) and (h.transform[2], h.transform[5]) == (r.x_origin, r.y_origin) == (10 + 128 * r.child_col, 60 - 128 * r.child_row)
        assert (r.height, r.width, r.valid) == (*want.shape[1:], want.size) and r.value_sum == pytest.approx(want.sum(dtype=float))
    assert chunks.sparkSession.read.parquet(f"file://{tmp_path}/rejected").count() == 4
