"""GeoTIFFs too large for one row: decoding files that are held as byte ranges.

A chunk is a row (path, offset, length, content) with some of a file's bytes; its borders mean nothing to
the file.  No step needs a whole file:

1. Headers are read from the few byte ranges that hold them, fetched on demand for all files at once.
2. The strips and tiles that a header lists become an index of byte ranges, joined to the chunks by
   overlap.  Only keys and positions take part in that join, and it shows which files lack bytes.
3. Each chunk is cut into the pieces that the index wants.  Those that hold a whole strip or tile are
   decoded where they are; only the torn ones at chunk borders are brought together.
4. Decoded pixels are dealt out to the tiles that all other steps work on.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwarp.plans.joins import attach_small, estimated_bytes, broadcast_limit
from gridwarp.session import scratch_table_path, ship_package
from gridwarp.sources import geotiff as G
from gridwarp.sources.files import _DECODED_PA, _TILES_PA, DECODED_SCHEMA, INGEST_TILE_SIZE, TILES_SCHEMA, header_row

#: Bytes fetched at a place where a header is read; most headers need two or three such ranges.
FETCH = 1 << 16
#: Chunks and blocks meet by the stretches of this many bytes that they touch.
SLOT = 1 << 20
#: Uncompressed strips and tiles larger than this are read in parts of whole pixel rows.
PART = 1 << 20

_PLAN = [("byte_order", pa.string()), ("compression", pa.int32()), ("predictor", pa.int32()), ("offsets", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
_HEADER_PA = pa.schema([*_DECODED_PA, *_PLAN, ("known", pa.list_(pa.struct([("at", pa.int64()), ("bytes", pa.binary())]))), ("size", pa.int64()), ("start", pa.int64())])
HEADER_SCHEMA = (
    f"{DECODED_SCHEMA}, byte_order string, compression int, predictor int, offsets array<long>, counts array<long>, "
    "known array<struct<at: long, bytes: binary>>, size long, start long"
)
BLOCK = ["raster_id", "plane", "row", "rows", "col", "cols"]


class Unknown(Exception):
    """Bytes from ``start`` on are needed but not at hand."""

    def __init__(self, start: int):
        self.start = start


class PartialFile:
    """A file of which only some byte ranges are at hand, read by slicing; others raise :class:`Unknown`."""

    def __init__(self, size: int, ranges: list[dict]):
        self.size, self.runs = size, []
        for piece in sorted(ranges, key=lambda r: r["at"]):
            at, data = piece["at"], piece["bytes"]
            if self.runs and at <= self.runs[-1][0] + len(self.runs[-1][1]):
                first, before = self.runs[-1]
                before += data[first + len(before) - at:]
            else:
                self.runs.append((at, bytearray(data)))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, where: slice) -> bytes:
        start, stop, _ = where.indices(self.size)
        for at, data in self.runs:
            if at <= start and stop <= at + len(data):
                return bytes(data[start - at:stop - at])
        # What is known of the beginning need not be fetched again.
        raise Unknown(max([start, *(at + len(data) for at, data in self.runs if at <= start <= at + len(data))]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Headers of files whose known bytes hold them; of the others, where to read on (``start``)."""
    for batch in batches:
        rows = []
        for path, size, known, asked in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "known", "start"))):
            plan = {}

            def check(buf, h):
                G.check_blocks(buf, h)
                plan.update(byte_order=h.byte_order, compression=h.compression, predictor=h.predictor, offsets=h.offsets, counts=h.counts)

            try:
                row = header_row(path, PartialFile(size, known or []), check, passing=(Unknown,))
                rows.append({**row, **plan, "rejected_content": None})
            except Unknown as need:
                if need.start == asked:
                    rows.append({"raster_id": path, "status": "rejected", "reason": f"bytes are missing at {asked}"})
                else:
                    rows.append({"raster_id": path, "size": size, "known": known, "start": need.start})
        yield pa.RecordBatch.from_pylist(rows, schema=_HEADER_PA)


def _bytes_at(chunks: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes from ``start`` on, :data:`FETCH` of them at most, for each (path, start): pieces (at, bytes)."""
    last = wanted.agg(F.max("start")).first()[0]
    near = attach_small(chunks.filter(F.col("offset") < last + FETCH), wanted, "path")
    skip = F.greatest(F.col("start") - F.col("offset"), F.lit(0))
    left = F.least(F.col("length"), F.col("start") + FETCH - F.col("offset")) - skip
    piece = F.struct((F.col("offset") + skip).alias("at"), F.substring("content", (skip + 1).cast("int"), left.cast("int")).alias("bytes"))
    return near.filter((F.col("offset") + F.col("length") > F.col("start")) & (left > 0)).groupBy("path").agg(F.collect_set(piece).alias("found"))


def _table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, so that later steps do not repeat it."""
    at = scratch_table_path(df.sparkSession, name)
    df.write.parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)


def read_headers(chunks: DataFrame) -> DataFrame:
    """One row per file: its header with the byte ranges of its strips or tiles, or why it has none."""
    ship_package(chunks.sparkSession)
    files = chunks.groupBy("path").agg(F.max(F.col("offset") + F.col("length")).alias("size"))
    waiting = files.select("path", "size", F.lit(None).cast("array<struct<at: long, bytes: binary>>").alias("known"), F.lit(0).cast("long").alias("start"))
    done = None
    while True:
        found = waiting.join(_bytes_at(chunks, waiting.select("path", "start")), "path", "left")
        known = F.concat(F.coalesce("known", F.array()), F.coalesce("found", F.array()))
        tried = _table(found.select("path", "size", known.alias("known"), "start").mapInArrow(_parse, HEADER_SCHEMA), "headers")
        ready = tried.filter(F.col("status").isNotNull()).drop("known", "size", "start")
        done = ready if done is None else done.unionByName(ready)
        waiting = tried.filter(F.col("status").isNull()).select(F.col("raster_id").alias("path"), "size", "known", "start")
        if waiting.isEmpty():
            return done


def block_index(headers: DataFrame) -> DataFrame:
    """The byte range (at, bytes) of every strip and tile, and the window of pixels that it stores.

    Pixel rows of uncompressed blocks can be read by themselves, so large ones are split into parts.
    """
    item = F.when(F.col("dtype") == "uint8", 1).when(F.col("dtype").endswith("16"), 2).when(F.col("dtype") == "float64", 8).otherwise(4)
    samples = F.when(F.col("layout.interleave") == "band", 1).otherwise(F.col("band_count"))
    h = headers.filter(F.col("status") == "ok").select(
        "raster_id", "height", F.col("layout.block_width").alias("cols"), F.col("layout.block_height").alias("deep"), F.col("layout.tiled").alias("tiled"),
        F.ceil(F.col("width") / F.col("layout.block_width")).alias("across"), F.ceil(F.col("height") / F.col("layout.block_height")).alias("down"),
        (item * samples * F.col("layout.block_width")).cast("long").alias("row_bytes"), (F.col("compression") == G.COMPRESSION_NONE).alias("plain"),
        F.when(F.col("layout.interleave") == "band", F.col("band_count")).otherwise(1).alias("planes"),
        F.posexplode(F.arrays_zip("offsets", "counts")).alias("k", "range"),
    )
    h = h.filter(F.col("k") < F.col("across") * F.col("down") * F.col("planes"))
    first = (F.floor(F.col("k") / F.col("across")) % F.col("down") * F.col("deep")).cast("int")
    h = h.select("*", first.alias("first"), F.when(F.col("tiled"), F.col("deep")).otherwise(F.least(F.col("deep"), F.col("height") - first)).alias("stored"))
    step = F.when(F.col("plain"), F.greatest(F.lit(1), F.floor(PART / F.col("row_bytes")))).otherwise(F.col("stored")).cast("int")
    h = h.select("*", step.alias("step")).withColumn("part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("stored") / F.col("step")).cast("int") - 1)))
    rows = F.least(F.col("step"), F.col("stored") - F.col("part") * F.col("step"))
    return h.select(
        "raster_id", F.floor(F.col("k") / (F.col("across") * F.col("down"))).cast("int").alias("plane"),
        (F.col("first") + F.col("part") * F.col("step")).alias("row"), rows.alias("rows"), (F.col("k") % F.col("across") * F.col("cols")).cast("int").alias("col"), "cols",
        (F.col("range.offsets") + F.when(F.col("plain"), F.col("part") * F.col("step") * F.col("row_bytes")).otherwise(0)).alias("at"),
        F.when(F.col("plain"), rows * F.col("row_bytes")).otherwise(F.col("range.counts")).alias("bytes"),
    )


def _slots(df: DataFrame, start: str, length: str) -> DataFrame:
    last = F.floor((F.col(start) + F.col(length) - 1) / SLOT)
    return df.filter(F.col(length) > 0).select("*", F.explode(F.sequence(F.floor(F.col(start) / SLOT), last)).alias("slot"))


def _overlaps(blocks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Which bytes of which chunk belong to which block; copies of a chunk count once, contents stay out of it."""
    keys = chunks.select(F.col("path").alias("raster_id"), "offset", "length").distinct()
    both = _slots(blocks, "at", "bytes").join(_slots(keys, "offset", "length"), ["raster_id", "slot"])
    # A pair may share several slots: it counts in the first one.
    both = both.filter(F.col("slot") == F.floor(F.greatest("at", "offset") / SLOT))
    start, stop = F.greatest("at", "offset"), F.least(F.col("at") + F.col("bytes"), F.col("offset") + F.col("length"))
    return both.filter(stop > start).select(*BLOCK, "bytes", "offset", start.alias("start"), (stop - start).alias("taken"))


def _decode(tile_size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks to pixels in little-endian order, cut along the borders of the tiles they fall on."""
    schema = pa.schema([("raster_id", pa.string()), ("band", pa.int32()), ("tile_row", pa.int32()), ("tile_col", pa.int32()), ("r", pa.int32()), ("c", pa.int32()),
                        ("w", pa.int32()), ("data", pa.binary()), ("reason", pa.string())])
    for batch in batches:
        out = []
        for b in batch.to_pylist():
            samples = 1 if b["interleave"] == "band" else b["band_count"]
            try:
                px = G.decode_block(b"".join(b["parts"]), b["dtype"], b["byte_order"], b["compression"], b["predictor"], b["rows"], b["cols"], samples)
            except G.TiffError as exc:
                out.append({"raster_id": b["raster_id"], "reason": str(exc)})
                continue
            px = px[:b["height"] - b["row"], :b["width"] - b["col"]].astype(np.dtype(b["dtype"]), copy=False)
            row, col = b["row"], b["col"]
            for tr in range(row // tile_size, (row + px.shape[0] - 1) // tile_size + 1):
                for tc in range(col // tile_size, (col + px.shape[1] - 1) // tile_size + 1):
                    r, c = max(row, tr * tile_size), max(col, tc * tile_size)
                    part = px[r - row:(tr + 1) * tile_size - row, c - col:(tc + 1) * tile_size - col]
                    for s in range(samples):
                        out.append({"raster_id": b["raster_id"], "band": b["plane"] + s + 1, "tile_row": tr, "tile_col": tc, "r": r - tr * tile_size,
                                    "c": c - tc * tile_size, "w": part.shape[1], "data": part[:, :, s].tobytes()})
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def _build_tiles(tile_size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, t in enumerate(batch.drop_columns(["parts"]).to_pylist()):
            h, w = min(tile_size, t["height"] - t["tile_row"] * tile_size), min(tile_size, t["width"] - t["tile_col"] * tile_size)
            px = np.zeros((h, w))
            for p in batch.column("parts")[k]:
                part = np.frombuffer(p["data"].as_buffer(), t["dtype"]).reshape(-1, p["w"].as_py())
                r, c = p["r"].as_py(), p["c"].as_py()
                px[r:r + part.shape[0], c:c + part.shape[1]] = part
            pixels = pa.ListArray.from_arrays(pa.array([0, px.size], pa.int32()), px.ravel())
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((t["raster_id"], t["band"], t["tile_row"], t["tile_col"], w, h), _TILES_PA)] + [pixels], schema=_TILES_PA)


def decode_chunks(chunks: DataFrame, tile_size: int = INGEST_TILE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Headers and pixel tiles of files held as chunks, as :func:`gridwarp.sources.files.decode_files` gives them.

    Copies of a chunk count once.  A file that lacks bytes of a strip or tile, or has a corrupt one, is
    rejected with the reason and has no tiles.  Memory is bounded by the largest chunk, tile or
    compressed strip, whatever the size of the file.
    """
    headers = read_headers(chunks)
    blocks = block_index(headers)
    overlaps = _table(_overlaps(blocks, chunks), "overlaps")
    needed = blocks.groupBy("raster_id").agg(F.sum("bytes").alias("needed"), F.min("bytes").alias("least"))
    covered = overlaps.groupBy("raster_id").agg(F.sum("taken").alias("covered"))
    short = needed.join(covered, "raster_id", "left").filter((F.coalesce("covered", F.lit(0)) < F.col("needed")) | (F.col("least") <= 0))
    short = _table(short.select("raster_id", F.lit("bytes of strips or tiles are missing").alias("reason")), "incomplete")

    wanted = attach_small(overlaps, short.select("raster_id"), "raster_id", how="left_anti").groupBy("raster_id", "offset")
    wanted = wanted.agg(F.collect_list(F.struct(*BLOCK[1:], "bytes", "start", "taken")).alias("wanted"))
    wanted = _table(wanted, "wanted")
    if estimated_bytes(wanted.select("raster_id", "offset")) + 64 * overlaps.count() <= broadcast_limit(chunks.sparkSession):
        wanted = F.broadcast(wanted)
    cut = F.transform("wanted", lambda w: F.struct(*[w[k].alias(k) for k in BLOCK[1:]], w.bytes.alias("bytes"), w.start.alias("start"), F.substring(
        F.col("content"), (w.start - F.col("offset") + 1).cast("int"), w.taken.cast("int")).alias("data")))
    pieces = chunks.withColumnRenamed("path", "raster_id").join(wanted, ["raster_id", "offset"]).select("raster_id", F.inline(cut))
    whole = F.octet_length("data") == F.col("bytes")
    torn = pieces.filter(~whole).groupBy(*BLOCK).agg(F.array_sort(F.collect_set(F.struct("start", "data"))).alias("parts"))
    ready = pieces.filter(whole).select(*BLOCK, F.array("data").alias("parts")).unionByName(torn.select(*BLOCK, F.col("parts.data").alias("parts")))
    ok = headers.filter(F.col("status") == "ok")
    layout = ok.select("raster_id", "width", "height", "band_count", "dtype", F.col("layout.interleave").alias("interleave"), "byte_order", "compression", "predictor")
    parts = "raster_id string, band int, tile_row int, tile_col int, r int, c int, w int, data binary, reason string"
    decoded = _table(attach_small(ready, layout, "raster_id").mapInArrow(partial(_decode, tile_size), parts), "decoded-parts")

    corrupt = decoded.filter(F.col("reason").isNotNull()).groupBy("raster_id").agg(F.min("reason").alias("reason"))
    bad = _table(short.unionByName(corrupt), "rejected")
    good = attach_small(decoded.filter(F.col("reason").isNull()), bad.select("raster_id"), "raster_id", how="left_anti")
    tiles = good.groupBy("raster_id", "band", "tile_row", "tile_col").agg(F.collect_list(F.struct("r", "c", "w", "data")).alias("parts"))
    tiles = attach_small(tiles, layout.select("raster_id", "width", "height", "dtype"), "raster_id").mapInArrow(partial(_build_tiles, tile_size), TILES_SCHEMA)

    names = [f.name for f in _DECODED_PA]
    rejected = bad.withColumn("status", F.lit("rejected"))
    headers = headers.select(*names).join(bad.select("raster_id"), "raster_id", "left_anti").unionByName(rejected, allowMissingColumns=True)
    return headers.select(*names), tiles
