"""Writing GeoTIFFs of any size from compressed blocks, each file by many tasks at once.

Every block's place in its file follows from the sizes of the blocks before it.  These sums are taken
in two steps, over the rows of blocks and within each row, so no task handles all blocks of a file.
Tasks then write the blocks they hold at their places; the directory, which lists the places, comes last
in the file.  Files are BigTIFF, which has no limit of 4 GiB.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwarp.plans.joins import attach_small
from gridwarp.session import checkpoint_dir, scratch_table_path, ship_package, store_mapping
from gridwarp.sinks.encode import BLOCK, HEADER_COLUMNS, _fill
from gridwarp.sinks.store import StreamedFile, is_local, publish, write_at
from gridwarp.sources import geotiff as G

START = 16
PIECE = "dst_path string, at long, data binary"
_PIECE_PA = pa.schema([("dst_path", pa.string()), ("at", pa.int64()), ("data", pa.binary())])


def _empty_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The block that stands for all those of a file in which no cell has a value."""
    for batch in batches:
        rows = [(h["dst_path"], START, G.compress_block(np.full((BLOCK, BLOCK), _fill(h["dtype"], h["nodata"])).astype(h["dtype"]), h["dtype"])) for h in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), _PIECE_PA.types)], schema=_PIECE_PA)


def _directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's first bytes and its directory."""
    for batch in batches:
        for k, h in enumerate(batch.drop_columns(["places"]).to_pylist()):
            across, down = -(-h["width"] // BLOCK), -(-h["height"] // BLOCK)
            offsets = np.full(across * down * h["band_count"], START)
            counts = np.full(len(offsets), h["empty"])
            places = batch.column("places")[k].values
            if places is not None and len(places):
                block, at, size = (places.field(name).to_numpy() for name in ("block", "at", "size"))
                offsets[block], counts[block] = at, size
            end = int(max(START + h["empty"], (offsets + counts).max()))
            image = G.image_tags(h["width"], h["height"], h["band_count"], h["dtype"], h["crs"], [h["transform"][c] for c in "abcdef"], h["nodata"], dict(h["tags"] or {}), BLOCK)
            tail = G.big_directories([image + G.block_tags(offsets, counts)], end)
            yield pa.RecordBatch.from_arrays([pa.array([h["dst_path"]] * 2), pa.array([0, end]), pa.array([G.big_start(end), tail], pa.binary())], schema=_PIECE_PA)


def file_pieces(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """All bytes of every file in ``headers`` as pieces (dst_path, at, data), none larger than a block or the directory.

    ``blocks`` holds (raster_id, band, block_row, block_col, data) and must give the same rows each time.
    """
    ship_package(headers.sparkSession)
    empty = headers.select("dst_path", "dtype", "nodata").mapInArrow(_empty_blocks, PIECE)
    files = headers.join(empty.select("dst_path", F.octet_length("data").cast("long").alias("empty")), "dst_path")
    row = ["raster_id", "band", "block_row"]
    size = F.octet_length("data").cast("long")
    # A running sum without the row itself.
    rows = blocks.groupBy(*row).agg(F.sum(size).alias("size"))
    rows = rows.withColumn("before", F.sum("size").over(Window.partitionBy("raster_id").orderBy("band", "block_row")) - F.col("size")).drop("size")
    within = F.sum("size").over(Window.partitionBy(*row).orderBy("block_col")) - F.col("size")
    placed = blocks.select(*row, "block_col", "data", size.alias("size")).withColumn("within", within).join(rows, row)
    placed = attach_small(placed, files.select("raster_id", "dst_path", "empty", "width", "height"), "raster_id")
    placed = placed.withColumn("at", F.col("before") + F.col("within") + F.col("empty") + START)
    across, down = F.ceil(F.col("width") / BLOCK), F.ceil(F.col("height") / BLOCK)
    number = ((F.col("band") - 1) * down + F.col("block_row")) * across + F.col("block_col")
    places = placed.groupBy("raster_id").agg(F.collect_list(F.struct(number.cast("long").alias("block"), "at", "size")).alias("places"))
    directories = files.join(places, "raster_id", "left").select(*HEADER_COLUMNS, "dst_path", "empty", "places").mapInArrow(_directories, PIECE)
    return placed.select("dst_path", "at", "data").unionByName(empty).unionByName(directories)


def _write_places(mapping: dict[str, str], run: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, places, data = (batch.column(c).to_pylist() for c in ("dst_path", "at", "data"))
        for path, at, piece in zip(paths, places, data):
            write_at(path, at, piece, mapping, run)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([at + len(p) for at, p in zip(places, data)], pa.int64())], ["dst_path", "length"])


def _publish(mapping: dict[str, str], run: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("dst_path").to_pylist():
            publish(path, mapping, run)
        yield batch


def _stream(mapping: dict[str, str], region: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Files from pieces that come in order, each piece let go once it is written."""
    file = None
    for batch in batches:
        done = []
        for path, piece in zip(batch.column("dst_path").to_pylist(), batch.column("data").to_pylist()):
            if file is None or file.uri != path:
                done += [file.close()] if file else []
                file = StreamedFile(path, mapping, region)
            file.write(piece)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*done)], ["dst_path", "length"])
    if file:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in file.close()], ["dst_path", "length"])


def write_large_files(headers: DataFrame, blocks: DataFrame, mapping: dict[str, str] | None = None, region: str | None = None, shared: bool | None = None) -> DataFrame:
    """One GeoTIFF for each row of ``headers``, at its ``dst_path``; returns (dst_path, length).

    On a file system that all executors share, tasks write their blocks into the file side by side, under a
    temporary name until it is whole.  Object stores take files from one writer in order: there one task
    passes a file's bytes on, piece by piece.  ``shared`` overrides this choice, which else follows from
    the paths.  Cells without a value hold nodata, or 0 without it.
    """
    spark = headers.sparkSession
    mapping = store_mapping(spark) if mapping is None else mapping
    checkpoint_dir(spark)
    pieces = file_pieces(headers, blocks)
    if shared is None:
        first = headers.select("dst_path").first()
        shared = first is None or is_local(first.dst_path, mapping)
    at, result = scratch_table_path(spark, "written"), "dst_path string, length long"
    if shared:
        run = uuid.uuid4().hex
        pieces.mapInArrow(partial(_write_places, mapping, run), result).write.parquet(at)
        written = spark.read.schema(result).parquet(at).groupBy("dst_path").agg(F.max("length").alias("length"))
        return written.mapInArrow(partial(_publish, mapping, run), result).checkpoint(eager=True)
    ordered = pieces.repartition("dst_path").sortWithinPartitions("dst_path", "at")
    ordered.mapInArrow(partial(_stream, mapping, region), result).write.parquet(at)
    return spark.read.schema(result).parquet(at)
