"""Landing-zone files as DataFrames: listing, header decoding and pixel decoding.

Decoding runs in Arrow-batched Python tasks (``mapInArrow``); each file is one
row, so a file is decoded by one task while many files spread over the cluster.
Filters on the path (suffix, folder) belong before decoding, so undecoded bytes
are never shipped to Python for files that are dropped anyway.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import scratch_table_path, ship_package
from gridwarp.sources import geotiff as G

TRANSFORM_TYPE = "struct<a:double,b:double,c:double,d:double,e:double,f:double>"
LAYOUT_TYPE = "struct<compress:string,tiled:boolean,block_width:int,block_height:int,interleave:string>"
DECODED_SCHEMA = (
    "raster_id string, status string, reason string, crs string, width int, height int, band_count int, "
    f"dtype string, nodata double, transform {TRANSFORM_TYPE}, tags map<string,string>, layout {LAYOUT_TYPE}, "
    "rejected_content binary"
)
TILES_SCHEMA = (
    "raster_id string, band int, tile_row int, tile_col int, tile_width int, tile_height int, pixels array<double>"
)
INGEST_TILE_SIZE = 256

_TRANSFORM_PA = pa.struct([(k, pa.float64()) for k in "abcdef"])
_LAYOUT_PA = pa.struct(
    [("compress", pa.string()), ("tiled", pa.bool_()), ("block_width", pa.int32()), ("block_height", pa.int32()),
     ("interleave", pa.string())]
)
_DECODED_PA = pa.schema(
    [("raster_id", pa.string()), ("status", pa.string()), ("reason", pa.string()), ("crs", pa.string()),
     ("width", pa.int32()), ("height", pa.int32()), ("band_count", pa.int32()), ("dtype", pa.string()),
     ("nodata", pa.float64()), ("transform", _TRANSFORM_PA), ("tags", pa.map_(pa.string(), pa.string())),
     ("layout", _LAYOUT_PA), ("rejected_content", pa.binary())]
)
_TILES_PA = pa.schema(
    [("raster_id", pa.string()), ("band", pa.int32()), ("tile_row", pa.int32()), ("tile_col", pa.int32()),
     ("tile_width", pa.int32()), ("tile_height", pa.int32()), ("pixels", pa.list_(pa.float64()))]
)

_FILE_PA = pa.schema([*_DECODED_PA, *(f for f in _TILES_PA if f.name != "raster_id")])


def scan_files(spark: SparkSession, root: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Every file under ``root``: path, modificationTime, length, content.

    ``glob`` filters file names at listing time, so dropped files are never read.
    Empty files and names starting with ``_`` or ``.`` are skipped by the source.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def header_row(path: str, buf: bytes, check, passing: tuple = ()) -> dict:
    """The file's row: its header if ``check`` (given the bytes and the header) passes, else why it is rejected.

    Exceptions named in ``passing`` are the caller's business.
    """
    try:
        h = G.read_header(buf)
        check(buf, h)
        if h.crs is None:
            raise G.TiffError("no EPSG code in the GeoTIFF keys")
    except (MemoryError, OSError, *passing):  # the worker's fault, not the file's: let Spark try the task again
        raise
    except G.TiffError as exc:
        return {"raster_id": path, "status": "rejected", "reason": str(exc) or "unreadable", "rejected_content": buf}
    except Exception as exc:  # any other failure of a malformed file is a rejection too
        return {"raster_id": path, "status": "rejected", "reason": f"unreadable: {type(exc).__name__}: {exc}",
                "rejected_content": buf}
    return {
        "raster_id": path, "status": "ok", "reason": None, "crs": h.crs, "width": h.width, "height": h.height,
        "band_count": h.band_count, "dtype": h.dtype, "nodata": h.nodata,
        "transform": dict(zip("abcdef", h.transform)), "tags": list(h.tags.items()),
        "layout": {"compress": h.compress, "tiled": h.tiled, "block_width": h.block_width,
                   "block_height": h.block_height, "interleave": h.interleave},
    }


def _decode_headers(full: bool):
    def run(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            rows = [header_row(p, c, G.read_pixels if full else G.check_blocks) for p, c in zip(paths, contents)]
            yield pa.RecordBatch.from_pylist(rows, schema=_DECODED_PA)

    return run


def decode_headers(files: DataFrame, full: bool = False) -> DataFrame:
    """One row per file: status ``ok`` with the header, or ``rejected`` with a reason and its bytes.

    Truncated pixel data is caught from the strip and tile offsets alone; ``full``
    also decompresses every strip or tile, which finds corrupt compressed data too.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_headers(full), DECODED_SCHEMA)


def read_rasters(files: DataFrame) -> DataFrame:
    """The catalog: one row per file whose header and georeferencing decode."""
    d = decode_headers(files).filter(F.col("status") == "ok")
    return d.select(
        "raster_id", F.col("raster_id").alias("path"), "crs", "width", "height", "band_count", "dtype", "nodata",
        "transform", "tags", "layout",
    )


def _tile_batch(path: str, px: np.ndarray, tile_size: int) -> pa.RecordBatch:
    bands, height, width = px.shape
    cols = {k: [] for k in ("band", "tile_row", "tile_col", "tile_width", "tile_height")}
    values, offsets = [], [0]
    for band in range(bands):
        for tr in range(-(-height // tile_size)):
            for tc in range(-(-width // tile_size)):
                blk = px[band, tr * tile_size:(tr + 1) * tile_size, tc * tile_size:(tc + 1) * tile_size]
                cols["band"].append(band + 1)
                cols["tile_row"].append(tr)
                cols["tile_col"].append(tc)
                cols["tile_width"].append(blk.shape[1])
                cols["tile_height"].append(blk.shape[0])
                values.append(blk.astype(np.float64).ravel())
                offsets.append(offsets[-1] + blk.size)
    flat = np.concatenate(values) if values else np.empty(0)
    pixels = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.float64()))
    n = len(cols["band"])
    arrays = [pa.array([path] * n, pa.string())] + [pa.array(cols[k], pa.int32()) for k in cols] + [pixels]
    return pa.RecordBatch.from_arrays(arrays, schema=_TILES_PA)


def _decode_all(tile_size: int):
    """Each file's header row, followed by its tiles if all of it decodes, in one schema."""

    def widened(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(f.name) if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in _FILE_PA]
        return pa.RecordBatch.from_arrays(columns, schema=_FILE_PA)

    def run(batches):
        for batch in batches:
            for path, buf in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                pixels = []
                row = header_row(path, buf, lambda b, h: pixels.append(G.read_pixels(b, h)))
                yield widened(pa.RecordBatch.from_pylist([row], schema=_DECODED_PA))
                if row["status"] == "ok":
                    yield widened(_tile_batch(path, pixels[0], tile_size))

    return run


def _decoded(files: DataFrame, tile_size: int) -> DataFrame:
    ship_package(files.sparkSession)
    schema = f"{DECODED_SCHEMA}, {TILES_SCHEMA.split(', ', 1)[1]}"
    return files.select("path", "content").mapInArrow(_decode_all(tile_size), schema)


def read_pixels(files: DataFrame, tile_size: int = INGEST_TILE_SIZE) -> DataFrame:
    """Row-major ``tile_size`` square tiles of every band of every fully decodable file."""
    return _decoded(files, tile_size).filter(F.col("band").isNotNull()).select(*_TILES_PA.names)


def decode_files(files: DataFrame, tile_size: int = INGEST_TILE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Headers (as :func:`decode_headers` gives them) and tiles from a single decode of each file.

    The decoded rows are written to the checkpoint folder.  A file counts as ``ok`` only if all its
    pixels decode, and only then has it tiles.
    """
    spark = files.sparkSession
    rows = _decoded(files, tile_size)
    at = scratch_table_path(spark, "decoded")
    rows.write.parquet(at)
    rows = spark.read.schema(rows.schema).parquet(at)
    return rows.filter(F.col("status").isNotNull()).select(*_DECODED_PA.names), rows.filter(F.col("band").isNotNull()).select(*_TILES_PA.names)


def raster_tile_count(width, height, band_count, tile_size: int = INGEST_TILE_SIZE):
    """Tiles ``read_pixels`` writes for a raster."""
    return band_count * F.ceil(width / tile_size) * F.ceil(height / tile_size)


def logical_paths(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rewrite ``path`` from mirrored locations back to the URIs the mapping stands for."""
    path = F.col("path")
    for prefix, target in mapping.items():
        local = target[len("file://"):] if target.startswith("file://") else target
        seen = ("file:" if target.startswith("file:") else "") + local.rstrip("/") + "/"
        path = F.when(
            F.col("path").startswith(seen),
            F.concat(F.lit(prefix.rstrip("/") + "/"), F.substring(F.col("path"), len(seen) + 1, 1 << 30)),
        ).otherwise(path)
    return df.withColumn("path", path)


def scan_store(spark: SparkSession, root: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Scan ``root`` (a logical URI) through the store mapping, reporting logical paths."""
    from gridwarp.session import store_mapping
    from gridwarp.sinks.store import physical_uri

    mapping = store_mapping(spark) if mapping is None else mapping
    return logical_paths(scan_files(spark, physical_uri(root, mapping)), mapping)
