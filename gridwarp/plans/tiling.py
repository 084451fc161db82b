"""Cutting lake rasters into georeferenced child files, and copying file trees into the store.

Retiling replaces the manual single-machine tiling step: every child is built
and encoded by its own task from the lake tiles inside its window, so a huge
raster is cut by the whole cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp import tables
from gridwarp.functions import crs as C
from gridwarp.functions import naming as N
from gridwarp.plans.lake import RETILE_SIZE, child_grid
from gridwarp.plans.joins import attach_small
from gridwarp.session import scratch_table_path, ship_package
from gridwarp.sinks.files import write_files
from gridwarp.sources import geotiff as G
from gridwarp.sources.chunked import decode_chunks
from gridwarp.sources.files import INGEST_TILE_SIZE
from gridwarp.sources.lake import LAKE_TILE_SIZE, lake_tiles, distinct_tiles

RETILE_DESTINATION = "s3://geo-lake-3307/retiled"
SPLIT_DESTINATION = "s3://geo-lake-3307/split"
CHILD_SCHEMA = "raster_id string, child_row int, child_col int, content binary, valid long, value_sum double"


def _child_path(dst_dir: str):
    stem = F.regexp_replace(N.file_name(F.col("raster_id")), r"\.[^.]*$", "")
    folder = F.concat(N.path_hash(F.col("raster_id")), F.lit("-"), stem)
    name = F.concat(stem, F.lit("_r"), F.col("child_row").cast("string"), F.lit("_c"), F.col("child_col").cast("string"), F.lit(".tif"))
    return N.join_uri(F.lit(dst_dir), F.concat(folder, F.lit("/"), name))


def _encode_child(size: int, tile_size: int):
    def run(child: pd.DataFrame, tiles: pd.DataFrame) -> pd.DataFrame:
        if child.empty:
            return pd.DataFrame({k: [] for k in ("raster_id", "child_row", "child_col", "content", "valid", "value_sum")})
        h = child.iloc[0]
        dtype, bands = h["dtype"], int(h["band_count"])
        nodata = float(h["nodata"]) if bool(h["has_nodata"]) else None
        fill = 0.0 if nodata is None or (np.isnan(nodata) and dtype in G.INTEGER_TYPES) else nodata
        w, hh = int(h["width"]), int(h["height"])
        arr = np.full((bands, hh, w), fill, dtype=np.float64)
        r_base, c_base = int(h["child_row"]) * size, int(h["child_col"]) * size
        for band, tr, tc, tw, th, px in zip(tiles["band"], tiles["tile_row"], tiles["tile_col"], tiles["tile_width"], tiles["tile_height"], tiles["pixels"]):
            a = np.asarray(px, dtype=np.float64)
            if a.size != tw * th:
                raise ValueError(f"tile {tr}, {tc} of {h['raster_id']} holds {a.size} pixels, not {tw} x {th}")
            if not 1 <= band <= bands:
                continue
            r0, c0 = tr * tile_size - r_base, tc * tile_size - c_base
            if r0 < 0 or c0 < 0 or r0 >= hh or c0 >= w:
                continue
            a = a.reshape(th, tw)[: hh - r0, : w - c0]
            arr[band - 1, r0:r0 + a.shape[0], c0:c0 + a.shape[1]] = a
        transform = (float(h["a"]), float(h["b"]), float(h["x_origin"]), float(h["d"]), float(h["e"]), float(h["y_origin"]))
        tags = h["tags"]
        tags = dict(tags) if tags is not None and not isinstance(tags, float) else None
        content = G.encode(arr.astype(np.dtype(dtype)), dtype, h["crs"], transform, nodata, tags)
        real = arr[~(np.isnan(arr) | (arr == nodata))] if nodata is not None else arr[~np.isnan(arr)]
        return pd.DataFrame(
            {"raster_id": [h["raster_id"]], "child_row": [int(h["child_row"])], "child_col": [int(h["child_col"])], "content": [content],
             "valid": [real.size], "value_sum": pd.Series([float(real.sum()) if real.size else None], dtype=object)}
        )

    return run


def retile_rasters(
    catalog: DataFrame, tiles: DataFrame, size: int = RETILE_SIZE, tile_size: int = LAKE_TILE_SIZE, unique: bool = False
) -> DataFrame:
    """Encoded children of ``size`` square: raster_id, child_row, child_col, content, valid, value_sum.

    ``valid`` and ``value_sum`` are over the pixels of all bands that are neither nodata nor NaN.
    ``unique`` says that no tile comes twice.
    """
    ship_package(catalog.sparkSession)
    if size % tile_size:
        raise ValueError(f"child size must be a multiple of the tile size {tile_size}")
    per = size // tile_size
    code = C.epsg_code(F.col("crs"))
    cat = catalog.withColumn("crs_text", F.when(code.isNotNull(), F.concat(F.lit("EPSG:"), code.cast("string"))))
    children = child_grid(cat, size, with_bands=False).join(
        cat.select("raster_id", "band_count", "dtype", "nodata", F.col("nodata").isNotNull().alias("has_nodata"),
                   F.col("crs_text").alias("crs"), "tags"),
        "raster_id",
    )
    t = attach_small(tiles if unique else distinct_tiles(tiles), catalog.select("raster_id"), "raster_id", how="left_semi").withColumns(
        {"child_row": F.floor(F.col("tile_row") / per).cast("int"), "child_col": F.floor(F.col("tile_col") / per).cast("int")}
    )
    keys = ["raster_id", "child_row", "child_col"]
    return children.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInPandas(_encode_child(size, tile_size), CHILD_SCHEMA)


def retile_to_files(spark: SparkSession, folder: str, dst_dir: str = RETILE_DESTINATION, size: int = RETILE_SIZE) -> DataFrame:
    """Every lake raster cut into ``size`` square deflate GeoTIFFs; returns the child manifest."""
    cat, tl = tables.catalog(spark, folder), lake_tiles(spark, folder)
    enc = retile_rasters(cat, tl, size).withColumn("dst_path", _child_path(dst_dir))
    manifest = write_files(enc, carry=("child_row", "child_col"))
    grid = child_grid(cat, size, with_bands=False)
    return manifest.select(
        "raster_id", F.col("child_row").cast("int").alias("child_row"), F.col("child_col").cast("int").alias("child_col"),
        "dst_path",
    ).join(grid, ["raster_id", "child_row", "child_col"]).select(
        "raster_id", "child_row", "child_col", "width", "height", "x_origin", "y_origin", "dst_path"
    )


def split_chunked_files(chunks: DataFrame, dst_dir: str, rejected_at: str, size: int = RETILE_SIZE) -> DataFrame:
    """Cut GeoTIFFs held as chunks (path, offset, length, content) into ``size`` square files; returns their manifest.

    Files that lack bytes or don't decode give no output; a table at ``rejected_at`` lists them with the reason.
    """
    headers, tiles = decode_chunks(chunks)
    headers.filter(F.col("status") == "rejected").select(F.col("raster_id").alias("path"), "reason").write.parquet(rejected_at)
    catalog = headers.filter(F.col("status") == "ok")
    children = retile_rasters(catalog, tiles, size, INGEST_TILE_SIZE, unique=True).withColumn("dst_path", _child_path(dst_dir))
    keys = ["raster_id", "child_row", "child_col"]
    manifest = write_files(children, carry=("child_row", "child_col", "valid", "value_sum"))
    return manifest.join(child_grid(catalog, size, with_bands=False), keys).select(
        *keys, "width", "height", "x_origin", "y_origin", "valid", "value_sum", "dst_path"
    )


def split_large_geotiffs(spark: SparkSession, folder: str, dst_dir: str = SPLIT_DESTINATION, rejected_at: str | None = None) -> DataFrame:
    """Every large landing file cut into 1024 x 1024 GeoTIFFs, however large it is."""
    return split_chunked_files(tables.large_chunks(spark, folder), dst_dir, rejected_at or scratch_table_path(spark, "rejected"))


def copy_tree(files: DataFrame, src_root: str, dst_root: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Copy every file under ``src_root`` to the same relative path under ``dst_root``."""
    src = src_root.rstrip("/") + "/"
    sel = files.filter(F.col("path").startswith(src)).select(
        F.col("path").alias("raster_id"),
        N.join_uri(F.lit(dst_root), F.substring(F.col("path"), len(src) + 1, 1 << 30)).alias("dst_path"),
        "content",
    )
    m = write_files(sel, mapping)
    return m.select(F.col("raster_id").alias("src_path"), "dst_path", "length")


def copy_tiles_to_store(
    spark: SparkSession,
    folder: str,
    src_root: str = "s3://geo-landing-7731/raw/elevation/",
    dst_root: str = "s3://geo-lake-3307/staged/elevation/",
) -> DataFrame:
    """Copy the elevation tile tree of the landing zone into the raster store."""
    return copy_tree(tables.landing(spark, folder), src_root, dst_root)
