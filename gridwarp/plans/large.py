"""Jobs over GeoTIFFs that are too large for one row, held as chunks of their bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp import tables
from gridwarp.functions import crs as C
from gridwarp.functions import naming as N
from gridwarp.functions.projections import Projection
from gridwarp.operators.grid import as_warp_grid, code_of, default_grid, grid_transform, world_clip_grid
from gridwarp.operators.warp import warp
from gridwarp.plans.lake import warp_onto_grids
from gridwarp.plans.landing import header_info
from gridwarp.session import scratch_table_path
from gridwarp.sinks.encode import blocks_from_gathered
from gridwarp.sinks.large import write_large_files
from gridwarp.sources.chunked import decode_chunks
from gridwarp.sources.files import INGEST_TILE_SIZE

DESTINATION = "s3://geo-lake-3307/web-mercator"
BLOCK_COLUMNS = ["raster_id", "band", "block_row", "block_col", "valid", "value_min", "value_max", "value_sum"]
#: The British National Grid, on a datum of its own.
BRITISH_GRID = Projection(
    27700, "transverse_mercator", -2.0, 49.0, scale=0.9996012717, false_easting=400000.0, false_northing=-100000.0, reach=10.0,
    semi_major=6377563.396, semi_minor=6356256.909, to_wgs84=(446.448, -125.157, 542.060, 0.1502, 0.2470, 0.8421, -20.4894),
)


def readable(chunks: DataFrame, rejected_at: str) -> tuple[DataFrame, DataFrame]:
    """Parameters and tiles of the files that decode and have a known crs; a table at ``rejected_at`` lists the others."""
    headers, tiles = decode_chunks(chunks)
    known = C.is_supported(C.epsg_code(F.col("crs")))
    reason = F.when(F.col("status") == "rejected", F.col("reason")).otherwise(F.concat(F.lit("unsupported crs "), "crs"))
    headers.filter((F.col("status") == "rejected") | ~known).select(F.col("raster_id").alias("path"), reason.alias("reason")).write.parquet(rejected_at)
    return header_info(headers.filter(known)), tiles


def reproject_chunked_files(chunks: DataFrame, dst_dir: str, rejected_at: str, dst_crs: str = "EPSG:3857") -> DataFrame:
    """Warp each file onto one seamless grid and write it as one GeoTIFF, whatever its size.

    Geographic files get the world window cut to their own bounds, others their default grid.  Returns what
    each block of 256 x 256 output cells holds, for blocks with a value, and the file it is part of.
    """
    spark = chunks.sparkSession
    info, tiles = readable(chunks, rejected_at)
    projected = info.filter(~C.is_geographic(F.col("src_code")))
    grids = world_clip_grid(info, dst_crs, "intersect").unionByName(default_grid(projected, dst_crs))
    at = scratch_table_path(spark, "large-grids")
    grids.write.parquet(at)
    grids = spark.read.parquet(at)
    stem = F.regexp_replace(N.file_name(F.col("raster_id")), r"\.[^.]*$", "")
    headers = grids.join(info.select("raster_id", "band_count", "dtype", F.col("file_nodata").alias("nodata"), "tags"), "raster_id").select(
        "raster_id", "width", "height", "band_count", "dtype", F.lit(f"EPSG:{code_of(dst_crs)}").alias("crs"),
        grid_transform(F.col("res"), F.col("xmin"), F.col("ymax")).alias("transform"), "nodata", "tags",
        N.join_uri(F.lit(dst_dir), F.concat(stem, F.lit("-"), N.path_hash(F.col("raster_id")), F.lit(".tif"))).alias("dst_path"),
    )
    gathered = warp(info, as_warp_grid(grids), tiles, "nearest", tile_size=INGEST_TILE_SIZE, unique=True, blocks=True)
    at = scratch_table_path(spark, "large-blocks")
    blocks_from_gathered(gathered, headers).write.parquet(at)
    blocks = spark.read.parquet(at)
    write_large_files(headers, blocks)
    return blocks.select(*BLOCK_COLUMNS).join(headers.select("raster_id", "dst_path"), "raster_id")


def reproject_large_geotiffs(spark: SparkSession, folder: str, dst_dir: str = DESTINATION, rejected_at: str | None = None) -> DataFrame:
    """Every large landing file as one Web Mercator GeoTIFF."""
    return reproject_chunked_files(tables.large_chunks(spark, folder), dst_dir, rejected_at or scratch_table_path(spark, "rejected"))


def reproject_datum_shift(
    spark: SparkSession, folder: str, projections: Sequence[Projection] = (BRITISH_GRID,), rejected_at: str | None = None
) -> DataFrame:
    """Every large landing file on each target grid whose crs is one of ``projections``, datum shifts included."""
    with C.supplied(projections):
        info, tiles = readable(tables.large_chunks(spark, folder), rejected_at or scratch_table_path(spark, "rejected"))
        grids = tables.target_grids(spark, folder).filter(C.epsg_code(F.col("crs")).isin([p.code for p in projections]))
        return warp_onto_grids(info, grids, tiles, tile_size=INGEST_TILE_SIZE, unique=True)
