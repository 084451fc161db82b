"""Loading the landing-zone, lake and manifest tables from a folder of Parquet files.

A lake that takes up merges keeps the rows of each one in a partition ``merge=<number>`` of its catalog
and tile tables, the first rows in ``merge=0``.  A raster's rows in the newest merge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.plans.joins import attach_small

LANDING = "tif_files"
CATALOG = "scene_catalog"
TILES = "scene_tiles"
MANIFEST = "output_manifest"
TARGET_GRIDS = "target_grids"
LARGE_CHUNKS = "large_tif_chunks"

#: Spark's usual rows per batch when it reads Parquet, and those for tables whose rows hold pixels or whole files.
BATCH_CONF, BATCH_DEFAULT, BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize", "4096", "64"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _read_large_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table whose rows hold pixels or bytes of files.

    A batch of 4096 such rows takes hundreds of megabytes in each task.  So the session reads smaller
    ones from here on, unless it has a batch size of its own.
    """
    if spark.conf.get(BATCH_CONF, BATCH_DEFAULT) == BATCH_DEFAULT:
        spark.conf.set(BATCH_CONF, BATCH_ROWS)
    return read_table(spark, folder, name)


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return _read_large_rows(spark, folder, LANDING)


def newest_rasters(catalog: DataFrame) -> DataFrame:
    """The catalog row of each raster's newest merge, with the columns ``merge`` and ``checksum``."""
    row = F.max_by(F.struct(*catalog.columns), "merge").alias("row")
    return catalog.groupBy(F.col("raster_id").alias("id")).agg(row).select("row.*")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, CATALOG)
    return newest_rasters(rows).drop("merge", "checksum") if "merge" in rows.columns else rows


def tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's tiles, without those that a merge replaced or that a merge left behind when it broke off."""
    rows = _read_large_rows(spark, folder, TILES)
    if "merge" not in rows.columns:
        return rows
    merged = read_table(spark, folder, CATALOG).filter("merge > 0").groupBy("raster_id").agg(F.max("merge").alias("newest"))
    first = attach_small(rows.filter("merge = 0"), merged.select("raster_id"), "raster_id", how="left_anti")
    later = attach_small(rows.filter("merge > 0"), merged, "raster_id").filter("merge = newest")
    return first.unionByName(later.drop("newest")).drop("merge")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST)


def target_grids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGET_GRIDS)


def large_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return _read_large_rows(spark, folder, LARGE_CHUNKS)
