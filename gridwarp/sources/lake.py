"""The raster lake: a header catalog plus row-major pixel tiles per band.

Lake tiles are ``tile_size`` x ``tile_size`` blocks counted from the raster's
top-left corner, smaller at the right and bottom edges.  Storage is sparse:
absent tiles read as nodata.  Retried writes leave exact copies of tile rows,
so every consumer first keeps one row per tile key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp import tables
from gridwarp.functions import crs as C
from gridwarp.functions.nodata import cast_nodata

TILE_KEY = ["raster_id", "band", "tile_row", "tile_col"]
LAKE_TILE_SIZE = 64
TILE_COLUMNS = TILE_KEY + ["tile_width", "tile_height", "pixels"]


def lake_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's tiles, all of :data:`LAKE_TILE_SIZE`.

    Merged lakes also hold larger tiles, whose ``tile_size`` is a multiple of it; these are cut up.
    """
    tiles, size = tables.tiles(spark, folder), LAKE_TILE_SIZE
    if "tile_size" not in tiles.columns:
        return tiles
    across, per = F.ceil(F.col("tile_width") / size).cast("int"), (F.col("tile_size") / size).cast("int")

    def part(k):
        row, col = F.floor(k / across).cast("int"), k % across
        width, height = (F.least(F.lit(size), F.col(side) - at * size) for side, at in (("tile_width", col), ("tile_height", row)))
        rows = F.transform(F.sequence(F.lit(0), height - 1), lambda r: F.slice("pixels", (row * size + r) * F.col("tile_width") + col * size + 1, width))
        return F.struct(
            (F.col("tile_row") * per + row).alias("tile_row"), (F.col("tile_col") * per + col).alias("tile_col"), width.alias("tile_width"),
            height.alias("tile_height"), F.when(F.col("tile_size") == size, F.col("pixels")).otherwise(F.flatten(rows)).alias("pixels"),
        )

    parts = F.transform(F.sequence(F.lit(0), across * F.ceil(F.col("tile_height") / size).cast("int") - 1), part)
    return tiles.select("raster_id", "band", F.inline(parts))


def distinct_tiles(tiles: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per tile key; ``copies`` counts the input rows that had it.

    Rows sharing a key are exact copies, so grouping on every column keeps one of
    each with a hash aggregate (no sort of the wide pixel rows; NaN equals NaN).
    The tiles are hash-partitioned by (raster_id, tile_row, tile_col) first, which
    spreads a raster with very many tiles over all tasks and keeps every band of a
    tile position in one partition for the steps that follow.
    """
    spread = tiles.select(*TILE_COLUMNS).repartition("raster_id", "tile_row", "tile_col")
    if with_copies:
        return spread.groupBy(*TILE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return spread.distinct()


def raster_info(catalog: DataFrame, nodata_override: str | None = None, keep_tags: bool = False) -> DataFrame:
    """Catalog rows flattened for warping: EPSG code, affine terms, effective nodata."""
    from gridwarp.functions.nodata import resolve_nodata

    cols = [
        F.col("raster_id"),
        C.epsg_code(F.col("crs")).alias("src_code"),
        F.col("transform.a").alias("a"),
        F.col("transform.b").alias("b"),
        F.col("transform.c").alias("c"),
        F.col("transform.d").alias("d"),
        F.col("transform.e").alias("e"),
        F.col("transform.f").alias("f"),
        "width",
        "height",
        "band_count",
        "dtype",
        resolve_nodata(F.col("nodata"), F.col("dtype"), nodata_override).alias("nodata"),
    ]
    if keep_tags:
        cols.append("tags")
    return catalog.select(*cols)


def supported_rasters(info: DataFrame) -> DataFrame:
    return info.filter(C.is_supported(F.col("src_code")))


def rejected_rasters(catalog: DataFrame) -> DataFrame:
    """Catalog rasters whose crs is NULL or not supported, with a reason."""
    code = C.epsg_code(F.col("crs"))
    return catalog.filter(~C.is_supported(code)).select(
        "raster_id",
        "crs",
        F.when(F.col("crs").isNull(), F.lit("no crs")).otherwise(F.lit("unsupported crs")).alias("reason"),
    )


def file_nodata(catalog: DataFrame) -> DataFrame:
    return catalog.select("raster_id", cast_nodata(F.col("nodata"), F.col("dtype")).alias("nodata"))
