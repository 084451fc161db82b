"""Jobs over the raster lake (``scene_catalog`` + ``scene_tiles``), one function per report or warp.

Every function takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.  Warps run over every supported
raster and every stored tile.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp import tables
from gridwarp.functions import crs as C
from gridwarp.functions.naming import file_name, join_uri
from gridwarp.functions.nodata import cast_nodata, cast_ok, parse_override
from gridwarp.functions.projections import Projection
from gridwarp.operators import cells as cells_ops
from gridwarp.operators.extent import raster_extent as _raster_extent
from gridwarp.operators.extent import with_bounds
from gridwarp.operators.grid import (
    as_warp_grid,
    code_of,
    default_grid as _default_grid,
    explicit_grids,
    grid_transform,
    window_extent,
    world_clip_grid as _world_clip_grid,
)
from gridwarp.operators.pyramid import SIDE, packed_pyramid, unpacked
from gridwarp.operators.warp import warp
from gridwarp.plans.joins import attach_small
from gridwarp.session import scratch_table_path
from gridwarp.sinks.encode import assemble_files, assemble_pyramids, blocks_from_tiles
from gridwarp.sinks.files import write_files
from gridwarp.sources.lake import LAKE_TILE_SIZE, distinct_tiles, lake_tiles, raster_info, rejected_rasters, supported_rasters

HOT_MOSAIC = "s3://geo-lake-3307/mosaic/dem-global-30s.tif"
# Nodata texts the cast report tries against every raster.
CAST_TEXTS = ("-9999.9", "255", "-1", "nan", "1e12")
OVERVIEW_LIMIT = 256
OVERVIEW_DESTINATION = "s3://geo-lake-3307/overviews"
RETILE_SIZE = 1024
# Half the side of the square that web maps cover, in metres.
WEB_MAP_EDGE = 20037508.342789244
BIN_DEGREES = 10.0
# Examples of projections beyond the built-in ones, both on GRS80.
AUSTRALIAN_ALBERS = Projection(3577, "albers", 132.0, 0.0, -18.0, -36.0)
POLISH_GRID = Projection(2180, "transverse_mercator", 19.0, scale=0.9993, false_easting=500000.0, false_northing=-5300000.0, reach=10.0)


def _lake(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.catalog(spark, folder), lake_tiles(spark, folder)


def raster_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds in the raster's own CRS units and the cell size, for every catalog raster."""
    return _raster_extent(tables.catalog(spark, folder))


def georeference_cells(spark: SparkSession, folder: str) -> DataFrame:
    cat, tl = _lake(spark, folder)
    return cells_ops.georeference_cells(cat, tl)


def tile_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cells_ops.tile_cells(lake_tiles(spark, folder))


def dedupe_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return cells_ops.dedupe_tiles(lake_tiles(spark, folder))


def mask_nodata(spark: SparkSession, folder: str) -> DataFrame:
    cat, tl = _lake(spark, folder)
    return cells_ops.mask_nodata(cat, tl)


def nodata_fraction(spark: SparkSession, folder: str) -> DataFrame:
    cat, tl = _lake(spark, folder)
    return cells_ops.nodata_fraction(cat, tl)


def catalog_tile_check(spark: SparkSession, folder: str) -> DataFrame:
    cat, tl = _lake(spark, folder)
    return cells_ops.catalog_tile_check(cat, tl)


def _centres(spark: SparkSession, folder: str) -> DataFrame:
    cat, tl = _lake(spark, folder)
    return cells_ops.pixel_centres(cat, tl)


def project_web_mercator(spark: SparkSession, folder: str) -> DataFrame:
    """Geographic pixel centres to Web Mercator metres and back."""
    cen = _centres(spark, folder).filter(C.is_geographic(F.col("src_code")))
    df = cen.withColumns({"lon": F.col("x"), "lat": F.col("y"), "merc": F.lit(C.WEB_MERCATOR)})
    df = C.from_lonlat(df, "merc", "lon", "lat", "mx", "my")
    df = C.to_lonlat(df, "merc", "mx", "my", "lon2", "lat2")
    return df.select("raster_id", "row", "col", "lon", "lat", "mx", "my", "lon2", "lat2")


def project_albers(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel centres between degrees and CONUS Albers metres, whichever side the raster is on."""
    cen = _centres(spark, folder).filter(C.is_geographic(F.col("src_code")) | (F.col("src_code") == C.ALBERS_CONUS))
    geo = C.is_geographic(F.col("src_code"))
    df = cen.withColumn("alb", F.lit(C.ALBERS_CONUS))
    df = C.from_lonlat(df, "alb", "x", "y", "_ax", "_ay", active=geo)
    df = C.to_lonlat(df, "alb", "x", "y", "_lon", "_lat", active=~geo)
    return df.select(
        "raster_id", "row", "col",
        F.when(geo, F.col("x")).otherwise(F.col("_lon")).alias("lon"),
        F.when(geo, F.col("y")).otherwise(F.col("_lat")).alias("lat"),
        F.when(geo, F.col("_ax")).otherwise(F.col("x")).alias("ax"),
        F.when(geo, F.col("_ay")).otherwise(F.col("y")).alias("ay"),
    )


def project_utm(spark: SparkSession, folder: str) -> DataFrame:
    """UTM pixel centres to degrees and forward again."""
    cen = _centres(spark, folder).filter(C.is_utm(F.col("src_code")))
    df = C.to_lonlat(cen, "src_code", "x", "y", "lon", "lat")
    df = C.from_lonlat(df, "src_code", "lon", "lat", "ux2", "uy2")
    return df.select("raster_id", "row", "col", F.col("x").alias("ux"), F.col("y").alias("uy"), "lon", "lat", "ux2", "uy2")


def project_by_epsg(spark: SparkSession, folder: str, dst_crs: str = "EPSG:3857") -> DataFrame:
    """Every centre of a supported raster moved from its own CRS to ``dst_crs``."""
    cen = _centres(spark, folder).filter(C.is_supported(F.col("src_code")))
    df = cen.withColumn("_dst", F.lit(code_of(dst_crs)))
    df = C.transform_points(df, "src_code", "x", "y", "_dst", "tx", "ty")
    return df.select("raster_id", "row", "col", "tx", "ty")


def rejected_crs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rasters whose crs is NULL or unsupported."""
    return rejected_rasters(tables.catalog(spark, folder))


def _supported_info(spark: SparkSession, folder: str, override: str | None = None) -> DataFrame:
    return supported_rasters(raster_info(tables.catalog(spark, folder), override))


def default_grid(spark: SparkSession, folder: str, targets=("EPSG:3857", "EPSG:5070")) -> DataFrame:
    """Default output grid of every supported raster for each target CRS."""
    info = _supported_info(spark, folder)
    out = None
    for t in targets:
        g = _default_grid(info, t).withColumn("dst_crs", F.lit(t))
        out = g if out is None else out.unionByName(g)
    return out.select("raster_id", "width", "height", "res", "xmin", "ymax", "dst_crs")


def raster_footprints_wgs84(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude/latitude extent of every supported raster."""
    b = with_bounds(_supported_info(spark, folder))
    ext = window_extent(
        b, ["raster_id"], F.col("src_code"), F.lit(4326), F.col("left"), F.col("bottom"), F.col("right"), F.col("top")
    )
    return ext.select(
        "raster_id", F.col("xmin").alias("west"), F.col("ymin").alias("south"), F.col("xmax").alias("east"),
        F.col("ymax").alias("north"),
    )


def projection_roundtrip_check(spark: SparkSession, folder: str, targets=("EPSG:3857", "EPSG:5070")) -> DataFrame:
    """Forward-then-inverse error of every centre, per raster and target.

    A centre that projects but has no way back fails the check.
    """
    cen = _centres(spark, folder).filter(C.is_supported(F.col("src_code")))
    cw = _raster_extent(tables.catalog(spark, folder)).select("raster_id", "cell_width")
    out = None
    for t in targets:
        df = cen.withColumn("_dst", F.lit(code_of(t)))
        df = C.transform_points(df, "src_code", "x", "y", "_dst", "tx", "ty")
        df = C.transform_points(df, "_dst", "tx", "ty", "src_code", "x2", "y2")
        df = df.withColumn("err", F.when(F.col("tx").isNotNull(), F.hypot(F.col("x2") - F.col("x"), F.col("y2") - F.col("y"))))
        agg = df.groupBy("raster_id").agg(
            F.count(F.lit(1)).alias("points"),
            F.sum(F.when(F.col("tx").isNull(), 1).otherwise(0)).cast("long").alias("undefined"),
            F.max("err").alias("max_error"),
            F.count_if(F.col("tx").isNotNull() & F.col("err").isNull()).alias("lost"),
        ).withColumn("dst_crs", F.lit(t))
        out = agg if out is None else out.unionByName(agg)
    out = out.join(cw, "raster_id")
    passes = (F.col("lost") == 0) & (F.col("max_error").isNull() | (F.col("max_error") <= 1e-6 * F.col("cell_width")))
    return out.select("raster_id", "dst_crs", "points", "undefined", "max_error", passes.alias("passes"))


def cast_nodata_report(spark: SparkSession, folder: str, texts=CAST_TEXTS) -> DataFrame:
    """Every catalog raster paired with each candidate nodata text, cast to its pixel type."""
    cat = tables.catalog(spark, folder)
    cands = F.array(*[F.struct(F.lit(t).alias("text"), F.lit(parse_override(t)).alias("value")) for t in texts])
    df = cat.select("raster_id", "dtype", F.inline(cands))
    return df.select(
        "raster_id", "text", cast_nodata(F.col("value"), F.col("dtype")).alias("nodata"),
        F.coalesce(cast_ok(F.col("value"), F.col("dtype")), F.lit(False)).alias("ok"),
    )


def resolve_nodata(spark: SparkSession, folder: str, overrides=(None, "0")) -> DataFrame:
    """Effective nodata per raster for each run: no override, and each override text."""
    cat = tables.catalog(spark, folder)
    runs = F.array(
        *[F.struct(F.lit(t).cast("string").alias("override"), F.lit(parse_override(t)).cast("double").alias("value")) for t in overrides]
    )
    df = cat.select("raster_id", "dtype", "nodata", F.inline(runs))
    chosen = F.when(F.col("override").isNull(), F.col("nodata")).otherwise(F.col("value"))
    return df.select("raster_id", "override", cast_nodata(chosen, F.col("dtype")).alias("nodata"))


def copy_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each raster's dataset tags exactly as stored, NULL kept as NULL."""
    return tables.catalog(spark, folder).select("raster_id", "tags")


def output_profile(spark: SparkSession, folder: str, dst_crs: str = "EPSG:3857") -> DataFrame:
    """Output header of every supported raster: new CRS, grid and deflate, all else kept."""
    cat = tables.catalog(spark, folder)
    info = supported_rasters(raster_info(cat))
    g = _default_grid(info, dst_crs)
    df = g.join(cat, "raster_id")
    return df.select(
        "raster_id", F.lit(dst_crs).alias("crs"), g["width"].alias("width"), g["height"].alias("height"),
        "band_count", "dtype", "nodata", grid_transform(F.col("res"), F.col("xmin"), F.col("ymax")).alias("transform"),
        F.col("layout").withField("compress", F.lit("deflate")).alias("layout"), "tags",
    )


def lake_warp(
    spark: SparkSession,
    folder: str,
    method: str = "nearest",
    dst_crs: str = "EPSG:3857",
    approx: float | None = None,
    catalog_filter=None,
    grid: str = "default",
) -> DataFrame:
    """Every band of every supported lake raster warped onto its default (or world) grid."""
    cat, tl = _lake(spark, folder)
    if catalog_filter is not None:
        cat = cat.filter(catalog_filter)
    info = supported_rasters(raster_info(cat))
    fams = C.families_present(info, "src_code")
    g = _default_grid(info, dst_crs, fams) if grid == "default" else _world_clip_grid(info, dst_crs, families=fams)
    return warp(info, as_warp_grid(g), tl, method, tile_size=LAKE_TILE_SIZE, approx=approx)


def reproject(spark: SparkSession, folder: str, method: str = "nearest", dst_crs: str = "EPSG:5070") -> DataFrame:
    """The general warp operator: every lake raster onto its default grid in ``dst_crs``."""
    return lake_warp(spark, folder, method, dst_crs)


def resample_nearest(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "nearest")


def resample_bilinear(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "bilinear")


def resample_bilinear_albers(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "bilinear", "EPSG:5070")


def resample_cubic(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "cubic")


def resample_cubic_spline(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "cubic_spline")


def resample_lanczos(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "lanczos")


def resample_average(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "average")


def resample_mode(spark: SparkSession, folder: str) -> DataFrame:
    return lake_warp(spark, folder, "mode")


def reproject_approx_transform(spark: SparkSession, folder: str, tolerance: float = 0.125) -> DataFrame:
    """Nearest warp to Web Mercator with the transform interpolated along row segments."""
    return lake_warp(spark, folder, "nearest", approx=tolerance)


def _bands(info: DataFrame) -> DataFrame:
    return info.filter(F.col("band_count") >= 1).select(
        "raster_id", F.explode(F.sequence(F.lit(1), F.col("band_count"))).alias("band")
    )


def reproject_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per band of every multi-band raster: warped cells with a value and their sum."""
    out = lake_warp(spark, folder, "nearest", catalog_filter=F.col("band_count") > 1)
    per = out.groupBy("raster_id", "band").agg(F.count(F.lit(1)).alias("valid"), F.sum("value").alias("value_sum"))
    bands = _bands(_supported_info(spark, folder).filter(F.col("band_count") > 1))
    return bands.join(per, ["raster_id", "band"], "left").select(
        "raster_id", "band", F.coalesce(F.col("valid"), F.lit(0)).cast("long").alias("valid"), "value_sum"
    )


def fill_nodata(spark: SparkSession, folder: str, dst_crs: str = "EPSG:3857") -> DataFrame:
    """How many cells of each warped band get a value and how many the fill value."""
    cat, tl = _lake(spark, folder)
    info = supported_rasters(raster_info(cat))
    g = _default_grid(info, dst_crs)
    out = warp(info, as_warp_grid(g), tl, "nearest", tile_size=LAKE_TILE_SIZE)
    per = out.groupBy("raster_id", "band").agg(F.count(F.lit(1)).alias("valid"))
    base = _bands(info).join(g.select("raster_id", "width", "height"), "raster_id").join(
        info.select("raster_id", "nodata"), "raster_id"
    )
    df = base.join(per, ["raster_id", "band"], "left")
    cells = F.col("width").cast("long") * F.col("height")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    return df.select(
        "raster_id", "band", cells.alias("cells"), valid.alias("valid"), (cells - valid).alias("filled"),
        F.coalesce(F.col("nodata"), F.lit(0.0)).alias("fill_value"), F.col("nodata").alias("header_nodata"),
    )


def reproject_hot_mosaic(spark: SparkSession, folder: str, raster_id: str = HOT_MOSAIC, block: int = 256) -> DataFrame:
    """The global mosaic warped to Web Mercator on the world window, summarised per output block."""
    out = lake_warp(spark, folder, "nearest", catalog_filter=F.col("raster_id") == raster_id, grid="world")
    return out.groupBy(
        F.floor(F.col("row") / block).cast("int").alias("block_row"), F.floor(F.col("col") / block).cast("int").alias("block_col")
    ).agg(
        F.count(F.lit(1)).alias("valid"), F.min("value").alias("value_min"), F.max("value").alias("value_max"),
        F.sum("value").alias("value_sum"),
    )


def _pyramid(spark: SparkSession, folder: str, dst_crs: str, limit: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Warped lake rasters halved until they fit one ``limit`` square tile: their info, grids with level counts, and packed blocks."""
    cat, tl = _lake(spark, folder)
    info = supported_rasters(raster_info(cat, keep_tags=True))
    # The smallest k with ceil(size / 2^k) <= limit, that is ceil(log2(size / limit)).
    levels = F.ceil(F.log2(F.greatest("width", "height").cast("double") / limit) - 1e-12)
    grids = _default_grid(info, dst_crs).withColumn("levels", F.greatest(F.lit(0), levels).cast("int"))
    gathered = warp(info, as_warp_grid(grids), tl, "nearest", tile_size=LAKE_TILE_SIZE, blocks=True)
    return info, grids, packed_pyramid(gathered, grids.join(info.select("raster_id", "dtype"), "raster_id").withColumnRenamed("levels", "left"))


def overview_pyramid(spark: SparkSession, folder: str, dst_crs: str = "EPSG:3857", limit: int = OVERVIEW_LIMIT) -> DataFrame:
    """Overview levels of each warped raster by 2 x 2 averaging until it fits one ``limit`` square tile."""
    _, grids, blocks = _pyramid(spark, folder, dst_crs, limit)
    levels = grids.select("raster_id", "levels")
    coarser = attach_small(blocks, levels, "raster_id").filter(F.col("left") < F.col("levels"))
    cells = attach_small(unpacked(coarser), levels, "raster_id").select("raster_id", "band", (F.col("levels") - F.col("left")).alias("level"), "x", "y", F.posexplode("values").alias("i", "value"))
    row, col = F.col("y") * SIDE + F.floor(F.col("i") / SIDE), F.col("x") * SIDE + F.col("i") % SIDE
    return cells.filter(~F.isnan("value")).select("raster_id", "band", "level", row.cast("int").alias("row"), col.cast("int").alias("col"), "value")


def web_map_tiles(spark: SparkSession, folder: str, tiles_at: str | None = None) -> DataFrame:
    """Every lake raster as web map tiles, from the zoom that keeps its resolution down to 0.

    The tiles' values are written to a table at ``tiles_at``, by raster, band, zoom (z), column (x) and row (y).
    """
    cat, tl = _lake(spark, folder)
    info = supported_rasters(raster_info(cat))
    # The whole square is one tile at zoom 0; a level is fine enough if its cells are no larger than the raster's.
    cell = 2 * WEB_MAP_EDGE / 256
    zoom = F.greatest(F.lit(0), F.ceil(F.log2(cell / (1.000001 * F.col("res"))))).cast("int")
    zooms = _default_grid(info, "EPSG:3857").select("raster_id", "dst_code", zoom.alias("left"))
    size, width = cell / F.pow(F.lit(2.0), "left"), (256 * F.pow(F.lit(2.0), "left")).cast("int")
    edge, zero = F.lit(WEB_MAP_EDGE), F.lit(0.0)
    grids = zooms.select("raster_id", "dst_code", size.alias("ga"), zero.alias("gb"), (-edge).alias("gc"), zero.alias("gd"), (-size).alias("ge"), edge.alias("gf"),
                         width.alias("gw"), width.alias("gh"))
    gathered = warp(info, grids, tl, "nearest", tile_size=LAKE_TILE_SIZE, blocks=True)
    blocks = unpacked(packed_pyramid(gathered, zooms.join(info.select("raster_id", "dtype"), "raster_id"))).withColumnRenamed("left", "z").drop("dtype")
    tiles_at = tiles_at or scratch_table_path(spark, "web-map-tiles")
    blocks.write.parquet(tiles_at)
    return spark.read.schema(blocks.schema).parquet(tiles_at).select("raster_id", "band", "z", "x", "y", "valid", "value_min", "value_max", "value_sum")


def overview_files(spark: SparkSession, folder: str, dst_dir: str = OVERVIEW_DESTINATION, dst_crs: str = "EPSG:3857", limit: int = OVERVIEW_LIMIT) -> DataFrame:
    """Every lake raster as one GeoTIFF that holds its overview levels as further images."""
    info, grids, blocks = _pyramid(spark, folder, dst_crs, limit)
    headers = grids.join(info.select("raster_id", "band_count", "dtype", "nodata", "tags"), "raster_id").select(
        "raster_id", "width", "height", "levels", "band_count", "dtype", F.lit(dst_crs).alias("crs"),
        grid_transform(F.col("res"), F.col("xmin"), F.col("ymax")).alias("transform"), "nodata", "tags",
    )
    stem = F.regexp_replace(file_name(F.col("raster_id")), r"\.[^.]*$", "")
    files = assemble_pyramids(headers, blocks).withColumn("dst_path", join_uri(F.lit(dst_dir), F.concat(stem, F.lit("-"), F.md5("raster_id"), F.lit(".tif"))))
    at = scratch_table_path(spark, "overview-files")
    files.write.parquet(at)
    files = spark.read.schema(files.schema).parquet(at)
    write_files(files)
    return files.join(headers.select("raster_id", "width", "height", F.col("levels").alias("overviews")), "raster_id").select(
        "raster_id", "dst_path", "width", "height", "overviews", "content")


def retile(spark: SparkSession, folder: str, size: int = RETILE_SIZE) -> DataFrame:
    """Children of ``size`` square covering every catalog raster, with their origin and valid pixels."""
    cat, tl = _lake(spark, folder)
    if size % LAKE_TILE_SIZE:
        raise ValueError(f"child size must be a multiple of {LAKE_TILE_SIZE}")
    per = size // LAKE_TILE_SIZE
    t = cells_ops.catalog_tiles(cat, tl, "nodata")
    t = t.select(
        "raster_id", "band",
        F.floor(F.col("tile_row") / per).cast("int").alias("child_row"),
        F.floor(F.col("tile_col") / per).cast("int").alias("child_col"),
        F.size(F.filter("pixels", lambda v: ~(F.isnan(v) | F.coalesce(v == F.col("nodata"), F.lit(False))))).alias("n"),
    )
    valid = t.groupBy("raster_id", "band", "child_row", "child_col").agg(F.sum("n").cast("long").alias("valid"))
    children = child_grid(cat, size)
    return children.join(valid, ["raster_id", "band", "child_row", "child_col"], "left").select(
        "raster_id", "band", "child_row", "child_col", "width", "height", "x_origin", "y_origin",
        F.coalesce(F.col("valid"), F.lit(0)).cast("long").alias("valid"),
    )


def child_grid(cat: DataFrame, size: int, with_bands: bool = True) -> DataFrame:
    """Every child window of every raster: position, size and the map origin of its first pixel."""
    base = cat.select(
        "raster_id", "width", "height", "band_count", *[F.col(f"transform.{k}").alias(k) for k in "abcdef"],
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("height") / size).cast("int") - 1)).alias("child_row"),
    ).filter(F.col("height") > 0)
    base = base.withColumn("child_col", F.explode(F.sequence(F.lit(0), F.ceil(F.col("width") / size).cast("int") - 1)))
    base = base.filter(F.col("width") > 0)
    if with_bands:
        base = base.filter(F.col("band_count") >= 1).withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.col("band_count")))
        )
    cs, rs = F.col("child_col") * size, F.col("child_row") * size
    return base.select(
        "raster_id", *(["band"] if with_bands else []), "child_row", "child_col",
        F.least(F.lit(size), F.col("width") - cs).cast("int").alias("width"),
        F.least(F.lit(size), F.col("height") - rs).cast("int").alias("height"),
        (F.col("c") + F.col("a") * cs + F.col("b") * rs).alias("x_origin"),
        (F.col("f") + F.col("d") * cs + F.col("e") * rs).alias("y_origin"),
        *[F.col(k) for k in "abcdef"],
    )


def encode_geotiff(spark: SparkSession, folder: str) -> DataFrame:
    """Each supported lake raster assembled into one deflate GeoTIFF in memory."""
    cat, tl = _lake(spark, folder)
    code = C.epsg_code(F.col("crs"))
    headers = cat.filter(C.is_supported(code)).select(
        "raster_id", "width", "height", "band_count", "dtype", F.concat(F.lit("EPSG:"), code.cast("string")).alias("crs"),
        "transform", "nodata", "tags",
    )
    td = attach_small(distinct_tiles(tl), headers.select("raster_id"), "raster_id", how="left_semi")
    blocks = blocks_from_tiles(td, headers, LAKE_TILE_SIZE)
    enc = assemble_files(headers, blocks, keep_tags=True)
    return enc.select("raster_id", file_name(F.col("raster_id")).alias("file_name"), "length", "content")


def _grid_bins(df: DataFrame, keys: list[str]) -> DataFrame:
    """Explode a lon/lat extent (xmin, xmax, ymin, ymax) into the fixed-size bins it touches."""
    b = BIN_DEGREES
    df = df.withColumns(
        {
            "_bx0": F.floor((F.col("xmin") + 180) / b).cast("int") - 1,
            "_bx1": F.floor((F.col("xmax") + 180) / b).cast("int") + 1,
            "_by0": F.floor((F.col("ymin") + 90) / b).cast("int") - 1,
            "_by1": F.floor((F.col("ymax") + 90) / b).cast("int") + 1,
        }
    )
    df = df.withColumn("bx", F.explode(F.sequence("_bx0", "_bx1"))).withColumn("by", F.explode(F.sequence("_by0", "_by1")))
    return df.select(*keys, "bx", "by", "xmin", "xmax", "ymin", "ymax")


def warp_onto_grids(
    info: DataFrame, target_grids: DataFrame, tiles: DataFrame, method: str = "nearest", tile_size: int = LAKE_TILE_SIZE, unique: bool = False
) -> DataFrame:
    """Every raster warped onto each explicit grid with a supported crs that its footprint overlaps."""
    grids = explicit_grids(target_grids).filter(F.col("supported"))
    rb = with_bounds(info)
    r_ext = window_extent(rb, ["raster_id"], F.col("src_code"), F.lit(4326), F.col("left"), F.col("bottom"), F.col("right"), F.col("top"))
    g_b = grids.withColumns(
        {
            "_x0": F.col("gc"), "_x1": F.col("gc") + F.col("ga") * F.col("gw"),
            "_y0": F.col("gf") + F.col("ge") * F.col("gh"), "_y1": F.col("gf"),
        }
    )
    g_ext = window_extent(
        g_b, ["grid_id"], F.col("dst_code"), F.lit(4326), F.least("_x0", "_x1"), F.least("_y0", "_y1"),
        F.greatest("_x0", "_x1"), F.greatest("_y0", "_y1"),
    )
    pairs = (
        _grid_bins(r_ext, ["raster_id"]).alias("r")
        .join(_grid_bins(g_ext, ["grid_id"]).alias("g"), ["bx", "by"])
        .select("raster_id", "grid_id")
        .distinct()
    )
    wg = pairs.join(grids.select("grid_id", "dst_code", "ga", "gb", "gc", "gd", "ge", "gf", "gw", "gh"), "grid_id")
    out = warp(info, wg, tiles, method, tile_size=tile_size, grid_key="grid_id", unique=unique)
    return out.select("grid_id", "raster_id", "band", "row", "col", "value")


def reproject_to_target_grid(spark: SparkSession, folder: str, method: str = "nearest") -> DataFrame:
    """Every lake raster warped onto each supported explicit target grid its footprint overlaps."""
    cat, tl = _lake(spark, folder)
    return warp_onto_grids(supported_rasters(raster_info(cat)), tables.target_grids(spark, folder), tl, method)


def reproject_extra_crs(
    spark: SparkSession, folder: str, projections: Sequence[Projection] = (AUSTRALIAN_ALBERS, POLISH_GRID), rejected_at: str | None = None
) -> DataFrame:
    """Every lake raster on its default grid in each of ``projections``, which are also accepted as its own crs.

    Rasters whose crs is missing or still unknown are listed, with the reason, in a table at ``rejected_at``.
    """
    with C.supplied(projections):
        cat, tl = _lake(spark, folder)
        rejected_rasters(cat).write.parquet(rejected_at or scratch_table_path(spark, "rejected"))
        info = supported_rasters(raster_info(cat))
        fams = C.families_present(info, "src_code") | {str(p.code) for p in projections}
        targets = [f"EPSG:{p.code}" for p in projections]
        grids = [as_warp_grid(_default_grid(info, t, fams)).withColumn("dst_crs", F.lit(t)) for t in targets]
        out = warp(info, reduce(DataFrame.unionByName, grids), tl, grid_key="dst_crs")
        return out.select("dst_crs", "raster_id", "band", "row", "col", "value")


def rejected_target_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Target grids whose crs this engine cannot project."""
    return explicit_grids(tables.target_grids(spark, folder)).filter(~F.col("supported")).select(
        "grid_id", "name", "crs", F.lit("unsupported crs").alias("reason")
    )


# Reference SQL (DuckDB) for the tag report.
COPY_TAGS_SQL = "SELECT raster_id, tags FROM scene_catalog"

_CAST_SQL = """CASE dtype
  WHEN 'float64' THEN {v}
  WHEN 'float32' THEN CAST(CAST({v} AS FLOAT) AS DOUBLE)
  WHEN 'uint8' THEN CASE WHEN NOT isnan({v}) AND {v} > -1 AND {v} < 256 THEN trunc({v}) END
  WHEN 'uint16' THEN CASE WHEN NOT isnan({v}) AND {v} > -1 AND {v} < 65536 THEN trunc({v}) END
  WHEN 'int16' THEN CASE WHEN NOT isnan({v}) AND {v} > -32769 AND {v} < 32768 THEN trunc({v}) END
  WHEN 'uint32' THEN CASE WHEN NOT isnan({v}) AND {v} > -1 AND {v} < 4294967296 THEN trunc({v}) END
  WHEN 'int32' THEN CASE WHEN NOT isnan({v}) AND {v} > -2147483649 AND {v} < 2147483648 THEN trunc({v}) END
END"""

# Reference SQL (DuckDB) for the nodata reports and the retile table.
CAST_NODATA_SQL = f"""
WITH t AS (SELECT * FROM (VALUES ('-9999.9', CAST(-9999.9 AS DOUBLE)), ('255', CAST(255 AS DOUBLE)),
                                 ('-1', CAST(-1 AS DOUBLE)), ('nan', CAST('nan' AS DOUBLE)),
                                 ('1e12', CAST(1e12 AS DOUBLE))) v(text, value)),
r AS (SELECT c.raster_id, c.dtype, t.text, t.value FROM scene_catalog c CROSS JOIN t)
SELECT raster_id, text, {_CAST_SQL.format(v="value")} AS nodata,
       CASE WHEN dtype IN ('float32', 'float64') THEN true ELSE ({_CAST_SQL.format(v="value")}) IS NOT NULL END AS ok
FROM r
"""

RESOLVE_NODATA_SQL = f"""
WITH runs AS (SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE)), ('0', CAST(0 AS DOUBLE))) v(override, value)),
r AS (SELECT c.raster_id, c.dtype, runs.override,
             CASE WHEN runs.override IS NULL THEN c.nodata ELSE runs.value END AS v
      FROM scene_catalog c CROSS JOIN runs)
SELECT raster_id, override, {_CAST_SQL.format(v="v")} AS nodata FROM r
"""

RETILE_SQL = """
WITH t AS (SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) * FROM scene_tiles
           WHERE raster_id IN (SELECT raster_id FROM scene_catalog)),
px AS (SELECT t.raster_id, t.band, t.tile_row, t.tile_col, c.nodata, unnest(t.pixels) AS x
       FROM t JOIN scene_catalog c USING (raster_id)),
v AS (SELECT raster_id, band, CAST(floor(tile_row / 16) AS INTEGER) AS child_row,
             CAST(floor(tile_col / 16) AS INTEGER) AS child_col,
             count(*) FILTER (WHERE NOT (isnan(x) OR coalesce(x = nodata, false))) AS valid
      FROM px GROUP BY ALL),
c1 AS (SELECT *, unnest(range(CAST(ceil(height / 1024) AS BIGINT))) AS r FROM scene_catalog WHERE height > 0),
c2 AS (SELECT *, unnest(range(CAST(ceil(width / 1024) AS BIGINT))) AS cc FROM c1 WHERE width > 0),
c3 AS (SELECT *, unnest(range(1, band_count + 1)) AS b FROM c2 WHERE band_count >= 1),
ch AS (SELECT raster_id, CAST(b AS INTEGER) AS band, CAST(r AS INTEGER) AS child_row, CAST(cc AS INTEGER) AS child_col,
              CAST(least(1024, width - 1024 * cc) AS INTEGER) AS width, CAST(least(1024, height - 1024 * r) AS INTEGER) AS height,
              transform.c + transform.a * CAST(cc * 1024 AS INTEGER) + transform.b * CAST(r * 1024 AS INTEGER) AS x_origin,
              transform.f + transform.d * CAST(cc * 1024 AS INTEGER) + transform.e * CAST(r * 1024 AS INTEGER) AS y_origin
       FROM c3)
SELECT ch.*, CAST(coalesce(v.valid, 0) AS BIGINT) AS valid
FROM ch LEFT JOIN v USING (raster_id, band, child_row, child_col)
"""
