"""Pixel-level views of lake tiles: cells, masking, coverage and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwarp.functions import crs as C
from gridwarp.functions.nodata import is_masked
from gridwarp.operators.extent import flatten_transform, inverse_affine
from gridwarp.plans.joins import attach_small
from gridwarp.sources.lake import LAKE_TILE_SIZE, TILE_KEY, distinct_tiles


def tile_cells(tiles: DataFrame, tile_size: int = LAKE_TILE_SIZE, deduplicate: bool = True) -> DataFrame:
    """One row per stored pixel: raster_id, band, row, col, value (raw, sentinels and NaN kept)."""
    t = distinct_tiles(tiles) if deduplicate else tiles
    t = t.select(*TILE_KEY, "tile_width", F.posexplode("pixels").alias("i", "value"))
    return t.select(
        "raster_id",
        "band",
        (F.col("tile_row") * tile_size + F.floor(F.col("i") / F.col("tile_width"))).cast("int").alias("row"),
        (F.col("tile_col") * tile_size + F.col("i") % F.col("tile_width")).cast("int").alias("col"),
        "value",
    )


def catalog_tiles(catalog: DataFrame, tiles: DataFrame, *columns: str) -> DataFrame:
    """Distinct tiles that belong to a catalog raster (orphans dropped), with the given catalog columns."""
    return attach_small(distinct_tiles(tiles), catalog.select("raster_id", *columns), "raster_id", how="inner" if columns else "left_semi")


def mask_nodata(catalog: DataFrame, tiles: DataFrame, tile_size: int = LAKE_TILE_SIZE) -> DataFrame:
    """Stored pixels with nodata and NaN turned into NULL before any resampling."""
    t = catalog_tiles(catalog, tiles, "nodata")
    t = t.select(*TILE_KEY, "tile_width", "nodata", F.posexplode("pixels").alias("i", "raw"))
    return t.select(
        "raster_id",
        "band",
        (F.col("tile_row") * tile_size + F.floor(F.col("i") / F.col("tile_width"))).cast("int").alias("row"),
        (F.col("tile_col") * tile_size + F.col("i") % F.col("tile_width")).cast("int").alias("col"),
        F.when(~is_masked(F.col("raw"), F.col("nodata")), F.col("raw")).alias("value"),
    )


def dedupe_tiles(tiles: DataFrame) -> DataFrame:
    """One row per tile key, with the number of copies retried writes left behind."""
    return distinct_tiles(tiles, with_copies=True).select(
        *TILE_KEY, "tile_width", "tile_height", "pixels", "copies"
    )


def nodata_fraction(catalog: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per raster and band: grid cells, stored pixels, nodata pixels, valid pixels and their share."""
    counted = catalog_tiles(catalog, tiles, "nodata")
    counted = counted.select(
        "raster_id",
        "band",
        F.size("pixels").alias("n"),
        F.size(F.filter("pixels", lambda v: is_masked(v, F.col("nodata")))).alias("masked"),
    )
    per_band = counted.groupBy("raster_id", "band").agg(
        F.sum("n").alias("stored"), F.sum("masked").alias("nodata_cells")
    )
    bands = catalog.filter(F.col("band_count") >= 1).select(
        "raster_id",
        (F.col("width").cast("long") * F.col("height")).alias("cells"),
        F.explode(F.sequence(F.lit(1), F.col("band_count"))).alias("band"),
    )
    out = bands.join(per_band, ["raster_id", "band"], "left").fillna(0, ["stored", "nodata_cells"])
    return out.select(
        "raster_id",
        "band",
        "cells",
        F.col("stored").cast("long").alias("stored"),
        F.col("nodata_cells").cast("long").alias("nodata_cells"),
        (F.col("stored") - F.col("nodata_cells")).cast("long").alias("valid"),
        F.try_divide((F.col("stored") - F.col("nodata_cells")).cast("double"), F.col("cells")).alias("valid_fraction"),
    )


def catalog_tile_check(catalog: DataFrame, tiles: DataFrame, tile_size: int = LAKE_TILE_SIZE) -> DataFrame:
    """One row per problem found before warping, each problem once.

    Kinds: orphan_tile, no_tiles, duplicate_tile, out_of_range, bad_size, unsupported_crs.
    Only tile keys and sizes are shuffled, never pixel arrays.
    """
    keys = tiles.select(*TILE_KEY, "tile_width", "tile_height", F.size("pixels").alias("n"))
    per_key = keys.groupBy(*TILE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("tile_width").alias("tile_width"),
        F.max("tile_height").alias("tile_height"),
        F.max("n").alias("n"),
    )
    cat = catalog.select("raster_id", "width", "height", "band_count", "crs")
    joined = per_key.join(cat, "raster_id", "left")
    ts = tile_size
    exp_w = F.least(F.lit(ts), F.col("width") - F.col("tile_col") * ts)
    exp_h = F.least(F.lit(ts), F.col("height") - F.col("tile_row") * ts)
    in_cat = F.col("width").isNotNull()
    out_of_range = (
        (F.col("band") < 1)
        | (F.col("band") > F.col("band_count"))
        | (F.col("tile_row") < 0)
        | (F.col("tile_col") < 0)
        | (F.col("tile_row") >= F.ceil(F.col("height") / ts))
        | (F.col("tile_col") >= F.ceil(F.col("width") / ts))
    )
    bad_size = (
        (F.col("tile_width") != exp_w)
        | (F.col("tile_height") != exp_h)
        | (F.col("n") != F.col("tile_width") * F.col("tile_height"))
    )
    kinds = F.array_compact(
        F.array(
            F.when(~in_cat, F.lit("orphan_tile")),
            F.when(F.col("rows") > 1, F.lit("duplicate_tile")),
            F.when(in_cat & out_of_range, F.lit("out_of_range")),
            F.when(in_cat & bad_size, F.lit("bad_size")),
        )
    )
    tile_problems = joined.select(F.explode(kinds).alias("kind"), *TILE_KEY)
    with_tiles = per_key.select("raster_id").distinct()
    no_tiles = cat.join(with_tiles, "raster_id", "left_anti").select(
        F.lit("no_tiles").alias("kind"), "raster_id"
    )
    bad_crs = cat.filter(~C.is_supported(C.epsg_code(F.col("crs")))).select(
        F.lit("unsupported_crs").alias("kind"), "raster_id"
    )
    raster_problems = no_tiles.unionByName(bad_crs).select(
        "kind", "raster_id", F.lit(None).cast("int").alias("band"), F.lit(None).cast("int").alias("tile_row"),
        F.lit(None).cast("int").alias("tile_col"),
    )
    return tile_problems.select("kind", *TILE_KEY).unionByName(raster_problems)


def tile_positions(headers: DataFrame, tiles: DataFrame, tile_size: int = LAKE_TILE_SIZE) -> DataFrame:
    """Distinct stored pixel positions (any band) of the rasters in ``headers``: row, col and the headers' columns.

    Bands and copies of a tile are merged while each tile is still one row, so no pixel is shuffled or held for
    comparison.  The number of partitions is fixed: tiles without their pixels are so small that all of them
    would else end up in one task, which would then work on all pixels.
    """
    keys = ["raster_id", "tile_row", "tile_col"]
    parts = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shape = F.struct(F.col("tile_width").alias("w"), F.size("pixels").alias("n"))
    tile = tiles.select(*keys, shape.alias("shape")).filter("shape.n > 0").repartition(parts, *keys)
    tile = attach_small(tile.groupBy(*keys).agg(F.collect_set("shape").alias("shapes")), headers, "raster_id")
    # Pixels are numbered along rows as wide as the widest tile of their place.
    wide = F.array_max("shapes.w")
    numbers = F.transform("shapes", lambda s: F.transform(F.sequence(F.lit(0), s.n - 1), lambda i: (F.floor(i / s.w) * wide + i % s.w).cast("int")))
    own = F.sequence(F.lit(0), F.get("shapes", F.lit(0)).n - 1)
    pixel = F.when(F.size("shapes") == 1, own).otherwise(F.array_distinct(F.flatten(numbers)))
    carried = [c for c in headers.columns if c != "raster_id"]
    pos = tile.select(*keys, *carried, wide.alias("_wide"), F.explode(pixel).alias("_i"))
    return pos.select(
        "raster_id",
        (F.col("tile_row") * tile_size + F.floor(F.col("_i") / F.col("_wide"))).cast("int").alias("row"),
        (F.col("tile_col") * tile_size + F.col("_i") % F.col("_wide")).cast("int").alias("col"),
        *carried,
    )


def _located(headers: DataFrame, tiles: DataFrame, tile_size: int) -> DataFrame:
    """Stored pixel positions with x, y: their centres in the CRS of their raster, whose affine terms are in ``headers``."""
    a, b, c, d, e, f = (F.col(k) for k in "abcdef")
    cc, rr = F.col("col") + 0.5, F.col("row") + 0.5
    return tile_positions(headers, tiles, tile_size).withColumns({"x": a * cc + b * rr + c, "y": d * cc + e * rr + f})


def georeference_cells(catalog: DataFrame, tiles: DataFrame, tile_size: int = LAKE_TILE_SIZE) -> DataFrame:
    """Map coordinates of every stored pixel centre in its raster's CRS, and back to pixel position."""
    df = _located(flatten_transform(catalog).select("raster_id", *"abcdef"), tiles, tile_size)
    u, v = inverse_affine(*(F.col(k) for k in "abcdef"), F.col("x"), F.col("y"))
    return df.select("raster_id", "row", "col", "x", "y", u.alias("u"), v.alias("v"))


def pixel_centres(catalog: DataFrame, tiles: DataFrame, tile_size: int = LAKE_TILE_SIZE) -> DataFrame:
    """Pixel centres with the raster's EPSG code: raster_id, row, col, x, y, src_code."""
    headers = flatten_transform(catalog).select("raster_id", *"abcdef", C.epsg_code(F.col("crs")).alias("src_code"))
    return _located(headers, tiles, tile_size).select("raster_id", "row", "col", "x", "y", "src_code")


TILE_CELLS_SQL = """
WITH t AS (SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) * FROM scene_tiles)
SELECT raster_id, band,
       CAST(tile_row * 64 + (i - 1) // tile_width AS INTEGER) AS "row",
       CAST(tile_col * 64 + (i - 1) % tile_width AS INTEGER) AS col,
       pixels[i] AS value
FROM t, LATERAL (SELECT unnest(range(1, len(pixels) + 1)) AS i)
"""

NODATA_FRACTION_SQL = """
WITH t AS (SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) * FROM scene_tiles
           WHERE raster_id IN (SELECT raster_id FROM scene_catalog)),
px AS (SELECT t.raster_id, t.band, unnest(t.pixels) AS v, c.nodata FROM t JOIN scene_catalog c USING (raster_id)),
agg AS (SELECT raster_id, band, count(*) AS stored,
               count(*) FILTER (WHERE isnan(v) OR v = nodata) AS nodata_cells FROM px GROUP BY ALL),
bands AS (SELECT raster_id, CAST(width AS BIGINT) * height AS cells, unnest(range(1, band_count + 1)) AS band
          FROM scene_catalog)
SELECT b.raster_id, CAST(b.band AS INTEGER) AS band, b.cells,
       CAST(coalesce(stored, 0) AS BIGINT) AS stored, CAST(coalesce(nodata_cells, 0) AS BIGINT) AS nodata_cells,
       CAST(coalesce(stored, 0) - coalesce(nodata_cells, 0) AS BIGINT) AS valid,
       (coalesce(stored, 0) - coalesce(nodata_cells, 0)) / b.cells AS valid_fraction
FROM bands b LEFT JOIN agg a ON a.raster_id = b.raster_id AND a.band = b.band
"""

DEDUPE_TILES_SQL = """
SELECT raster_id, band, tile_row, tile_col, any_value(tile_width) AS tile_width,
       any_value(tile_height) AS tile_height, any_value(pixels) AS pixels, count(*) AS copies
FROM scene_tiles GROUP BY raster_id, band, tile_row, tile_col
"""

MASK_NODATA_SQL = """
WITH t AS (SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) * FROM scene_tiles
           WHERE raster_id IN (SELECT raster_id FROM scene_catalog)),
px AS (SELECT t.raster_id, t.band, t.tile_row, t.tile_col, t.tile_width, c.nodata,
              unnest(range(1, len(t.pixels) + 1)) AS i, unnest(t.pixels) AS raw
       FROM t JOIN scene_catalog c USING (raster_id))
SELECT raster_id, band,
       CAST(tile_row * 64 + (i - 1) // tile_width AS INTEGER) AS "row",
       CAST(tile_col * 64 + (i - 1) % tile_width AS INTEGER) AS col,
       CASE WHEN isnan(raw) OR coalesce(raw = nodata, false) THEN NULL ELSE raw END AS value
FROM px
"""

GEOREFERENCE_CELLS_SQL = """
WITH t AS (SELECT DISTINCT raster_id, tile_row, tile_col, tile_width, len(pixels) AS n FROM scene_tiles
           WHERE raster_id IN (SELECT raster_id FROM scene_catalog) AND len(pixels) > 0),
i AS (SELECT raster_id, tile_row, tile_col, tile_width, unnest(range(0, n)) AS i FROM t),
p AS (SELECT DISTINCT raster_id, CAST(tile_row * 64 + i // tile_width AS INTEGER) AS "row",
             CAST(tile_col * 64 + i % tile_width AS INTEGER) AS col FROM i),
xy AS (SELECT p.raster_id, p."row", p.col, c.transform AS tr,
              c.transform.a * (p.col + 0.5) + c.transform.b * (p."row" + 0.5) + c.transform.c AS x,
              c.transform.d * (p.col + 0.5) + c.transform.e * (p."row" + 0.5) + c.transform.f AS y
       FROM p JOIN scene_catalog c USING (raster_id))
SELECT raster_id, "row", col, x, y,
       (tr.e * (x - tr.c) - tr.b * (y - tr.f)) / (tr.a * tr.e - tr.b * tr.d) AS u,
       (tr.a * (y - tr.f) - tr.d * (x - tr.c)) / (tr.a * tr.e - tr.b * tr.d) AS v
FROM xy
"""

CATALOG_TILE_CHECK_SQL = """
WITH k AS (SELECT raster_id, band, tile_row, tile_col, count(*) AS n_rows, max(tile_width) AS tw,
                  max(tile_height) AS th, max(len(pixels)) AS n
           FROM scene_tiles GROUP BY raster_id, band, tile_row, tile_col),
j AS (SELECT k.*, c.width, c.height, c.band_count, c.raster_id IS NOT NULL AS in_cat
      FROM k LEFT JOIN scene_catalog c USING (raster_id)),
codes AS (SELECT raster_id, CASE WHEN regexp_matches(upper(trim(crs)), '^EPSG:[0-9]{1,9}$')
                                 THEN TRY_CAST(substr(upper(trim(crs)), 6) AS INTEGER) END AS code
          FROM scene_catalog)
SELECT 'orphan_tile' AS kind, raster_id, band, tile_row, tile_col FROM j WHERE NOT in_cat
UNION ALL
SELECT 'duplicate_tile', raster_id, band, tile_row, tile_col FROM j WHERE n_rows > 1
UNION ALL
SELECT 'out_of_range', raster_id, band, tile_row, tile_col FROM j
WHERE in_cat AND (band < 1 OR band > band_count OR tile_row < 0 OR tile_col < 0
                  OR tile_row >= ceil(height / 64) OR tile_col >= ceil(width / 64))
UNION ALL
SELECT 'bad_size', raster_id, band, tile_row, tile_col FROM j
WHERE in_cat AND (tw <> least(64, width - tile_col * 64) OR th <> least(64, height - tile_row * 64) OR n <> tw * th)
UNION ALL
SELECT 'no_tiles', raster_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM scene_catalog
WHERE raster_id NOT IN (SELECT raster_id FROM scene_tiles)
UNION ALL
SELECT 'unsupported_crs', raster_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM codes
WHERE code IS NULL OR NOT (code IN (4326, 4269, 3857, 5070) OR code BETWEEN 32601 AND 32660 OR code BETWEEN 32701 AND 32760)
"""
