"""Output grids: the default grid covering a raster in a target CRS, and the world window.

A grid is (dst_code, width, height, res, xmin, ymax) with transform
(res, 0, xmin, 0, -res, ymax).  Cells are square; ``res`` keeps the pixel count
along the diagonal, as warping libraries do for their default output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwarp.functions import crs as C
from gridwarp.operators.extent import flatten_transform, with_bounds

LATTICE = 21
# The daily job's fixed output window in degrees: (left, bottom, right, top).
WORLD_WINDOW = (-180.0, -85.06, 180.0, 85.06)


def code_of(crs_text: str) -> int:
    text = crs_text.strip().upper()
    if not text.startswith("EPSG:") or not text[5:].isdigit():
        raise ValueError(f"expected EPSG:<code>, got {crs_text!r}")
    return int(text[5:])


def window_extent(
    df: DataFrame,
    keys: list[str],
    src_code: Column,
    dst_code: Column,
    left: Column,
    bottom: Column,
    right: Column,
    top: Column,
    extra: list[Column] | None = None,
    families: frozenset[str] | None = None,
) -> DataFrame:
    """Target-CRS extent (xmin, xmax, ymin, ymax) of a 21 x 21 lattice spanning a source window.

    The lattice includes the window's edges; undefined points are dropped.
    """
    n = LATTICE - 1
    pts = df.select(
        *keys,
        *(extra or []),
        src_code.alias("_src"),
        dst_code.alias("_dst"),
        left.alias("_l"),
        bottom.alias("_b"),
        right.alias("_r"),
        top.alias("_t"),
        F.explode(F.sequence(F.lit(0), F.lit(LATTICE * LATTICE - 1))).alias("_k"),
    )
    pts = pts.withColumns(
        {
            "_px": F.col("_l") + (F.col("_k") % LATTICE) * (F.col("_r") - F.col("_l")) / n,
            "_py": F.col("_b") + F.floor(F.col("_k") / LATTICE) * (F.col("_t") - F.col("_b")) / n,
        }
    )
    pts = C.transform_points(pts, "_src", "_px", "_py", "_dst", "_tx", "_ty", src_families=families)
    group = [*keys, "_dst", *[c for c in pts.columns if c in ("_w", "_h")]]
    return pts.groupBy(*group).agg(
        F.min("_tx").alias("xmin"), F.max("_tx").alias("xmax"), F.min("_ty").alias("ymin"), F.max("_ty").alias("ymax")
    )


def window_grid(
    df: DataFrame,
    keys: list[str],
    src_code: Column,
    dst_code: Column,
    left: Column,
    bottom: Column,
    right: Column,
    top: Column,
    width: Column,
    height: Column,
    families: frozenset[str] | None = None,
) -> DataFrame:
    """Default grid of a window given in the source CRS with a (possibly fractional) pixel size.

    A 21 x 21 lattice spanning the window, edges included, is projected; undefined
    points are dropped and the rest give the target extent.
    """
    agg = window_extent(
        df, keys, src_code, dst_code, left, bottom, right, top,
        extra=[width.cast("double").alias("_w"), height.cast("double").alias("_h")], families=families,
    )
    dx, dy = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    agg = agg.withColumn("res", F.try_divide(F.hypot(dx, dy), F.hypot(F.col("_w"), F.col("_h"))))
    agg = agg.filter(F.col("res") > 0)

    def size(d: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(d / F.col("res") - 1e-9)).cast("int")

    return agg.select(
        *keys,
        F.col("_dst").alias("dst_code"),
        size(dx).alias("width"),
        size(dy).alias("height"),
        "res",
        "xmin",
        "ymax",
    )


def default_grid(rasters: DataFrame, dst_crs: str, families: frozenset[str] | None = None) -> DataFrame:
    """Output grid covering each raster's bounds in ``dst_crs``.

    ``rasters`` holds raster_id, src_code, the affine terms a..f, width and height.
    """
    b = with_bounds(rasters)
    dst = F.lit(code_of(dst_crs))
    return window_grid(
        b, ["raster_id"], F.col("src_code"), dst, F.col("left"), F.col("bottom"), F.col("right"), F.col("top"),
        F.col("width"), F.col("height"), families,
    )


def world_clip_grid(rasters: DataFrame, dst_crs: str, clip: str = "world", families: frozenset[str] | None = None) -> DataFrame:
    """The daily job's grid: the world window at the source cell size, projected to ``dst_crs``.

    ``clip='world'`` uses the whole window whatever area the raster covers, with size
    360 / cell_width by 170.12 / cell_height, unrounded.  ``clip='intersect'`` cuts the
    window to the raster's own bounds first; rasters outside the window give no row.
    Only geographic rasters are accepted; see :func:`non_geographic`.
    """
    wl, wb, wr, wt = (F.lit(v) for v in WORLD_WINDOW)
    b = with_bounds(rasters.filter(C.is_geographic(F.col("src_code"))))
    if clip == "world":
        l, bo, r, t = wl, wb, wr, wt
    elif clip == "intersect":
        l, bo = F.greatest(wl, F.col("left")), F.greatest(wb, F.col("bottom"))
        r, t = F.least(wr, F.col("right")), F.least(wt, F.col("top"))
        b = b.filter((r > l) & (t > bo))
    else:
        raise ValueError(f"clip must be 'world' or 'intersect', not {clip!r}")
    width = (r - l) / F.col("cell_width")
    height = (t - bo) / F.col("cell_height")
    return window_grid(b, ["raster_id"], F.col("src_code"), F.lit(code_of(dst_crs)), l, bo, r, t, width, height, families)


def non_geographic(rasters: DataFrame) -> DataFrame:
    """Rasters the world window cannot apply to, since the window is in degrees."""
    return rasters.filter(~F.coalesce(C.is_geographic(F.col("src_code")), F.lit(False))).select(
        "raster_id", F.lit("crs is not geographic").alias("reason")
    )


def grid_transform(res: Column, xmin: Column, ymax: Column) -> Column:
    return F.struct(
        res.alias("a"), F.lit(0.0).alias("b"), xmin.alias("c"), F.lit(0.0).alias("d"), (-res).alias("e"),
        ymax.alias("f"),
    )


def explicit_grids(target_grids: DataFrame) -> DataFrame:
    """Target grid rows flattened: grid_id, dst_code, ga..gf, width, height, with a supported flag."""
    df = flatten_transform(target_grids, prefix="g")
    code = C.epsg_code(F.col("crs"))
    return df.select(
        "grid_id", "name", "crs", code.alias("dst_code"), "ga", "gb", "gc", "gd", "ge", "gf",
        F.col("width").alias("gw"), F.col("height").alias("gh"), C.is_supported(code).alias("supported"),
    )


def as_warp_grid(grids: DataFrame) -> DataFrame:
    """A default or world grid in the flat form the warp takes."""
    return grids.select(
        "raster_id", "dst_code", F.col("res").alias("ga"), F.lit(0.0).alias("gb"), F.col("xmin").alias("gc"),
        F.lit(0.0).alias("gd"), (-F.col("res")).alias("ge"), F.col("ymax").alias("gf"),
        F.col("width").alias("gw"), F.col("height").alias("gh"),
    )
