"""Raster bounds, cell sizes and georeferencing of pixel centres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inverse_affine(a, b, c, d, e, f, x: Column, y: Column) -> tuple[Column, Column]:
    """Continuous pixel position (u = column, v = row) of map point (x, y)."""
    det = a * e - b * d
    dx, dy = x - c, y - f
    return F.try_divide(e * dx - b * dy, det), F.try_divide(a * dy - d * dx, det)


def with_bounds(df: DataFrame) -> DataFrame:
    """Add left, bottom, right, top, cell_width and cell_height from flat affine terms.

    Needs columns a..f, width and height.
    """
    a, b, c, d, e, f = (F.col(k) for k in "abcdef")
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    xs = [a * cx + b * cy + c for cx, cy in ((0, 0), (w, 0), (0, h), (w, h))]
    ys = [d * cx + e * cy + f for cx, cy in ((0, 0), (w, 0), (0, h), (w, h))]
    df = df.withColumns(
        {"left": F.least(*xs), "right": F.greatest(*xs), "bottom": F.least(*ys), "top": F.greatest(*ys)}
    )
    return df.withColumns(
        {
            "cell_width": F.try_divide(F.col("right") - F.col("left"), w),
            "cell_height": F.try_divide(F.col("top") - F.col("bottom"), h),
        }
    )


def flatten_transform(df: DataFrame, struct_col: str = "transform", prefix: str = "") -> DataFrame:
    return df.withColumns({prefix + k: F.col(f"{struct_col}.{k}") for k in "abcdef"})


def raster_extent(catalog: DataFrame) -> DataFrame:
    """Bounds of each raster in its own CRS units and its cell size as extent over pixel count."""
    df = with_bounds(flatten_transform(catalog))
    return df.select("raster_id", "left", "bottom", "right", "top", "cell_width", "cell_height")


RASTER_EXTENT_SQL = """
WITH corners AS (
  SELECT raster_id, width, height,
         transform.a * cx + transform.b * cy + transform.c AS x,
         transform.d * cx + transform.e * cy + transform.f AS y
  FROM scene_catalog,
       (SELECT * FROM (VALUES (0, 0), (1, 0), (0, 1), (1, 1)) v(i, j)) k,
       LATERAL (SELECT k.i * width AS cx, k.j * height AS cy)
)
SELECT raster_id, min(x) AS "left", min(y) AS bottom, max(x) AS "right", max(y) AS top,
       (max(x) - min(x)) / any_value(width) AS cell_width,
       (max(y) - min(y)) / any_value(height) AS cell_height
FROM corners GROUP BY raster_id
"""
