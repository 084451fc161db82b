"""Positions of stored pixels, from tiles of several bands and shapes."""

from pyspark.sql import functions as F

from gridwarp.operators.cells import georeference_cells

TILE = "raster_id string, band int, tile_row int, tile_col int, tile_width int, tile_height int, pixels array<double>"
CATALOG = "raster_id string, crs string, transform struct<a: double, b: double, c: double, d: double, e: double, f: double>"


def located(spark, tiles):
    catalog = spark.createDataFrame([("r", "EPSG:4326", (1.0, 0.0, 0.0, 0.0, -1.0, 0.0))], CATALOG)
    return georeference_cells(catalog, spark.createDataFrame(tiles, TILE))


def test_bands_of_other_shape_add_only_their_own_pixels(spark):
    tiles = [("r", 1, 0, 0, 2, 2, [0.0] * 4), ("r", 1, 0, 0, 2, 2, [0.0] * 4), ("r", 2, 0, 0, 3, 1, [0.0] * 3), ("orphan", 1, 0, 0, 1, 1, [0.0])]
    got = [(r.row, r.col, r.x, r.y) for r in located(spark, tiles).collect()]
    assert sorted(got) == [(r, c, c + 0.5, -r - 0.5) for r, c in [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]]


def test_pixels_of_many_tiles_are_spread_over_tasks(spark):
    tiles = [("r", band, 0, k, 64, 1, [0.0] * 64) for k in range(64) for band in (1, 2)]
    df = located(spark, tiles)
    assert df.count() == 64 * 64
    assert df.select(F.spark_partition_id()).distinct().count() > 4
