"""Output grids against hand-checkable known answers."""

import pytest

from gridwarp.operators.grid import default_grid, world_clip_grid

INFO = "raster_id string, src_code int, a double, b double, c double, d double, e double, f double, width int, height int"


@pytest.mark.parametrize(
    "dst, w, h, res, xmin, ymax",
    [
        ("EPSG:4326", 40, 25, 0.5, -110.0, 42.5),
        ("EPSG:3857", 38, 29, 59807.922, -12245143.987, 5236173.784),
        ("EPSG:5070", 38, 29, 51453.166, -1344483.263, 2250901.898),
    ],
)
def test_default_grid(spark, dst, w, h, res, xmin, ymax):
    df = spark.createDataFrame([("conus", 4326, 0.5, 0.0, -110.0, 0.0, -0.5, 42.5, 40, 25)], INFO)
    (g,) = default_grid(df, dst).collect()
    assert (g.width, g.height) == (w, h)
    assert g.res == pytest.approx(res, abs=1e-3)
    assert g.xmin == pytest.approx(xmin, abs=1e-3) and g.ymax == pytest.approx(ymax, abs=1e-3)


@pytest.mark.parametrize(
    "cell_w, cell_h, w, h, res",
    [(9.0, 7.2, 33, 33, 1220280.865), (0.1, 0.1, 2815, 2817, 14237.782)],
)
def test_world_clip_grid(spark, cell_w, cell_h, w, h, res):
    width, height = int(round(360 / cell_w)), int(round(180 / cell_h))
    df = spark.createDataFrame(
        [("g", 4326, cell_w, 0.0, -180.0, 0.0, -cell_h, 90.0, width, height), ("u", 32633, 30.0, 0.0, 0.0, 0.0, -30.0, 0.0, 10, 10)], INFO
    )
    rows = world_clip_grid(df, "EPSG:3857").collect()
    assert [r.raster_id for r in rows] == ["g"]
    (g,) = rows
    assert (g.width, g.height) == (w, h)
    assert g.res == pytest.approx(res, abs=1e-3)
    assert g.xmin == pytest.approx(-20037508.343, abs=1e-3) and g.ymax == pytest.approx(20048966.104, abs=1e-3)
