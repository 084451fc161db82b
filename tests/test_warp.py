"""Resampling definitions checked on small rasters built here, plus plan properties."""

import pytest

from gridwarp.operators.warp import warp

RASTER = "raster_id string, src_code int, a double, b double, c double, d double, e double, f double, width int, height int, band_count int, dtype string, nodata double"
GRID = "raster_id string, dst_code int, ga double, gb double, gc double, gd double, ge double, gf double, gw int, gh int"
TILES = "raster_id string, band int, tile_row int, tile_col int, tile_width int, tile_height int, pixels array<double>"
N = -9999.0


def tiles_of(rid, values, width, height, size, band=1):
    rows = []
    for tr in range(-(-height // size)):
        for tc in range(-(-width // size)):
            r0, c0 = tr * size, tc * size
            h, w = min(size, height - r0), min(size, width - c0)
            px = [float(values[(r0 + i) * width + c0 + j]) for i in range(h) for j in range(w)]
            rows.append((rid, band, tr, tc, w, h, px))
    return rows


def square(spark, values, n, dtype="float64", code=4326, tile=None):
    rasters = spark.createDataFrame([("r", code, 1.0, 0.0, 0.0, 0.0, -1.0, float(n), n, n, 1, dtype, N)], RASTER)
    tiles = spark.createDataFrame(tiles_of("r", values, n, n, tile or n), TILES)
    return rasters, tiles


@pytest.mark.parametrize(
    "method, full, hole",
    [
        ("nearest", 49.0, 49.0),
        ("bilinear", 48.25, 46.461538),
        ("cubic", 48.0625, 46.121686),
        ("cubic_spline", 48.395833, 46.579141),
        ("lanczos", 48.131797, 45.620465),
    ],
)
def test_kernels_known_answers(spark, method, full, hole):
    values = [c * c + 10 * r for r in range(8) for c in range(8)]
    with_hole = list(values)
    with_hole[4 * 8 + 4] = N
    # One output cell whose centre samples the source at (u, v) = (3.75, 4.25).
    grid = spark.createDataFrame([("r", 4326, 0.5, 0.0, 3.5, 0.0, -0.5, 4.0, 1, 1)], GRID)
    for vals, expected in ((values, full), (with_hole, hole)):
        rasters, tiles = square(spark, vals, 8, tile=4)
        (row,) = warp(rasters, grid, tiles, method, tile_size=4).collect()
        assert row.value == pytest.approx(expected, abs=1e-6)


def test_average_and_mode_known_answers(spark):
    values = [1, 1, 2, 3, 1, 5, 3, 2, N, 4, N, N, 6, 8, N, N]
    grid = spark.createDataFrame([("r", 4326, 2.0, 0.0, 0.0, 0.0, -2.0, 4.0, 2, 2)], GRID)
    rasters, tiles = square(spark, values, 4, tile=2)
    avg = {(r.row, r.col): r.value for r in warp(rasters, grid, tiles, "average", tile_size=2).collect()}
    mode = {(r.row, r.col): r.value for r in warp(rasters, grid, tiles, "mode", tile_size=2).collect()}
    assert avg == {(0, 0): 2.0, (0, 1): 2.5, (1, 0): 6.0}
    assert mode == {(0, 0): 1.0, (0, 1): 2.0, (1, 0): 4.0}


@pytest.mark.parametrize("method", ["lanczos", "average"])
def test_several_grids_of_a_raster_do_not_mix(spark, method):
    rasters, tiles = square(spark, [(7 * i) % 23 for i in range(64)], 8, tile=4)
    grids = {1: ("r", 4326, 2.0, 0.0, 0.0, 0.0, -2.0, 8.0, 4, 4), 2: ("r", 4326, 1.5, 0.0, 1.0, 0.0, -1.5, 7.0, 3, 4)}
    both = spark.createDataFrame([(*g, k) for k, g in grids.items()], GRID + ", grid_id long")
    found = {(r.grid_id, r.row, r.col): r.value for r in warp(rasters, both, tiles, method, tile_size=4, grid_key="grid_id").collect()}
    single = {}
    for k, g in grids.items():
        cells = warp(rasters, spark.createDataFrame([g], GRID), tiles, method, tile_size=4).collect()
        single |= {(k, r.row, r.col): r.value for r in cells}
    assert len(single) == 28 and found == pytest.approx(single)


def test_identity_warp_and_tile_size_independence(spark):
    n = 12
    values = [(7 * i) % 23 for i in range(n * n)]
    values[5] = N
    grid = spark.createDataFrame([("r", 4326, 1.0, 0.0, 0.0, 0.0, -1.0, float(n), n, n)], GRID)
    results = []
    for tile in (12, 5, 4):
        rasters, tiles = square(spark, values, n, tile=tile)
        results.append(sorted((r.row, r.col, r.value) for r in warp(rasters, grid, tiles, "nearest", tile_size=tile).collect()))
    expected = sorted((i // n, i % n, float(v)) for i, v in enumerate(values) if v != N)
    assert results[0] == expected
    assert results[1] == expected and results[2] == expected


def test_reprojected_nearest_invents_no_values_and_integers_round(spark):
    n = 16
    values = [(i * 37) % 11 for i in range(n * n)]
    rasters = spark.createDataFrame([("r", 4326, 0.5, 0.0, -100.0, 0.0, -0.5, 40.0, n, n, 1, "uint8", N)], RASTER)
    tiles = spark.createDataFrame(tiles_of("r", values, n, n, 8), TILES)
    grid = spark.createDataFrame([("r", 3857, 20000.0, 0.0, -11131949.0, 0.0, -20000.0, 4865942.0, 40, 40)], GRID)
    near = warp(rasters, grid, tiles, "nearest", tile_size=8).collect()
    assert near and {r.value for r in near} <= {float(v) for v in values}
    cubic = warp(rasters, grid, tiles, "cubic", tile_size=8).collect()
    assert cubic and all(r.value == int(r.value) and 0 <= r.value <= 255 for r in cubic)


def test_warp_plan_has_no_python_or_cartesian_step(spark):
    values = list(range(64))
    rasters, tiles = square(spark, values, 8, tile=4)
    grid = spark.createDataFrame([("r", 3857, 50000.0, 0.0, 0.0, 0.0, -50000.0, 900000.0, 20, 20)], GRID)
    for method in ("nearest", "bilinear", "average"):
        plan = warp(rasters, grid, tiles, method, tile_size=4)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_key_split_join_keeps_every_row(spark):
    from gridwarp.plans.joins import attach_small

    # One key holds most rows; the small side is forced past the broadcast limit.
    big = spark.createDataFrame([("hot" if i % 10 else f"k{i}", i) for i in range(2000)], "raster_id string, v int")
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(0, 2000, 10)] + [("unused", 0.0)],
                                  "raster_id string, w double")
    for how in ("inner", "left_semi", "left_anti"):
        joined = attach_small(big, small, "raster_id", limit=0, how=how)
        expected = big.join(small, "raster_id", how)
        assert sorted(joined.collect()) == sorted(expected.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
    small_ids = small.filter("raster_id != 'hot'")
    assert attach_small(big, small_ids, "raster_id", limit=0, how="left_anti").count() == big.filter("raster_id = 'hot'").count()


@pytest.mark.parametrize("method", ["bilinear", "lanczos", "average", "mode"])
def test_results_do_not_depend_on_tile_size(spark, method):
    n = 16
    values = [float((i * 7919) % 97) for i in range(n * n)]
    values[37] = values[200] = N
    rasters = spark.createDataFrame([("r", 4326, 0.5, 0.0, -100.0, 0.0, -0.5, 40.0, n, n, 1, "float64", N)], RASTER)
    # A Web Mercator grid a little finer than the source, so cells straddle tile borders.
    grid = spark.createDataFrame([("r", 3857, 45000.0, 0.0, -11131949.0, 0.0, -45000.0, 4865942.0, 22, 27)], GRID)
    results = []
    for tile in (16, 5, 3):
        tiles = spark.createDataFrame(tiles_of("r", values, n, n, tile), TILES)
        got = warp(rasters, grid, tiles, method, tile_size=tile).collect()
        results.append({(r.row, r.col): r.value for r in got})
    assert results[0]
    for other in results[1:]:
        assert other.keys() == results[0].keys()
        assert all(other[k] == pytest.approx(v, abs=1e-9) for k, v in results[0].items())


def test_approximate_transform_agrees_with_exact_away_from_edges(spark):
    n = 48
    values = [float(i % 251) for i in range(n * n)]
    # A UTM zone 33 raster of 2 km cells, warped to Web Mercator: a curved transform.
    rasters = spark.createDataFrame([("r", 32633, 2000.0, 0.0, 400000.0, 0.0, -2000.0, 5200000.0, n, n, 1, "float64", N)], RASTER)
    tiles = spark.createDataFrame(tiles_of("r", values, n, n, 16), TILES)
    grid = spark.createDataFrame([("r", 3857, 1500.0, 0.0, 1520000.0, 0.0, -1500.0, 5930000.0, 100, 100)], GRID)
    exact = {(r.row, r.col): r.value for r in warp(rasters, grid, tiles, "nearest", tile_size=16).collect()}
    approx = {(r.row, r.col): r.value for r in warp(rasters, grid, tiles, "nearest", tile_size=16, approx=0.125).collect()}
    assert exact and set(approx.values()) <= set(values)
    differ = [k for k in exact.keys() | approx.keys() if exact.get(k) != approx.get(k)]
    assert len(differ) <= 0.02 * len(exact)
