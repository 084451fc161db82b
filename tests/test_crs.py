"""Projection formulas against published known answers and an independent series."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwarp.functions import crs as C


def forward(spark, rows):
    df = spark.createDataFrame(rows, "code int, lon double, lat double")
    df = C.from_lonlat(df, "code", "lon", "lat", "x", "y")
    df = C.to_lonlat(df, "code", "x", "y", "lon2", "lat2")
    return df.orderBy("code", "lon", "lat").collect()


def test_albers_constants():
    assert C.ALB_N == pytest.approx(0.60290276906576, abs=1e-13)
    assert C.ALB_C == pytest.approx(1.3491820315609702, abs=1e-13)
    assert C.ALB_RHO0 == pytest.approx(9928937.004248783, abs=1e-6)


@pytest.mark.parametrize(
    "code, lon, lat, x, y",
    [
        (3857, -75.0, 35.0, -8348961.809, 4163881.144),
        (3857, 180.0, 85.06, 20037508.343, 20048966.104),
        (5070, -96.0, 23.0, 0.0, 0.0),
        (5070, -75.0, 35.0, 1885428.391, 1535969.286),
        (5070, -120.0, 45.0, -1869811.892, 2683087.865),
    ],
)
def test_known_answers(spark, code, lon, lat, x, y):
    (r,) = forward(spark, [(code, lon, lat)])
    assert r.x == pytest.approx(x, abs=1e-3)
    assert r.y == pytest.approx(y, abs=1e-3)
    assert r.lon2 == pytest.approx(lon, abs=1e-9)
    assert r.lat2 == pytest.approx(lat, abs=1.5e-8)


def snyder_utm(lon, lat, zone, south):
    """Snyder's transverse Mercator series (USGS PP 1395, eqs. 8-9 to 8-10), used as an independent check."""
    a, f, k0 = 6378137.0, 1 / 298.257223563, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    phi, lam = math.radians(lat), math.radians(lon)
    lam0 = math.radians(6 * zone - 183)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    aa = (lam - lam0) * math.cos(phi)
    m = a * ((1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
             + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
             - (35 * e2**3 / 3072) * math.sin(6 * phi))
    x = k0 * n * (aa + (1 - t + c) * aa**3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa**5 / 120)
    y = k0 * (m + n * math.tan(phi) * (aa**2 / 2 + (5 - t + 9 * c + 4 * c * c) * aa**4 / 24
                                       + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa**6 / 720))
    return 500000 + x, y + (10000000 if south else 0)


def test_utm_matches_independent_series(spark):
    pts = [(32633, 15.5, 45.0), (32633, 14.0, 10.0), (32618, -76.0, 40.0), (32755, 148.0, -35.0), (32701, -176.5, -60.0)]
    for r in forward(spark, pts):
        x, y = snyder_utm(r.lon, r.lat, r.code % 100, r.code >= 32701)
        assert r.x == pytest.approx(x, abs=0.01)
        assert r.y == pytest.approx(y, abs=0.01)


def test_round_trips_and_domains(spark):
    rng = np.random.default_rng(7)
    rows = [(3857, float(lo), float(la)) for lo, la in zip(rng.uniform(-180, 180, 50), rng.uniform(-85, 85, 50))]
    rows += [(5070, float(lo), float(la)) for lo, la in zip(rng.uniform(-130, -60, 50), rng.uniform(15, 60, 50))]
    rows += [(32610 + (i % 5), -123.0 + 6 * (i % 5) + float(d), float(la)) for i, (d, la) in enumerate(zip(rng.uniform(-3, 3, 50), rng.uniform(-70, 80, 50)))]
    for r in forward(spark, rows):
        assert r.lon2 == pytest.approx(r.lon, abs=1e-7)
        assert r.lat2 == pytest.approx(r.lat, abs=1e-7)
    (pole,) = forward(spark, [(3857, 10.0, 90.0)])
    assert pole.x is None and pole.y is None


def test_epsg_code_parsing(spark):
    df = spark.createDataFrame([(" epsg:4326 ",), ("EPSG:27700",), (None,), ("WGS84",)], "crs string")
    got = df.select(C.epsg_code(F.col("crs")).alias("c"), C.is_supported(C.epsg_code(F.col("crs"))).alias("s")).collect()
    assert [(r.c, r.s) for r in got] == [(4326, True), (27700, False), (None, False), (None, False)]
