"""Projections that callers supply by their parameters, against published known answers and the built-in ones."""

import math

import numpy as np
import pytest

from gridwarp.functions import crs as C
from gridwarp.functions.projections import Projection, projections

AUSTRALIA = Projection(3577, "albers", 132.0, 0.0, -18.0, -36.0)
POLAND = Projection(2180, "transverse_mercator", 19.0, scale=0.9993, false_easting=500000.0, false_northing=-5300000.0, reach=10.0)
BRITAIN = Projection(27700, "transverse_mercator", -2.0, 49.0, scale=0.9996012717, false_easting=400000.0, false_northing=-100000.0, reach=10.0,
                     semi_major=6377563.396, semi_minor=6356256.909, to_wgs84=(446.448, -125.157, 542.060, 0.1502, 0.2470, 0.8421, -20.4894))


def there_and_back(spark, rows, definitions):
    df = spark.createDataFrame(rows, "code int, lon double, lat double")
    with C.supplied(definitions):
        df = C.to_lonlat(C.from_lonlat(df, "code", "lon", "lat", "x", "y"), "code", "x", "y", "lon2", "lat2")
    return df.collect()


def test_known_answers(spark):
    known = [(3577, 150.0, -35.0, 1633184.943, -3937363.262, 1e-3), (2180, 15.0, 50.0, 213458.072, 244636.291, 1e-3),
             (27700, 1.5, 52.5, 637656.61, 294880.58, 0.011), (27700, -5.5, 50.2, 150324.16, 39195.69, 0.011)]
    for r, (*_, x, y, error) in zip(there_and_back(spark, [k[:3] for k in known], [AUSTRALIA, POLAND, BRITAIN]), known):
        assert (r.x, r.y) == (pytest.approx(x, abs=error), pytest.approx(y, abs=error))


def test_points_come_back_inside_the_reach_only(spark):
    pick = np.random.default_rng(4)
    rows = [(code, float(lon), float(lat)) for code in (3577, 2180, 27700) for lon, lat in zip(pick.uniform(-180, 180, 300), pick.uniform(-89, 89, 300))]
    rows += [(2180, 9.0001, 45.0), (2180, 29.0001, 45.0), (27700, 7.9, 60.0)]
    for r in there_and_back(spark, rows, [AUSTRALIA, POLAND, BRITAIN]):
        away = (r.lon - {3577: 132, 2180: 19, 27700: -2}[r.code] + 180) % 360 - 180
        if r.code != 3577 and abs(away) > 10:
            assert r.x is None and r.lon2 is None
        else:
            # Heights are dropped at each change of datum, which far from Britain moves points by centimetres.
            near = 1e-6 if r.code == 27700 else 1e-7
            assert math.remainder(r.lon2 - r.lon, 360) == pytest.approx(0, abs=near) and r.lat2 == pytest.approx(r.lat, abs=near)


def test_parameters_reproduce_built_in_codes(spark):
    """UTM zone 33 and CONUS Albers under other codes, from a parameter table."""
    table = spark.createDataFrame(
        [(1, "transverse_mercator", 15.0, None, None, None, 0.9996, 500000.0), (2, "albers", -96.0, 23.0, 29.5, 45.5, None, None)],
        "code int, method string, central_meridian double, latitude_of_origin double, parallel_1 double, parallel_2 double, scale double, false_easting double",
    )
    points = [(13.3, 52.1), (18.0, -40.0), (-75.0, 35.0)]
    got = there_and_back(spark, [(code, *p) for code in (1, 32633, 2, 5070) for p in points], projections(table))
    xy = np.array([(r.x, r.y) for r in got]).reshape(4, 3, 2)
    assert np.allclose(xy[0], xy[1], atol=1e-3) and np.allclose(xy[2], xy[3], atol=1e-6)


def test_supplied_codes_end_with_the_block(spark):
    code = spark.range(1).selectExpr("3577 AS code")
    with C.supplied([AUSTRALIA]):
        inside = code.select(C.is_supported(code.code).alias("s"))
    assert inside.first().s and not code.select(C.is_supported(code.code).alias("s")).first().s
    with pytest.raises(ValueError, match="built in"), C.supplied([Projection(5070, "albers", 0.0, 0.0, 1.0, 2.0)]):
        pass
    with pytest.raises(ValueError, match="parallels"):
        Projection(1, "albers", 0.0)
