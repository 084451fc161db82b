"""Name, date, URI and nodata rules on rows built here, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from gridwarp.functions import naming as N
from gridwarp.functions.nodata import cast_nodata, cast_ok, resolve_nodata

DATES = [
    ("s3://b/x/x.3IMERG.20150601-S000000.tif", "20150601", "3IMERG"),
    ("s3://b/x/rain.2015.06.02.tif", "20150602", "dotted"),
    ("s3://b/x/2014.01.01.3IMERG.20150603.tif", "20150603", "3IMERG"),
    ("s3://b/x/12015.06.021.tif", "20150602", "dotted"),
    ("s3://b/x/3IMERG.20151399.tif", "20151399", "3IMERG"),
    ("s3://b/x/3imerg.20150601.tif", None, None),
    ("s3://b/x/rain-2015-06-02.tif", None, None),
    ("s3://b/2015.06.02/rain.tif", None, None),
    ("no-slash 3IMERG.20200229.tif", "20200229", "3IMERG"),
]


def test_dates_patterns_and_calendar(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in DATES], "path string")
    name = N.file_name(F.col("path"))
    got = df.select("path", N.date_key(name).alias("k"), N.date_pattern(name).alias("p"),
                    N.acquired(N.date_key(name)).alias("d")).collect()
    by_path = {r.path: r for r in got}
    for path, key, pattern in DATES:
        assert (by_path[path].k, by_path[path].p) == (key, pattern)
    assert by_path["s3://b/x/3IMERG.20151399.tif"].d is None
    assert str(by_path["no-slash 3IMERG.20200229.tif"].d) == "2020-02-29"


def test_suffix_names_and_uris(spark):
    df = spark.createDataFrame([("a.tif",), ("motif",), ("b.TIF",), ("c.tiff",), ("d.tif.aux.xml",)], "path string")
    assert sorted(r.path for r in df.filter(N.has_suffix(F.col("path"), "tif")).collect()) == ["a.tif", "motif"]
    assert df.filter(N.has_suffix(F.col("path"), "")).count() == 5
    u = spark.createDataFrame([("s3://b", "x.tif"), ("s3://b/p/q/", "y.tif"), ("/local/dir", "z.tif")], "folder string, name string")
    rows = u.select(N.join_uri(F.col("folder"), F.col("name")).alias("j")).select(
        "j", N.uri_scheme(F.col("j")).alias("s"), N.uri_bucket(F.col("j")).alias("b"), N.uri_key(F.col("j")).alias("k")
    ).collect()
    assert [(r.j, r.s, r.b, r.k) for r in rows] == [
        ("s3://b/x.tif", "s3", "b", "x.tif"),
        ("s3://b/p/q/y.tif", "s3", "b", "p/q/y.tif"),
        ("/local/dir/z.tif", None, None, "/local/dir/z.tif"),
    ]
    with pytest.raises(Exception):
        spark.createDataFrame([("hdfs://nn/x",)], "u string").select(N.checked_scheme(F.col("u"))).collect()
    n = spark.createDataFrame([("s3://b/p/3IMERG.20150601.tif", "20150601")], "path string, k string")
    (r,) = n.select(N.output_file_name("rainfall-wm", F.col("k"), F.col("path")).alias("a"),
                    N.output_file_name("", F.col("k"), F.col("path")).alias("b")).collect()
    assert r.a.startswith("rainfall-wm-3IMERG.20150601") and r.a.endswith(".tif") and len(r.a) == len("rainfall-wm-3IMERG.20150601") + 12
    assert r.b.startswith("3IMERG.20150601") and r.a[-12:] == r.b[-12:]


@pytest.mark.parametrize(
    "dtype, file_value, override, expected",
    [
        ("int16", -9999.0, None, -9999.0),
        ("int16", -9999.0, "0", 0.0),
        ("int16", None, "-9999.0", -9999.0),
        ("uint8", None, None, None),
        ("uint8", None, "-1", None),
        ("float32", None, "-9999.9", -9999.900390625),
        ("float64", None, "nan", math.nan),
        ("int32", None, "1e12", None),
    ],
)
def test_resolve_and_cast(spark, dtype, file_value, override, expected):
    df = spark.createDataFrame([(dtype, file_value)], "dtype string, nodata double")
    (r,) = df.select(resolve_nodata(F.col("nodata"), F.col("dtype"), override).alias("v")).collect()
    if expected is None:
        assert r.v is None
    elif math.isnan(expected):
        assert math.isnan(r.v)
    else:
        assert r.v == expected


def test_cast_ok_flags(spark):
    df = spark.createDataFrame([("uint8", 255.0), ("uint8", -1.0), ("int16", float("nan")), ("float32", float("nan"))], "dtype string, v double")
    got = [r.ok for r in df.select(cast_ok(F.col("v"), F.col("dtype")).alias("ok")).collect()]
    assert got == [True, False, False, True]
    vals = df.select(cast_nodata(F.col("v"), F.col("dtype")).alias("n")).collect()
    assert vals[0].n == 255.0 and vals[1].n is None and vals[2].n is None and math.isnan(vals[3].n)
