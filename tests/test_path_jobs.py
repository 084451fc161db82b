"""The jobs driven by a source folder, as from the original command line, on files made up here."""

import os

import numpy as np
import pytest
from gridwarp.plans.sequence_job import reproject_path_to_sequence_file
from gridwarp.sinks.files import read_sequence_file
from gridwarp.sources import geotiff as G


def make_rasters(folder, names):
    """Small global rainfall-like grids, made up for the test."""
    os.makedirs(folder, exist_ok=True)
    rng = np.random.default_rng(11)
    for i, name in enumerate(names):
        arr = rng.uniform(0, 50, size=(1, 18, 36)).astype("float32")
        arr[0, 3, 4] = -9999.0
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(G.encode(arr, "float32", "EPSG:4326", (10.0, 0.0, -180.0, 0.0, -10.0, 90.0), -9999.0, {"units": "mm"}))


def test_sequence_job_from_a_folder(spark, tmp_path):
    src, target = str(tmp_path / "in"), str(tmp_path / "seq")
    make_rasters(src, ["a.tif", "b.tif"])
    rows = reproject_path_to_sequence_file(spark, "file://" + src, target, method="bilinear", nodata="-1").collect()
    assert sorted(r.file_name for r in rows) == ["a.tif", "b.tif"]
    assert all(r.nodata == -1.0 and r.dtype == "float32" for r in rows)
    back = read_sequence_file(spark, target).collect()
    assert sorted(r.file_name for r in back) == ["a.tif", "b.tif"]
    h = G.read_header(back[0].content)
    assert h.crs == "EPSG:5070" and h.tags == {}
    with pytest.raises(Exception):
        reproject_path_to_sequence_file(spark, "file://" + src, target)
