"""Jobs that write lake rasters: records of warped rasters, and the lake merged with landing files."""

import os

import pytest
from pyspark.sql import functions as F
from gridwarp.operators import cells
from gridwarp.plans import lake, sequence_job
from gridwarp.sinks.files import read_sequence_file


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_lake_records_hold_the_warped_cells(spark, folder, tmp_path):
    target, rejected = str(tmp_path / "records"), str(tmp_path / "rejected")
    rows = {r.raster_id: r for r in sequence_job.reproject_lake_to_sequence_file(spark, folder, target, rejected).collect()}
    warped = lake.reproject(spark, folder).groupBy("raster_id").agg(F.count(F.lit(1)).alias("n"))
    assert {k: r.valid_cells for k, r in rows.items() if r.valid_cells} == {r.raster_id: r.n for r in warped.collect()}
    names = sorted(r.file_name for r in read_sequence_file(spark, target).select("file_name").collect())
    assert names == sorted(r.file_name for r in rows.values())
    unknown = {r.raster_id for r in spark.read.parquet(rejected).collect()}
    assert unknown == {r.raster_id for r in lake.rejected_crs(spark, folder).collect()} and not unknown & set(rows)


def files_below(folder):
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("*.parquet") if path.is_file()}
