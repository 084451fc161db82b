"""Queries compared with their reference SQL in DuckDB over the given tables and the odd copy."""

import math
import os

import duckdb
import pytest

from gridwarp.operators.cells import (
    CATALOG_TILE_CHECK_SQL,
    DEDUPE_TILES_SQL,
    GEOREFERENCE_CELLS_SQL,
    MASK_NODATA_SQL,
    NODATA_FRACTION_SQL,
    TILE_CELLS_SQL,
)
from gridwarp.operators.extent import RASTER_EXTENT_SQL
from gridwarp.plans import lake, landing

CASES = {
    "raster_extent": (lake.raster_extent, RASTER_EXTENT_SQL),
    "tile_cells": (lake.tile_cells, TILE_CELLS_SQL),
    "dedupe_tiles": (lake.dedupe_tiles, DEDUPE_TILES_SQL),
    "nodata_fraction": (lake.nodata_fraction, NODATA_FRACTION_SQL),
    "copy_tags": (lake.copy_tags, lake.COPY_TAGS_SQL),
    "mask_nodata": (lake.mask_nodata, MASK_NODATA_SQL),
    "georeference_cells": (lake.georeference_cells, GEOREFERENCE_CELLS_SQL),
    "catalog_tile_check": (lake.catalog_tile_check, CATALOG_TILE_CHECK_SQL),
    "cast_nodata": (lake.cast_nodata_report, lake.CAST_NODATA_SQL),
    "resolve_nodata": (lake.resolve_nodata, lake.RESOLVE_NODATA_SQL),
    "retile": (lake.retile, lake.RETILE_SQL),
    "filter_extension": (landing.filter_extension, landing.FILTER_EXTENSION_SQL),
    "file_name": (landing.file_name, landing.FILE_NAME_SQL),
    "extract_date": (landing.extract_date, landing.EXTRACT_DATE_SQL),
    "require_date": (landing.require_date, landing.REQUIRE_DATE_SQL),
    "output_name": (landing.output_name, landing.OUTPUT_NAME_SQL),
    "destination_path": (landing.destination_path, landing.DESTINATION_PATH_SQL),
    "duplicate_basenames": (landing.duplicate_basenames, landing.DUPLICATE_BASENAMES_SQL),
    "rainfall_day_coverage": (landing.rainfall_day_coverage, landing.RAINFALL_DAY_COVERAGE_SQL),
    "stale_output_cleanup": (landing.stale_output_cleanup, landing.STALE_OUTPUT_CLEANUP_SQL),
}
TABLES = ("tif_files", "scene_catalog", "scene_tiles", "output_manifest", "target_grids")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    cols = rel.columns
    rows = []
    for r in rel.fetchall():
        rows.append(tuple(norm(dict(x) if isinstance(x, dict) else x) for x in r))
    return cols, rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    fn, sql = CASES[name]
    path = os.path.join(data_dir, folder)
    df = fn(spark, path)
    cols, expected = duck(path, sql)
    assert df.columns == cols
    got = [tuple(norm(r[c].asDict() if hasattr(r[c], "asDict") else r[c]) for c in cols) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
