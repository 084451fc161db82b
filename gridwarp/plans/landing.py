"""Reports over the landing zone (``tif_files``) and the earlier run's manifest.

Path-only reports never read file contents: Parquet column pruning keeps the
``content`` column out of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp import tables
from gridwarp.functions import naming as N
from gridwarp.functions import crs as C
from gridwarp.operators.grid import non_geographic, world_clip_grid as _world_clip_grid
from gridwarp.sources.files import decode_headers, read_pixels as _read_pixels, read_rasters as _read_rasters

DEFAULT_SUFFIX = "tif"
RAINFALL_DATA_NAME = "rainfall-wm"
# A rainfall tile sits directly inside a batch folder of the rainfall dataset.
RAINFALL_FOLDER = r"/rainfall/batch-[0-9]+/[^/]+$"
TILE_POSITION = r"_([0-9]+)_([0-9]+)\.tif$"
TILES_PER_DAY = 8


def filter_extension(spark: SparkSession, folder: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Paths ending with ``suffix`` exactly as typed; an empty suffix keeps all."""
    return tables.landing(spark, folder).select("path").filter(N.has_suffix(F.col("path"), suffix))


def file_name(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landing(spark, folder).select("path", N.file_name(F.col("path")).alias("file_name"))


def with_dates(df: DataFrame) -> DataFrame:
    name = N.file_name(F.col("path"))
    return df.withColumns({"date_key": N.date_key(name), "pattern": N.date_pattern(name)}).withColumn(
        "acquired", N.acquired(F.col("date_key"))
    )


def extract_date(spark: SparkSession, folder: str) -> DataFrame:
    return with_dates(tables.landing(spark, folder).select("path")).select("path", "date_key", "pattern", "acquired")


def undated(files: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Kept files whose basename holds no date: these must stop the files job before it writes."""
    kept = files.select("path").filter(N.has_suffix(F.col("path"), suffix))
    return kept.filter(N.date_key(N.file_name(F.col("path"))).isNull()).select(
        "path", N.file_name(F.col("path")).alias("file_name")
    )


def require_date(spark: SparkSession, folder: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    return undated(tables.landing(spark, folder), suffix)


def output_name(spark: SparkSession, folder: str, data_name: str = RAINFALL_DATA_NAME) -> DataFrame:
    df = with_dates(tables.landing(spark, folder).select("path")).filter(F.col("date_key").isNotNull())
    return df.select(
        "path",
        N.output_stem(data_name, F.col("date_key")).alias("stem"),
        N.output_file_name(data_name, F.col("date_key"), F.col("path")).alias("file_name"),
    )


def destination_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct output URI split into scheme, bucket and key, and rejoined from folder and name."""
    m = tables.manifest(spark, folder).select("dst_path").distinct()
    folder_c = F.regexp_extract(F.col("dst_path"), r"^(.*)/[^/]*$", 1)
    name_c = F.regexp_extract(F.col("dst_path"), r"([^/]*)$", 1)
    joined = N.join_uri(folder_c, name_c)
    return m.select(
        "dst_path",
        joined.alias("joined"),
        N.checked_scheme(F.col("dst_path")).alias("scheme"),
        N.uri_bucket(F.col("dst_path")).alias("bucket"),
        N.uri_key(joined).alias("object_key"),
    )


def duplicate_basenames(spark: SparkSession, folder: str) -> DataFrame:
    """File names held by two or more distinct paths."""
    df = tables.landing(spark, folder).select("path", N.file_name(F.col("path")).alias("file_name"))
    agg = df.groupBy("file_name").agg(F.countDistinct("path").alias("paths"), F.min("path").alias("first_path"))
    return agg.filter(F.col("paths") >= 2)


def rainfall_sources(files: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Files directly inside a rainfall batch folder whose path ends with ``suffix``."""
    return files.filter(F.col("path").rlike(RAINFALL_FOLDER) & N.has_suffix(F.col("path"), suffix))


def rainfall_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rainfall day: distinct tile positions, files, completeness and the latest arrival."""
    src = rainfall_sources(tables.landing(spark, folder).select("path", "modificationTime"))
    src = with_dates(src).filter(F.col("date_key").isNotNull())
    pos = F.when(
        F.col("path").rlike(TILE_POSITION),
        F.concat_ws("_", F.regexp_extract("path", TILE_POSITION, 1), F.regexp_extract("path", TILE_POSITION, 2)),
    )
    agg = src.withColumn("position", pos).groupBy("date_key").agg(
        F.countDistinct("position").alias("tiles"), F.count(F.lit(1)).alias("files"),
        F.max("modificationTime").alias("last_arrival"),
    )
    return agg.select("date_key", "tiles", "files", (F.col("tiles") == TILES_PER_DAY).alias("complete"), "last_arrival")


def stale_output_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs of the earlier run that can be deleted: superseded, empty, or whose source is gone."""
    m = tables.manifest(spark, folder).dropDuplicates(["dst_path"])
    sources = tables.landing(spark, folder).select(F.col("path").alias("raster_id")).distinct()
    order = F.struct((-F.unix_micros(F.col("written_at"))).alias("t"), F.col("dst_path").alias("p"))
    kept = (
        m.filter(F.col("length") > 0)
        .join(sources, "raster_id", "left_semi")
        .groupBy("raster_id")
        .agg(F.min(order).alias("k"))
        .select(F.col("k.p").alias("dst_path"))
    )
    rest = m.join(kept, "dst_path", "left_anti").join(
        sources.withColumn("_present", F.lit(True)), "raster_id", "left"
    )
    reason = (
        F.when(F.col("_present").isNull(), F.lit("source_gone"))
        .when(F.col("length") == 0, F.lit("empty"))
        .otherwise(F.lit("superseded"))
    )
    return rest.select("dst_path", "raster_id", reason.alias("reason"))


def read_rasters(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows for every landing file whose header and georeferencing decode."""
    cat = _read_rasters(tables.landing(spark, folder))
    return cat.select(
        "raster_id", "crs", "width", "height", "band_count", "dtype", "nodata", "transform",
        F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")).alias("tags"), "layout",
    )


def read_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """256 x 256 tiles of every band of every fully decodable landing file."""
    return _read_pixels(tables.landing(spark, folder))


def header_info(decoded: DataFrame, override: str | None = None) -> DataFrame:
    """Decoded headers of ``ok`` files flattened for warping."""
    from gridwarp.functions.nodata import resolve_nodata

    ok = decoded.filter(F.col("status") == "ok")
    return ok.select(
        "raster_id", C.epsg_code(F.col("crs")).alias("src_code"), *[F.col(f"transform.{k}").alias(k) for k in "abcdef"],
        "width", "height", "band_count", "dtype",
        resolve_nodata(F.col("nodata"), F.col("dtype"), override).alias("nodata"),
        F.col("nodata").alias("file_nodata"), "crs", "transform", "tags",
    )


def _world(spark: SparkSession, folder: str, clip: str) -> DataFrame:
    info = header_info(decode_headers(tables.landing(spark, folder)))
    return _world_clip_grid(info, "EPSG:3857", clip).select("raster_id", "width", "height", "res", "xmin", "ymax")


def world_clip_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job's world-window grid for every decodable geographic landing file."""
    return _world(spark, folder, "world")


def world_clip_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """As the world grid, with the window cut to each raster's own bounds."""
    return _world(spark, folder, "intersect")


def world_clip_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable landing files the world window cannot apply to."""
    return non_geographic(header_info(decode_headers(tables.landing(spark, folder))))


# Reference SQL (DuckDB) for the path reports above; tests compare the jobs with it.
_NAME = "regexp_extract(path, '[^/]*$')"
_KEY1 = "nullif(regexp_extract({n}, '3IMERG\\.([0-9]{{8}})', 1), '')"
_KEY2 = "nullif(replace(regexp_extract({n}, '([0-9]{{4}})\\.([0-9]{{2}})\\.([0-9]{{2}})', 0), '.', ''), '')"

FILTER_EXTENSION_SQL = "SELECT path FROM tif_files WHERE ends_with(path, 'tif')"

FILE_NAME_SQL = f"SELECT path, {_NAME} AS file_name FROM tif_files"

EXTRACT_DATE_SQL = f"""
WITH d AS (SELECT path, {_KEY1.format(n=_NAME)} AS k1, {_KEY2.format(n=_NAME)} AS k2 FROM tif_files)
SELECT path, coalesce(k1, k2) AS date_key,
       CASE WHEN k1 IS NOT NULL THEN '3IMERG' WHEN k2 IS NOT NULL THEN 'dotted' END AS pattern,
       CAST(try_strptime(coalesce(k1, k2), '%Y%m%d') AS DATE) AS acquired
FROM d
"""

REQUIRE_DATE_SQL = f"""
SELECT path, {_NAME} AS file_name FROM tif_files
WHERE ends_with(path, 'tif') AND coalesce({_KEY1.format(n=_NAME)}, {_KEY2.format(n=_NAME)}) IS NULL
"""

OUTPUT_NAME_SQL = f"""
WITH d AS (SELECT path, coalesce({_KEY1.format(n=_NAME)}, {_KEY2.format(n=_NAME)}) AS date_key FROM tif_files)
SELECT path, 'rainfall-wm-3IMERG.' || date_key AS stem,
       'rainfall-wm-3IMERG.' || date_key || substr(md5(path), 1, 8) || '.tif' AS file_name
FROM d WHERE date_key IS NOT NULL
"""

DESTINATION_PATH_SQL = """
SELECT DISTINCT dst_path,
       regexp_extract(dst_path, '^(.*)/[^/]*$', 1) || '/' || regexp_extract(dst_path, '[^/]*$') AS joined,
       nullif(lower(regexp_extract(dst_path, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)), '') AS scheme,
       regexp_extract(dst_path, '^[^:]+://([^/]*)', 1) AS bucket,
       ltrim(regexp_extract(dst_path, '^[^:]+://[^/]*(.*)$', 1), '/') AS object_key
FROM output_manifest
"""

DUPLICATE_BASENAMES_SQL = f"""
SELECT {_NAME} AS file_name, count(DISTINCT path) AS paths, min(path) AS first_path
FROM tif_files GROUP BY 1 HAVING count(DISTINCT path) >= 2
"""

RAINFALL_DAY_COVERAGE_SQL = f"""
WITH s AS (
  SELECT path, modificationTime, coalesce({_KEY1.format(n=_NAME)}, {_KEY2.format(n=_NAME)}) AS date_key,
         nullif(regexp_extract(path, '_([0-9]+)_([0-9]+)\\.tif$', 1) || '_' ||
                regexp_extract(path, '_([0-9]+)_([0-9]+)\\.tif$', 2), '_') AS position
  FROM tif_files
  WHERE regexp_matches(path, '/rainfall/batch-[0-9]+/[^/]+$') AND ends_with(path, 'tif')
)
SELECT date_key, count(DISTINCT position) AS tiles, count(*) AS files,
       count(DISTINCT position) = 8 AS complete, max(modificationTime) AS last_arrival
FROM s WHERE date_key IS NOT NULL GROUP BY date_key
"""

STALE_OUTPUT_CLEANUP_SQL = """
WITH m AS (SELECT DISTINCT * FROM output_manifest),
src AS (SELECT DISTINCT path FROM tif_files),
kept AS (
  SELECT dst_path FROM (
    SELECT dst_path, row_number() OVER (PARTITION BY raster_id ORDER BY written_at DESC, dst_path) AS rn
    FROM m WHERE length > 0 AND raster_id IN (SELECT path FROM src)
  ) WHERE rn = 1
)
SELECT dst_path, raster_id,
       CASE WHEN raster_id NOT IN (SELECT path FROM src) THEN 'source_gone'
            WHEN length = 0 THEN 'empty' ELSE 'superseded' END AS reason
FROM m WHERE dst_path NOT IN (SELECT dst_path FROM kept)
"""
