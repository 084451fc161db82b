"""The SequenceFile job: reproject every readable file, or every lake raster, onto its own default grid.

Records are (basename, GeoTIFF bytes) as Hadoop Text / BytesWritable pairs, in
at most ``partitions`` part files.  A nodata override, when given, replaces each
file's own sentinel (the old sentinel becomes ordinary data); files whose pixel
type cannot hold the override are rejected.  Outputs carry no tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp import tables
from gridwarp.functions import naming as N
from gridwarp.functions.nodata import cast_ok, parse_override
from gridwarp.operators.grid import as_warp_grid, code_of, default_grid, grid_transform
from gridwarp.operators.warp import warp
from gridwarp.plans.files_job import quarantine
from gridwarp.plans.joins import attach_small
from gridwarp.plans.landing import header_info
from gridwarp.session import checkpoint_dir, scratch_table_path
from gridwarp.sinks.encode import assemble_files, blocks_from_cells
from gridwarp.sinks.files import read_sequence_file, write_sequence_file
from gridwarp.sources.files import INGEST_TILE_SIZE, decode_files, scan_files
from gridwarp.sources.lake import LAKE_TILE_SIZE, lake_tiles, raster_info, rejected_rasters, supported_rasters

RESULT_COLUMNS = ["raster_id", "file_name", "width", "height", "band_count", "dtype", "nodata", "valid_cells"]
DEFAULT_PARTITIONS = 250


def run_sequence_job(
    files: DataFrame,
    target: str,
    dst_crs: str = "EPSG:5070",
    partitions: int = DEFAULT_PARTITIONS,
    method: str = "nearest",
    nodata: str | None = None,
    quarantine_at: str | None = None,
) -> DataFrame:
    """Reproject ``files`` and save them as a SequenceFile at ``target`` (which must not exist).

    Returns one row per written record with its grid size, pixel type, nodata and
    the number of output cells that received a value.
    """
    spark = files.sparkSession
    checkpoint_dir(spark)
    decoded, tiles = decode_files(files)
    if nodata is not None:
        fits = (F.col("status") == "ok") & cast_ok(F.lit(parse_override(nodata)), F.col("dtype"))
        unfit = decoded.filter((F.col("status") == "ok") & ~F.coalesce(fits, F.lit(False))).select("raster_id")
        contents = attach_small(files.select(F.col("path").alias("raster_id"), "content"), unfit, "raster_id", how="left_semi")
        rejected = contents.select("raster_id", F.lit("rejected").alias("status"), F.lit(f"pixel type cannot hold nodata {nodata}").alias("reason"), F.col("content").alias("rejected_content"))
        decoded = decoded.filter((F.col("status") == "rejected") | fits).unionByName(rejected, allowMissingColumns=True)
    quarantine(decoded, quarantine_at or scratch_table_path(spark, "quarantine"))
    return save_records(header_info(decoded, nodata), tiles, INGEST_TILE_SIZE, True, target, dst_crs, partitions, method)


def save_records(
    info: DataFrame, tiles: DataFrame, tile_size: int, unique: bool, target: str, dst_crs: str, partitions: int, method: str
) -> DataFrame:
    """Warp the rasters in ``info`` and save one record each; ``unique`` says that no tile comes twice."""
    grids = default_grid(info, dst_crs)
    cells = warp(info, as_warp_grid(grids), tiles, method, tile_size=tile_size, unique=unique)
    headers = grids.join(info.select("raster_id", "band_count", "dtype", "nodata", "tags"), "raster_id").select(
        "raster_id", "width", "height", "band_count", "dtype", F.lit(f"EPSG:{code_of(dst_crs)}").alias("crs"),
        grid_transform(F.col("res"), F.col("xmin"), F.col("ymax")).alias("transform"), "nodata", "tags",
    )
    encoded = assemble_files(headers, blocks_from_cells(cells, headers), keep_tags=False)
    encoded = encoded.withColumn("file_name", N.file_name(F.col("raster_id"))).checkpoint(eager=True)
    write_sequence_file(encoded, target, partitions)
    out = encoded.join(headers.select("raster_id", "width", "height", "band_count", "dtype", "nodata"), "raster_id")
    return out.select(*RESULT_COLUMNS)


def reproject_to_sequence_file(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every landing file to its default Albers grid, nearest sampling, no nodata override."""
    target = target or scratch_table_path(spark, "sequence")
    return run_sequence_job(tables.landing(spark, folder), target)


def reproject_lake_to_sequence_file(
    spark: SparkSession, folder: str, target: str | None = None, rejected_at: str | None = None
) -> DataFrame:
    """Every lake raster to its default Albers grid, as records like those of the landing files.

    Rasters whose crs is missing or unknown are listed, with the reason, in a table at ``rejected_at``.
    """
    catalog = tables.catalog(spark, folder)
    rejected_rasters(catalog).write.parquet(rejected_at or scratch_table_path(spark, "rejected"))
    info = supported_rasters(raster_info(catalog, keep_tags=True))
    target = target or scratch_table_path(spark, "sequence")
    return save_records(info, lake_tiles(spark, folder), LAKE_TILE_SIZE, False, target, "EPSG:5070", DEFAULT_PARTITIONS, "nearest")


def reproject_to_sequence_file_override(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """As the SequenceFile job with bilinear sampling and nodata override ``-9999``."""
    target = target or scratch_table_path(spark, "sequence")
    return run_sequence_job(tables.landing(spark, folder), target, method="bilinear", nodata="-9999")


def write_sequence_file_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All landing rows saved as (basename, bytes) records, then read back."""
    target = target or scratch_table_path(spark, "sequence")
    recs = tables.landing(spark, folder).select(N.file_name(F.col("path")).alias("file_name"), "content")
    write_sequence_file(recs, target)
    return read_sequence_file(spark, target).select("file_name", "length", "content")


def part_files(spark: SparkSession, target: str) -> list[str]:
    """Data files of a written folder; marker files (``_SUCCESS``, ``.crc``) are skipped by the listing."""
    listed = scan_files(spark, target, recursive=False).select("path").collect()
    return sorted(r["path"] for r in listed)


def coalesce_files(spark: SparkSession, folder: str, caps=(DEFAULT_PARTITIONS, 3), root: str | None = None) -> DataFrame:
    """Records per part file when the SequenceFile output is capped at each partition count."""
    recs = tables.landing(spark, folder).select(N.file_name(F.col("path")).alias("file_name"), "content")
    out = None
    for cap in caps:
        target = (root.rstrip("/") + f"/cap-{cap}") if root else scratch_table_path(spark, f"cap-{cap}")
        write_sequence_file(recs, target, cap)
        parts = part_files(spark, target)
        tagged = [spark.sparkContext.sequenceFile(p).map(lambda kv, n=p.rsplit("/", 1)[-1]: (n,)) for p in parts]
        rdd = spark.sparkContext.union(tagged) if tagged else spark.sparkContext.emptyRDD()
        counts = spark.createDataFrame(rdd, "part_name string").groupBy("part_name").agg(F.count(F.lit(1)).alias("records"))
        names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in parts], "part_name string")
        counts = names.join(counts, "part_name", "left").select(
            F.lit(cap).alias("cap"), "part_name", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def reproject_path_to_sequence_file(
    spark: SparkSession,
    src: str,
    target: str,
    dst_crs: str = "EPSG:5070",
    partitions: int = DEFAULT_PARTITIONS,
    method: str = "nearest",
    nodata: str | None = None,
) -> DataFrame:
    """The SequenceFile job from a source folder or glob, with the original command-line options."""
    return run_sequence_job(scan_files(spark, src), target, dst_crs, partitions, method, nodata)
