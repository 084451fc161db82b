"""Continuous jobs over a landing folder: ingest and the daily rainfall job as files arrive.

Files are read with Spark's file stream source, oldest modification time first,
and each micro-batch runs the batch job on just its files.  The stream's
checkpoint records which files were consumed, so a restart resumes without
reprocessing.  Each micro-batch writes into its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it; output file names are stable, so a replay rewrites the same
objects.  Late files are processed like any other: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwarp.functions import naming as N
from gridwarp.plans.files_job import RAINFALL_DESTINATION, run_files_job
from gridwarp.plans.ingest import ingest
from gridwarp.plans.landing import RAINFALL_DATA_NAME, RAINFALL_FOLDER
from gridwarp.session import store_mapping
from gridwarp.sinks.store import physical_uri
from gridwarp.sources.files import logical_paths

#: Spark ignores files older than this, counted back from the newest one seen.
NEVER = "36500d"
#: How much a micro-batch reads.
BATCH_BYTES = 128 * 1024 * 1024

BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landing_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Arriving files under ``root`` (a logical URI), oldest first, with logical paths.

    A micro-batch takes :data:`BATCH_BYTES` of files, or ``max_files`` of them if that is given.  Every batch runs
    the same few dozen jobs however little it holds, so batches of a few small files would spend their time on those.

    A file is read however old its modification time is.  For that the stream never forgets a path
    it has seen, which takes a few hundred bytes of the driver's memory per file ever read.
    """
    mapping = store_mapping(spark)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", NEVER)
        .load(physical_uri(root, mapping))
    )
    return logical_paths(stream, mapping)


def _run(query_stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return (
        query_stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_ingest_stream(spark: SparkSession, root: str, out: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Ingest every arriving file into ``<out>/{catalog,tiles,quarantine,report}/batch=<id>``."""
    out = out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        report = ingest(batch, f"{out}/work/batch={batch_id}")
        report.write.mode("overwrite").parquet(f"{out}/report/batch={batch_id}")

    return _run(landing_stream(spark, root, max_files), handle, checkpoint)


def start_rainfall_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    dst_dir: str = RAINFALL_DESTINATION,
    max_files: int | None = None,
) -> StreamingQuery:
    """The daily rainfall job over arriving files; results land in ``<out>/results/batch=<id>``."""
    out = out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        src = batch.filter(F.col("path").rlike(RAINFALL_FOLDER) & N.has_suffix(F.col("path"), "tif"))
        res = run_files_job(src, dst_dir, RAINFALL_DATA_NAME, "EPSG:3857", quarantine_at=f"{out}/quarantine/batch={batch_id}")
        res.write.mode("overwrite").parquet(f"{out}/results/batch={batch_id}")

    return _run(landing_stream(spark, root, max_files), handle, checkpoint)


def ingest_results(spark: SparkSession, out: str) -> DataFrame:
    """The per-file report of everything an ingest stream has consumed so far."""
    return spark.read.parquet(f"{out.rstrip('/')}/report").drop("batch")


def ingested_tables(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the tables (catalog, tiles, quarantine) written by an ingest stream."""
    return spark.read.option("basePath", f"{out.rstrip('/')}/work").parquet(f"{out.rstrip('/')}/work/*/{table}").drop("batch")


def rainfall_results(spark: SparkSession, out: str) -> DataFrame:
    """The published-output rows of everything a rainfall stream has consumed so far."""
    return spark.read.parquet(f"{out.rstrip('/')}/results").drop("batch")
