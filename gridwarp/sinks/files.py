"""Publishing one file per row and saving (name, bytes) records as a SequenceFile."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridwarp.session import checkpoint_dir, ship_package, store_mapping
from gridwarp.sinks.store import write_bytes

MANIFEST_SCHEMA = "raster_id string, dst_path string, length long"
_MANIFEST_PA = pa.schema([("raster_id", pa.string()), ("dst_path", pa.string()), ("length", pa.int64())])


REGION_CONF = "spark.gridwarp.region"


def _writer(mapping: dict[str, str], carry: tuple[str, ...], region: str | None = None):
    def run(batches):
        for batch in batches:
            schema = pa.schema([*_MANIFEST_PA, *(batch.schema.field(c) for c in carry)])
            ids = batch.column("raster_id").to_pylist()
            dsts = batch.column("dst_path").to_pylist()
            contents = batch.column("content").to_pylist()
            lengths = [write_bytes(d, c, mapping, region=region) for d, c in zip(dsts, contents)]
            arrays = [pa.array(ids, pa.string()), pa.array(dsts, pa.string()), pa.array(lengths, pa.int64())]
            arrays += [batch.column(c) for c in carry]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def write_files(
    encoded: DataFrame, mapping: dict[str, str] | None = None, carry: tuple[str, ...] = (), region: str | None = None
) -> DataFrame:
    """Write each row's ``content`` at its ``dst_path`` and return the manifest of full paths.

    The write happens once: the manifest is checkpointed to the session's
    checkpoint folder, so later actions read the record instead of writing again.
    Names are stable, so a retried task rewrites the same path.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    if mapping is None:
        mapping = store_mapping(spark)
    if region is None:
        region = spark.conf.get(REGION_CONF, "") or None
    checkpoint_dir(spark)
    schema = MANIFEST_SCHEMA + "".join(f", {c} {encoded.schema[c].dataType.simpleString()}" for c in carry)
    manifest = encoded.select("raster_id", "dst_path", "content", *carry).mapInArrow(_writer(mapping, carry, region), schema)
    return manifest.checkpoint(eager=True)


def write_sequence_file(records: DataFrame, target: str, max_parts: int = 250) -> None:
    """Save (file_name, content) rows as Text / BytesWritable records in at most ``max_parts`` files.

    The target must not exist; Hadoop's output check refuses an existing folder.
    """
    pairs = records.select("file_name", "content").rdd.map(lambda r: (r[0], bytearray(r[1])))
    pairs.coalesce(max_parts).saveAsSequenceFile(target)


def read_sequence_file(spark: SparkSession, target: str) -> DataFrame:
    """Read (file_name, content, length) back from a SequenceFile folder."""
    rdd = spark.sparkContext.sequenceFile(target).map(lambda kv: (kv[0], bytes(kv[1]), len(kv[1])))
    return spark.createDataFrame(rdd, "file_name string, content binary, length long")
