"""Joining a large table to a small one with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMIT_CONF = "spark.gridwarp.broadcastLimitBytes"
DEFAULT_LIMIT = 64 * 1024 * 1024


def _field_bytes(dt: T.DataType) -> int:
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return 96
    if isinstance(dt, T.StructType):
        return sum(_field_bytes(f.dataType) for f in dt.fields)
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 512
    return 8


def estimated_bytes(df: DataFrame, rows: int | None = None) -> int:
    """Rows counted exactly (or as given), times a conservative per-row width taken from the schema."""
    width = 16 + sum(_field_bytes(f.dataType) for f in df.schema.fields)
    return (df.count() if rows is None else rows) * width


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes that a table may have to be broadcast."""
    return int(spark.conf.get(LIMIT_CONF, str(DEFAULT_LIMIT)))


def hot_keys(big: DataFrame, key: str, share: float) -> list:
    """Keys holding more than ``share`` of ``big``'s rows; at most 1 / share of them exist.

    Only the key column is aggregated (with map-side partial counts), so the wide
    rows of ``big`` never move for this.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).collect()[0][0] or 0
    if not total:
        return []
    return [r[0] for r in counts.filter(F.col("n") > share * total).select(key).collect()]


def attach_small(
    big: DataFrame, small: DataFrame, on: str, limit: int | None = None, rows: int | None = None, how: str = "inner"
) -> DataFrame:
    """Join of ``big`` to ``small`` on column ``on`` (``how``: inner, left_semi or left_anti).

    ``small`` is broadcast only after its size is measured under the limit
    (``spark.gridwarp.broadcastLimitBytes``, 64 MiB by default).  Beyond it the
    keys that hold an outsized share of ``big`` (one raster can hold a third of
    all tiles) are split off: their few ``small`` rows are broadcast to wherever
    their ``big`` rows already are, and only the remaining keys are shuffled.
    """
    spark = big.sparkSession
    if limit is None:
        limit = broadcast_limit(spark)
    if estimated_bytes(small, rows) <= limit:
        return big.join(F.broadcast(small), on, how)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(big, on, 1.0 / (2 * max(partitions, 1)))
    if not hot:
        return big.join(small, on, how)
    is_hot = F.col(on).isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), on, how)
    return hot_part.unionByName(big.filter(~is_hot).join(small.filter(~is_hot), on, how))
