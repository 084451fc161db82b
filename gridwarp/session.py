"""Session helpers: the shared checkpoint folder and the output store mapping."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.gridwarp.store"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used to cut lineage, making sure the context knows it.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridwarp-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_table_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the checkpoint folder for an intermediate table."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store_mapping(spark: SparkSession) -> dict[str, str]:
    """URI prefixes remapped to other roots, from ``spark.gridwarp.store``.

    The setting holds a JSON object such as ``{"s3://bucket": "file:///mnt/bucket"}``.
    Writers use it to publish into a mirror of the object store; without it
    URIs are written where they point.
    """
    raw = spark.conf.get(STORE_CONF, "")
    return json.loads(raw) if raw else {}


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``gridwarp`` importable in Python workers (once per Spark context).

    Clusters that install the package on every node need nothing; otherwise the
    package is zipped on the driver and distributed with ``addPyFile``.
    """
    import os
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    import gridwarp

    pkg_dir = os.path.dirname(os.path.abspath(gridwarp.__file__))
    out = tempfile.mkdtemp(prefix="gridwarp-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "gridwarp"), "zip", os.path.dirname(pkg_dir), "gridwarp")
    sc.addPyFile(archive)
    _shipped.add(key)
