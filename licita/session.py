"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  ANSI stays on; the ``try_`` functions carry
# the null-on-bad-input semantics explicitly.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Jobs build wide expression trees in Python; recording the Python call site of
    # every function call costs several extra JVM round trips per call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app: str = "licita", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only where that setting
    is absent is one set here: ``fallback`` if given, else (in local mode
    only) a new folder under the system's temporary directory.  A cluster
    session without the setting is an error, because a machine-local folder
    is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if fallback is None:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
            fallback = tempfile.mkdtemp(prefix="licita-checkpoints-")
        if "://" not in fallback:
            os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        configured = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured
