"""Where jobs write: a fresh folder under the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from licita.session import checkpoint_root


def scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    return os.path.join(root, "licita-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder and read again, so that several later steps do not
    each repeat the work above them."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
