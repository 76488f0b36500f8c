"""Session helpers: where jobs write their tables."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def workspace(spark: SparkSession) -> str:
    """The shared folder that jobs write tables and checkpoints into.

    This is the folder named by ``spark.checkpoint.dir``. When a local session names
    none, a fresh local folder is made and set as the checkpoint folder, so
    ``DataFrame.checkpoint`` works too. On a cluster that is an error, since
    executors would not see each other's files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="vicinity-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` inside the workspace."""
    return f"{workspace(spark)}/vicinity-runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the workspace, so that jobs that read it several times compute it once."""
    folder = new_run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
