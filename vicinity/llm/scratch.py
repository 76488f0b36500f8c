"""Intermediate tables and output files of one run, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir

#: Spark's setting for deleting a query's shuffle files when it ends, instead of when the driver collects its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Parquet tables of one run under the shared folder.

    Writing a table cuts its lineage and survives lost executors. Reading it back
    also gives the optimizer its true size, so that only tables that measured
    small are broadcast. The shuffle files of a table's plan are deleted once it is
    written, so the disk never holds those of several steps.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written table."""
        conf = self.spark.conf
        before = conf.get(DROP_SHUFFLES, "false")
        conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        finally:
            conf.set(DROP_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete table ``name``, which this run wrote and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def open_files(uri: str):
    """The file system of ``uri`` and the path in it, for tasks that write or read binary files."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def row_key():
    """A column that identifies a document row by id and text; rows equal in both are one document."""
    from pyspark.sql import functions as F

    return F.xxhash64(F.col("doc_id"), F.col("text"))
