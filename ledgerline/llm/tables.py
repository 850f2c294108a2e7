"""Input tables and shared intermediate tables of the text jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder; on a cluster its absence is an error,
    because a machine-local folder would lose data with its executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


class SharedTables:
    """Writes intermediate results once and reads them back, so that later steps don't recompute them.

    The tables lie in a folder of their own under the shared folder. ``drop`` removes one as soon as nothing reads
    it any more; a table that a returned DataFrame still reads stays there, for the cluster's expiry of that folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for name in names:
            own = path(f"{self.root}/{name}")
            own.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)
