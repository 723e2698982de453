"""Vocabulary files for the executors, and intermediate tables."""

from __future__ import annotations

from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession

from medweave.session import fresh_dir

#: Tokeniser files hold a few megabytes, however large the corpus is.
LARGEST_FILE = 64 << 20


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file to the executors, which may not see the folder it lies in."""
    with open(path, "rb") as file:
        content = file.read(LARGEST_FILE + 1)
    if len(content) > LARGEST_FILE:
        raise ValueError(f"{path} is too large to be a vocabulary file")
    return spark.sparkContext.broadcast(content)


#: Makes Spark delete the shuffle files of a query when it ends, instead of when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back; the shuffle files it took are deleted, since nothing reads them again."""
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared working folder and read it back.

    This cuts the lineage: after a lost executor, later steps start from the
    files. The folder is new for every call.
    """
    return _written(df, fresh_dir(df.sparkSession, name))


class Scratch:
    """Intermediate tables of one job, which it removes once its result is written."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function ``saved``, for a table that ``remove`` deletes."""
        path = fresh_dir(self.spark, name)
        self._made.append(path)
        return _written(df, path)

    def remove(self) -> None:
        """Delete the tables that this object wrote; nothing may read them afterwards."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        while self._made:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(conf).delete(path, True)
