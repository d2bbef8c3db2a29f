"""Intermediate tables in the shared checkpoint folder, so that lost executors cost no rework."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from orgledger.session import scratch_folder


class Scratch:
    """Tables written once and read back, under a new folder of their own.

    A table that :meth:`keep` returns stays readable until :meth:`drop` removes it; a
    name may be used again.  Only folders that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_folder(spark, purpose)
        self._written: dict[str, str] = {}
        self._numbers = count()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{next(self._numbers)}-{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
