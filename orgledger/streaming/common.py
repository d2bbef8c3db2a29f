"""Shared pieces of the streaming jobs: file sources and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.sources.store import VersionedStore


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``path`` (a folder or a glob).

    The schema is taken from the files present now; file streams need a fixed schema.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a scheduled incremental run)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class Landing:
    """Append-only, partitioned copy of the micro-batches a stream has seen.

    Batches are appended to one Parquet table partitioned by ``partition_by``, so a
    batch's recompute reads only the partitions it touched.  A batch replayed after a
    failure appends exact copies of its rows; readers take distinct rows, so copies
    never count twice.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self._store = VersionedStore(spark, self.root)

    def add(self, batch: DataFrame) -> None:
        batch.write.mode("append").partitionBy(*self.partition_by).parquet(self.root)

    def read(self, column: str, values: list) -> DataFrame | None:
        """Distinct landed rows whose partition ``column`` is in ``values`` (pruned scan)."""
        if not self._store._fs.exists(self._store._Path(self.root)) or not values:
            return None
        return self.spark.read.parquet(self.root).where(F.col(column).isin(values)).distinct()
