"""Newest version of every criterion answer, kept up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.session import scratch_folder
from orgledger.sources.store import KeyedStore
from orgledger.sources.tables import table_path
from orgledger.streaming.common import file_stream, run_to_end

ANSWER_KEY = ["doc_id", "requirement_no", "criterion_id"]


def stream_latest_answers(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Streaming aggregation per answer key of the newest row (greatest ``changed_at``,
    then active first) and the number of rows seen.

    No watermark is set: a row may arrive long after newer versions and must still
    count, so the state keeps every key.  Update mode emits only the keys a batch
    touched; they replace their earlier rows in the result store.
    """
    newest = F.max(
        F.struct(
            F.col("changed_at").alias("changed_at"),
            F.col("active").alias("active"),
            F.col("criterion_status").alias("criterion_status"),
            F.col("met").alias("met"),
            F.col("documented").alias("documented"),
        )
    )
    stream = file_stream(spark, source, max_files)
    latest = stream.groupBy(*ANSWER_KEY).agg(newest.alias("_top"), F.count(F.lit(1)).alias("versions"))
    store = KeyedStore(spark, f"{root}/result", ANSWER_KEY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *ANSWER_KEY,
            "_top.criterion_status",
            "_top.met",
            "_top.documented",
            "_top.active",
            "_top.changed_at",
            "versions",
        )
        store.update(rows)

    run_to_end(latest.writeStream.outputMode("update").foreachBatch(merge), f"{root}/checkpoint")
    return store.read()


def build_stream_latest_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_latest_answers(spark, table_path(source_dir, "criterion_answers") + "*", scratch_folder(spark, "stream-answers"))
