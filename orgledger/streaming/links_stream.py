"""Running progress per processing activity from a stream of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.session import scratch_folder
from orgledger.sources.store import KeyedStore
from orgledger.sources.tables import table_path
from orgledger.streaming.common import Landing, file_stream, run_to_end

COUNTERS = ("n_relevant", "n_documented", "n_in_progress", "n_not_started")
DEFAULT_BUCKETS = 64


def link_progress(links: DataFrame) -> DataFrame:
    return links.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("doc_id").alias("docs"),
        *[F.sum(c).alias(c) for c in COUNTERS],
    )


def stream_link_progress(
    spark: SparkSession, source: str, root: str, max_files: int | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Lands the links by activity bucket, and recomputes the activities that a batch touches
    from their buckets only.

    Exact repeats count once, since landed rows are read as distinct ones; the stream itself
    keeps no state.  ``buckets`` must stay the same for one ``root``: choose enough for a
    batch to touch few of them.
    """
    stream = file_stream(spark, source, max_files)
    landing = Landing(spark, f"{root}/landing", ["bucket"])
    store = KeyedStore(spark, f"{root}/result", ["activity_id"])
    bucket = F.pmod(F.xxhash64("activity_id"), F.lit(buckets))

    def recompute(batch: DataFrame, batch_id: int) -> None:
        touched_buckets = [r[0] for r in batch.select(bucket.alias("b")).distinct().collect()]
        if not touched_buckets:
            return
        landing.add(batch.withColumn("bucket", bucket))
        touched = batch.select("activity_id").distinct()
        scope = landing.read("bucket", touched_buckets).drop("bucket").join(touched, "activity_id", "left_semi")
        store.update(link_progress(scope))

    run_to_end(stream.writeStream.outputMode("append").foreachBatch(recompute), f"{root}/checkpoint")
    return store.read()


def build_stream_link_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    result = stream_link_progress(spark, table_path(source_dir, "doc_activity_links") + "*", scratch_folder(spark, "stream-links"))
    return result.select("activity_id", "links", "docs", *COUNTERS)
