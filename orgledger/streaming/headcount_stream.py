"""Distinct persons per area and extract run, from streams of the three extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.plans.trends import headcount_by_area_per_run
from orgledger.session import scratch_folder
from orgledger.sources.store import KeyedStore
from orgledger.sources.tables import RUN_COL, table_path
from orgledger.streaming.common import Landing, file_stream, run_to_end

_COMMON = ("source", RUN_COL, "id", "name", "status", "area_id", "area_type", "members", "person_key", "start_date", "resource_type")


def _tagged(df: DataFrame, source: str) -> DataFrame:
    cols = []
    for c in _COMMON:
        if c == "source":
            cols.append(F.lit(source).alias("source"))
        elif c in df.columns:
            cols.append(F.col(c).cast("date" if c == "start_date" else ("timestamp" if c == RUN_COL else "string")).alias(c))
        else:
            cols.append(F.lit(None).cast("date" if c == "start_date" else "string").alias(c))
    return df.select(cols)


def stream_area_headcount(
    spark: SparkSession, teams: str, areas: str, persons: str, root: str, max_files: int | None = None
) -> DataFrame:
    """One stream of the tagged rows of all three extracts.  Each batch lands (once), and
    the runs it touches are recomputed from everything landed so far and replace their
    earlier result rows.  Rows of a run may arrive after rows of later runs; the result
    after the whole stream does not depend on arrival order.
    """
    stream = (
        _tagged(file_stream(spark, teams, max_files), "team")
        .unionByName(_tagged(file_stream(spark, areas, max_files), "area"))
        .unionByName(_tagged(file_stream(spark, persons, max_files), "person"))
    )
    landing = Landing(spark, f"{root}/landing", ["run_micros"])
    store = KeyedStore(spark, f"{root}/result", [RUN_COL])

    def recompute(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("run_micros", F.unix_micros(RUN_COL))
        # Runs are weekly deliveries, so the touched list stays short.
        runs = [r[0] for r in tagged.select("run_micros").distinct().collect()]
        if not runs:
            return
        landing.add(tagged)
        scope = landing.read("run_micros", runs).drop("run_micros")
        team_rows = scope.where(F.col("source") == "team")
        area_rows = scope.where(F.col("source") == "area")
        person_rows = scope.where(F.col("source") == "person")
        counts = headcount_by_area_per_run(team_rows, area_rows, person_rows)
        runs = team_rows.select(RUN_COL).distinct()
        store.update(counts.join(runs, RUN_COL, "left_semi"), replaced=batch.select(RUN_COL))

    run_to_end(stream.writeStream.foreachBatch(recompute), f"{root}/checkpoint")
    return store.read()


def build_stream_area_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_area_headcount(
        spark,
        table_path(source_dir, "team_extract") + "*",
        table_path(source_dir, "area_extract") + "*",
        table_path(source_dir, "person_extract") + "*",
        scratch_folder(spark, "stream-headcount"),
    ).select(RUN_COL, "area_id", "area_name", "headcount")
