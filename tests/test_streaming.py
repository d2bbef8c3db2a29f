"""Streaming jobs: results after the whole stream equal the batch reports, whatever the
arrival order, and a restart continues where the stream stopped."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orgledger.plans import compliance, trends
from orgledger.plans.history import build_entity_history
from orgledger.streaming.answers_stream import stream_latest_answers
from orgledger.streaming.headcount_stream import stream_area_headcount
from orgledger.streaming.history_stream import stream_history
from orgledger.streaming.links_stream import link_progress, stream_link_progress
from tests.compare import diff, same_rows, spark_rows


def split_into_files(df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` as ``parts`` files in shuffled order (made-up arrival order)."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_latest_answers_any_order(spark, sf_small):
    answers = spark.read.parquet(os.path.join(sf_small, "criterion_answers.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_into_files(answers, f"{folder}/in", 5, seed=7)
    result = stream_latest_answers(spark, f"{folder}/in/part=*", f"{folder}/job", max_files=1)
    batch = compliance.latest_answer_versions(answers)
    key = ["doc_id", "requirement_no", "criterion_id", "changed_at", "active", "versions"]
    assert same_rows(spark_rows(result.select(key)), spark_rows(batch.select(key)))


def test_link_progress_counts_repeats_once(spark, sf_small):
    links = spark.read.parquet(os.path.join(sf_small, "doc_activity_links.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_into_files(links, f"{folder}/in", 3, seed=3)
    # The same rows delivered again later: exact repeats across batches.
    links.coalesce(1).write.parquet(f"{folder}/in/part=999")
    result = stream_link_progress(spark, f"{folder}/in/part=*", f"{folder}/job", max_files=1)
    expected = link_progress(links.distinct())
    cols = ["activity_id", "links", "docs", "n_relevant", "n_documented", "n_in_progress", "n_not_started"]
    got, want = spark_rows(result.select(cols)), spark_rows(expected.select(cols))
    assert same_rows(got, want), diff(got, want)


def test_area_headcount_out_of_order(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {}
    for table in ("team_extract", "area_extract", "person_extract"):
        df = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet"))
        runs = sorted(r[0] for r in df.select("extracted_at").distinct().collect())
        for i, run in enumerate(reversed(runs)):
            df.where(F.col("extracted_at") == F.lit(run)).coalesce(1).write.parquet(f"{folder}/{table}/part={i:03d}")
        paths[table] = f"{folder}/{table}/part=*"
    result = stream_area_headcount(
        spark, paths["team_extract"], paths["area_extract"], paths["person_extract"], f"{folder}/job", max_files=1
    )
    expected = trends.build_headcount_by_area_per_run(spark, sf_small)
    cols = ["extracted_at", "area_id", "area_name", "headcount"]
    got, want = spark_rows(result.select(cols)), spark_rows(expected.select(cols))
    assert same_rows(got, want), diff(got, want)


def test_history_waits_for_complete_runs(spark, sf_tiny):
    """Every run arrives in three files, one per batch, with a stop in the middle of a run."""
    teams = spark.read.parquet(os.path.join(sf_tiny, "team_extract.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = [r[0] for r in teams.select("extracted_at").distinct().orderBy("extracted_at").collect()][:3]

    def deliver(run: int, part: int) -> None:
        rows = teams.where((F.col("extracted_at") == F.lit(runs[run])) & (F.pmod(F.xxhash64("id"), F.lit(3)) == part))
        rows.coalesce(1).write.parquet(f"{folder}/in/part={run}-{part}")

    def history(delivered: bool):
        return stream_history(spark, f"{folder}/in/part=*", f"{folder}/job", max_files=1, delivered=lambda micros: delivered)

    for run, part in ((0, 0), (0, 1), (0, 2), (1, 0)):
        deliver(run, part)
    history(delivered=False)
    for run, part in ((1, 1), (1, 2), (2, 0), (2, 1), (2, 2)):
        deliver(run, part)
    streamed = history(delivered=True)
    columns = ["id", "version_id", "valid_from", "valid_to"]
    expected = build_entity_history(spark, teams.where(F.col("extracted_at") <= F.lit(runs[2])), f"{folder}/batch")
    got, want = spark_rows(streamed.select(columns)), spark_rows(expected.select(columns))
    assert same_rows(got, want), diff(got, want)
    teams.where(F.col("extracted_at") == F.lit(runs[1])).limit(1).write.parquet(f"{folder}/in/part=late")
    with pytest.raises(Exception, match="applied already"):
        history(delivered=True)
