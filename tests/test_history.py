"""History jobs against the plain-Python model, golden cases, restart and idempotence."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from orgledger.operators.scd2 import apply_run, apply_run_parts, initial_load, run_instant
from orgledger.plans import history
from orgledger.sources.store import HistoryStore
from orgledger.streaming.history_stream import stream_history
from tests.compare import normalise, same_rows, spark_rows, diff
from tests.history_model import load_runs, replay
from tests.plan_text import broadcast_parts

UTC = dt.timezone.utc


def model_rows(versions):
    return normalise([(v["id"], v["version_id"], v["valid_from"], v["valid_to"]) for v in versions])


def version_rows(df):
    return spark_rows(df.select("id", "version_id", "valid_from", "valid_to"))


@pytest.mark.parametrize("table", ["team_extract", "area_extract", "person_extract", "cluster_extract"])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_history_matches_model(spark, request, folder, table):
    source = request.getfixturevalue(folder)
    built = history._history_query(spark, source, table)
    expected, _ = replay(load_runs(os.path.join(source, f"{table}.parquet")))
    actual = version_rows(built)
    assert same_rows(actual, model_rows(expected)), diff(actual, model_rows(expected))
    open_versions = built.where(F.col("valid_to").isNull()).groupBy("id").count().where("count > 1")
    assert open_versions.count() == 0


def test_latest_run_changes_match_model(spark, sf_small):
    runs = load_runs(os.path.join(sf_small, "team_extract.parquet"))
    _, changes = replay(runs)
    expected = normalise(changes)
    inserts_closes = spark_rows(history.build_history_apply_changes(spark, sf_small))
    deletes = spark_rows(history.build_history_invalidate_deletes(spark, sf_small))
    want_ic = [c for c in expected if c[2] in ("insert", "close")]
    want_d = [(c[0], c[1], c[3], c[4]) for c in expected if c[2] == "delete"]
    assert same_rows(inserts_closes, want_ic), diff(inserts_closes, want_ic)
    assert same_rows(deletes, want_d), diff(deletes, want_d)


def test_as_of_and_current_rows(spark, sf_small):
    instant = dt.datetime(2024, 9, 25, 12, tzinfo=UTC)
    versions, _ = replay(load_runs(os.path.join(sf_small, "team_extract.parquet")))
    want = [v for v in versions if v["valid_from"] <= instant and (v["valid_to"] is None or instant < v["valid_to"])]
    got = spark_rows(history.build_history_as_of(spark, sf_small).select("id", "version_id", "valid_from", "valid_to"))
    assert same_rows(got, model_rows(want))
    persons, _ = replay(load_runs(os.path.join(sf_small, "person_extract.parquet")))
    current = spark_rows(history.build_history_current_rows(spark, sf_small).select("id", "version_id"))
    assert same_rows(current, normalise([(v["id"], v["version_id"]) for v in persons if v["valid_to"] is None]))


def test_restart_repeats_nothing(spark, sf_small):
    repeated = spark_rows(history.build_history_restart_after_stop(spark, sf_small))
    plain = version_rows(history.build_history_teams(spark, sf_small))
    assert same_rows(repeated, plain)


def test_incomplete_version_is_ignored(spark, sf_small):
    extract = spark.read.parquet(os.path.join(sf_small, "team_extract.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = history.run_micros(extract)
    store = HistoryStore(spark, root)
    history.apply_runs(extract, store, runs[:3])
    # A stopped job: data written for the next run but never committed.
    stopped = store.store.begin(runs[3])
    extract.limit(3).write.parquet(stopped)
    assert store.latest_run_micros() == runs[2]
    resumed = history.apply_runs(extract, store, runs)
    plain = version_rows(history.build_history_teams(spark, sf_small))
    assert same_rows(version_rows(resumed), plain)


def test_snapshot_job_equals_entity_histories(spark, sf_small):
    versions = history.build_directory_snapshot_run(spark, sf_small)
    for entity, table in history.ENTITY_TABLES.items():
        want = version_rows(history._history_query(spark, sf_small, table))
        got = version_rows(versions.where(F.col("entity") == entity))
        assert same_rows(got, want), entity


def test_snapshot_job_rejects_empty_extract(spark, sf_small):
    extracts = {e: spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for e, t in history.ENTITY_TABLES.items()}
    last = history.run_micros(extracts["team"])[-1]
    extracts["cluster"] = extracts["cluster"].where(F.unix_micros("extracted_at") != last)
    job = history.SnapshotJob(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    versions = job.run(extracts)
    assert ("cluster", last, "rejected") in job.report
    open_clusters = versions.where((F.col("entity") == "cluster") & F.col("valid_to").isNull()).count()
    assert open_clusters > 0


def test_stream_history_equals_batch_and_resumes(spark, sf_small):
    extract = spark.read.parquet(os.path.join(sf_small, "team_extract.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = history.run_micros(extract)
    for i, micros in enumerate(runs):
        history.rows_of_run(extract, micros).coalesce(1).write.parquet(f"{folder}/in/run={i:03d}")
    root = f"{folder}/job"
    src = f"{folder}/in/run=00[0-2]"
    stream_history(spark, src, root, max_files=1)
    final = stream_history(spark, f"{folder}/in/run=*", root, max_files=1)
    plain = version_rows(history.build_history_teams(spark, sf_small))
    assert same_rows(version_rows(final), plain)


def _golden_runs(spark):
    def day(d):
        return dt.datetime(2024, 1, d, tzinfo=UTC)

    runs = {
        10: [("k1", 1), ("k2", 2), ("k3", 3), ("k4", 4)],
        20: [("k1", 15), ("k2", 2, "changed")],
        30: [("k1", 12), ("k2", 2), ("k3", 25), ("k4", 4), ("k5", 28)],
    }
    frames = {}
    for run, rows in runs.items():
        data = [(k, f"2024-01-{m:02d}T00:00:00", rest[0] if rest else "payload", day(run)) for k, m, *rest in rows]
        frames[run] = spark.createDataFrame(data, "id string, modified string, name string, extracted_at timestamp")
    return frames, day


def test_golden_history(spark):
    frames, day = _golden_runs(spark)
    hist = initial_load(frames[10])
    hist, _ = apply_run(hist, frames[20], run_instant(int(day(20).timestamp() * 1e6)))
    hist, _ = apply_run(hist, frames[30], run_instant(int(day(30).timestamp() * 1e6)))
    got = sorted(
        (r.id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.name) for r in hist.collect()
    )
    assert got == [
        ("k1", 1, 15, "payload"),
        ("k1", 15, None, "payload"),
        ("k2", 2, None, "payload"),
        ("k3", 3, 20, "payload"),
        ("k3", 25, None, "payload"),
        ("k4", 4, 20, "payload"),
        ("k5", 28, None, "payload"),
    ]


def test_columns_added_later_reach_history(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = HistoryStore(spark, root)
    first = spark.createDataFrame(
        [("k1", "2024-01-01T00:00:00", "a"), ("k2", "2024-01-01T00:00:00", "b")], "id string, modified string, name string"
    ).withColumn("extracted_at", F.lit(dt.datetime(2024, 1, 10, tzinfo=UTC)))
    second = spark.createDataFrame(
        [("k1", "2024-01-15T00:00:00", "a", "K1"), ("k2", "2024-01-01T00:00:00", "b", "K2")],
        "id string, modified string, name string, cost_center string",
    ).withColumn("extracted_at", F.lit(dt.datetime(2024, 1, 20, tzinfo=UTC)))
    history.apply_step(store, first, int(dt.datetime(2024, 1, 10, tzinfo=UTC).timestamp() * 1e6))
    history.apply_step(store, second, int(dt.datetime(2024, 1, 20, tzinfo=UTC).timestamp() * 1e6))
    got = sorted(
        (r.id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.cost_center)
        for r in store.read_history().collect()
    )
    assert got == [("k1", 1, 15, None), ("k1", 15, None, "K1"), ("k2", 1, None, None)]


def test_snapshot_job_quarantines_rows(spark, sf_small):
    extracts = {e: spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for e, t in history.ENTITY_TABLES.items()}
    job = history.SnapshotJob(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    job.run(extracts)
    expected = history.validation_reasons(extracts["team"]).where("reason is not null")
    stored = job.quarantine["team"]
    folders = [path for _, _, path in stored._committed()]
    assert len(folders) == len(history.run_micros(extracts["team"]))
    got = spark.read.parquet(*folders)
    cols = ["id", "extracted_at", "modified", "reason"]
    assert same_rows(spark_rows(got.select(cols)), spark_rows(expected.select(cols)))


@pytest.mark.parametrize("seed", range(3))
def test_first_load_equals_applying_each_run(spark, seed):
    draw = random.Random(seed)
    days = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 9)]
    times = [None, "not a time", *[f"2024-01-{d:02d}T06:00:00" for d in range(1, 10)]]
    rows = []
    for run in days:
        for key in range(40):
            for _ in range(draw.choice((0, 1, 1, 1, 1, 2))):
                rows.append((None if key == 0 else f"k{key}", draw.choice("ab"), draw.choice(times), run))
    extract = spark.createDataFrame(rows, "id string, name string, modified string, extracted_at timestamp")
    runs = history.run_micros(extract)
    at_once, by_run = (HistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    loaded = history.apply_runs(extract, at_once, runs)
    for micros in runs:
        history.apply_step(by_run, history.rows_of_run(extract, micros), micros)
    columns = ["id", "name", "modified", "extracted_at", "version_id", "valid_from", "valid_to"]
    got, want = (spark_rows(h.select(columns)) for h in (loaded, by_run.read_history()))
    assert same_rows(got, want), diff(got, want)


def test_applying_a_run_does_not_broadcast_it(spark):
    rows = spark.range(100).selectExpr("cast(id as string) id", "'2024-01-02T00:00:00' modified")
    new_open, closed, _ = apply_run_parts(initial_load(rows), initial_load(rows).select("version_id"), rows, run_instant(0))
    for df in new_open, closed:
        assert not any("collect_set" in part and "version_id" not in part for part in broadcast_parts(df))
