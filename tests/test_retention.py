"""Retention and past workforce reports, on rows made up by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from orgledger.plans import past, retention
from orgledger.plans.history import apply_runs, run_micros
from orgledger.sources.store import HistoryStore

UTC = dt.timezone.utc
FIRST, SECOND = dt.datetime(2024, 9, 2, tzinfo=UTC), dt.datetime(2024, 9, 9, tzinfo=UTC)
BEFORE = "2024-01-01T00:00:00Z"


def members(*keys: str | None) -> str:
    return json.dumps([{"ident": k, "roles": ["DEV"]} for k in keys])


@pytest.fixture
def extracts(spark):
    # "gone" leaves with the second run, "moved" gets a new directory id, "stays" is in both runs.
    people = [("1", "gone", FIRST), ("2", "moved", FIRST), ("3", "stays", FIRST), ("4", "moved", SECOND), ("3", "stays", SECOND)]
    lists = {"a": members("Gone", "stays", None, "gone"), "b": members("GONE"), "c": "[]", "d": '[{"ident": "gone"', "e": None, "f": members("moved")}
    groups = [(i, text, BEFORE, run) for i, text in lists.items() for run in (FIRST, SECOND)]
    return {
        "person": spark.createDataFrame([(i, k, BEFORE, run) for i, k, run in people], "id string, person_key string, modified string, extracted_at timestamp"),
        "team": spark.createDataFrame(groups, "id string, members string, modified string, extracted_at timestamp"),
        "area": spark.createDataFrame(groups[:2], "id string, members string, modified string, extracted_at timestamp"),
        "cluster": spark.createDataFrame([("x", BEFORE, FIRST), ("y", BEFORE, SECOND)], "id string, modified string, extracted_at timestamp"),
    }


def run_retention(spark, stores, extracts, root) -> dict:
    current = extracts["person"].where(F.col("extracted_at") == F.lit(SECOND))
    report = retention.apply_retention(spark, stores, current, F.lit(SECOND).cast("timestamp"), f"{root}/erasures-{os.urandom(4).hex()}")
    return {(r.entity, r.id): (r.member_keys, r.erased) for r in report.collect()}


def test_retention(spark, extracts, tmp_path):
    stores = {e: HistoryStore(spark, f"{tmp_path}/{e}") for e in extracts}
    for entity, extract in extracts.items():
        apply_runs(extract, stores[entity], run_micros(extract))
    expected = {
        ("team", "a"): (["stays", None], 2),
        ("team", "b"): ([], 1),
        ("team", "c"): ([], 0),
        ("team", "d"): (None, None),
        ("team", "e"): (None, None),
        ("team", "f"): (["moved"], 0),
        ("area", "a"): (["stays", None], 2),
        ("person", "3"): (None, None),
        ("person", "4"): (None, None),
        ("cluster", "y"): (None, None),
    }
    assert run_retention(spark, stores, extracts, tmp_path) == expected
    assert "gone" not in "".join(r.members or "" for r in stores["team"].read_history().collect()).lower()
    assert all(len(os.listdir(tmp_path / e)) == 1 for e in extracts)  # older copies are removed

    # A later run goes on from the rewritten history, and a repeated job finds nothing more to erase.
    apply_runs(extracts["team"], stores["team"], run_micros(extracts["team"]))
    again = run_retention(spark, stores, extracts, tmp_path)
    assert again == {k: (keys, erased and 0) for k, (keys, erased) in expected.items()}


def test_copies_of_earlier_processes_are_named_not_removed(spark, extracts, tmp_path):
    root = f"{tmp_path}/team"
    runs = run_micros(extracts["team"])
    for due in (runs[:1], runs):  # two earlier processes, with a commit each
        apply_runs(extracts["team"], HistoryStore(spark, root), due)
    later = HistoryStore(spark, root)
    history = later.read_history()
    later.replace(history.where("id = 'a'"))
    assert [r.id for r in later.read_history().collect()] == ["a"]
    assert len(later.drop_replaced()) == 2 and history.count() == 6


def test_past_reports(spark, tmp_path):
    def valid(columns: str, *rows: tuple):
        return spark.createDataFrame([(*r, FIRST, None) for r in rows], f"id string, {columns}, valid_from timestamp, valid_to timestamp")

    directory = (
        valid("name string, status string, area_id string, members string", ("t", "Team", "ACTIVE", "a", members("p", "q"))),
        valid("name string, status string, area_type string, members string", ("a", "Area", "ACTIVE", None, None)),
        valid("person_key string, name string, start_date date, resource_type string", ("1", "p", "P", dt.date(2023, 9, 10), None), ("2", "q", "Q", None, None)),
    )
    roles = spark.createDataFrame([("dev", "Developer", "Engineering")], "code string, role string, role_type string")
    early, late = dt.date(2024, 9, 9), dt.date(2024, 9, 10)
    periods = [("p", dt.date(2024, 1, 1), late, "F", "30-39", "temporary"), ("p", late, None, "F", "40-49", "permanent")]
    hr = spark.createDataFrame(periods, "person_key string, valid_from date, valid_to date, gender string, age_band string, employment_type string")
    reports = past.PastReports(spark, str(tmp_path))
    for date in (early, late):
        reports.build(directory, hr, roles, date)

    def rows(date: dt.date, mart: str, *columns: str) -> set:
        return {tuple(r) for r in reports.read(date).where(F.col("mart") == mart).select("report_date", *columns).collect()}

    assert rows(early, "team_headcount_by_age", "team_name", "age_band", "headcount") == {(early, "Team", "30-39", 1), (early, "Team", None, 1)}
    assert rows(late, "team_headcount_by_age", "team_name", "age_band", "headcount") == {(late, "Team", "40-49", 1), (late, "Team", None, 1)}
    assert rows(late, "team_tenure", "level", "avg_tenure_years", "gender") == {(late, "Team", 1.0, None)}
    assert rows(late, "area_role_mix", "role_type", "employment_type", "headcount") == {(late, "Engineering", "permanent", 1), (late, "Engineering", None, 1)}

    before = sorted(map(str, reports.read(early).collect()))
    reports.build(directory, hr.limit(0), roles, late)
    assert sorted(map(str, reports.read(early).collect())) == before
    assert rows(late, "team_headcount_by_age", "age_band", "headcount") == {(late, None, 2)}
