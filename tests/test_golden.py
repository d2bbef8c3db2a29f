"""Reports on small hand-made tables, against results worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from orgledger.plans import compliance, directory, workforce
from tests.golden_tables import write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_team_directory_keeps_all_teams(spark, golden):
    got = rows(directory.build_team_directory(spark, golden), "team_name", "area_name")
    assert got == sorted([("Alpha", "North"), ("Beta", "North"), ("Gamma", "South"), ("Delta", "North"), ("Echo", None)], key=repr)


def test_memberships(spark, golden):
    got = rows(directory.build_memberships(spark, golden), "person_key", "team_name", "role", "role2", "level")
    assert got == sorted(
        [
            ("p1", "Alpha", "Developer", "Tech lead", "Team"),
            ("p2", "Alpha", None, None, "Team"),
            ("p1", "Beta", "Team lead", None, "Team"),
            ("p3", None, "Area lead", None, "Area"),
        ],
        key=repr,
    )


def test_team_headcounts(spark, golden):
    assert rows(workforce.build_team_headcount_by_gender(spark, golden), "team_name", "gender", "headcount") == sorted(
        [("Alpha", "F", 1), ("Alpha", "M", 1), ("Beta", "F", 1), (None, None, 1)], key=repr
    )
    assert rows(workforce.build_team_headcount_by_age(spark, golden), "team_name", "age_band", "headcount") == sorted(
        [("Alpha", "30-39", 2), ("Beta", "30-39", 1), (None, None, 1)], key=repr
    )
    assert rows(
        workforce.build_team_headcount_by_employment(spark, golden), "team_name", "employment_type", "headcount"
    ) == sorted([("Alpha", "permanent", 1), ("Alpha", "consultant", 1), ("Beta", "permanent", 1), (None, None, 1)], key=repr)


def test_tenure(spark, golden):
    assert rows(workforce.build_team_tenure(spark, golden), "team_name", "level", "avg_tenure_years", "sum_tenure_years") == sorted(
        [("Alpha", "Team", 6.0, 12.0), ("Beta", "Team", 10.0, 10.0), (None, "Area", 4.5, 4.5)], key=repr
    )
    assert rows(
        workforce.build_area_age_tenure(spark, golden), "age_band", "avg_tenure_years", "sum_tenure_years", "headcount"
    ) == sorted([("30-39", 7.0, 22.0, 2), (None, 5.0, 5.0, 1)], key=repr)


def test_area_distinct_headcounts(spark, golden):
    assert rows(workforce.build_area_gender_employment(spark, golden), "gender", "employment_type", "headcount") == sorted(
        [("F", "permanent", 1), ("M", "consultant", 1), (None, None, 1)], key=repr
    )
    assert rows(workforce.build_area_role_mix(spark, golden), "role_type", "gender", "employment_type", "headcount") == sorted(
        [("Engineering", "F", "permanent", 1), ("Leadership", "F", "permanent", 1), (None, "M", "consultant", 1),
         ("Leadership", None, None, 1)],
        key=repr,
    )


def test_document_criteria_both_modes(spark, golden):
    exact = rows(compliance.build_document_criteria(spark, golden), "doc_no", "criterion", "requirement_status", "team_name")
    assert exact == sorted([("E9", "K101 - 1", "Met and documented", "Beta"), ("E10", "K102 - 1", None, "No team")], key=repr)
    loose = rows(compliance.build_document_criteria_substring(spark, golden), "doc_no", "team_name")
    assert loose == sorted([("E9", "Beta"), ("E9", "Alpha"), ("E10", "No team")], key=repr)


def test_activity_document_links(spark, golden):
    df = compliance.build_activity_document_links(spark, golden)
    got = rows(df, "activity_no", "team_name", "doc_id", "doc_no")
    assert len(got) == 8
    assert sum(1 for r in got if r[0] == "B1") == 6
    assert ("B2", None, None, None) in got
    assert ("B3", None, "e11", None) in got


def test_activity_rollup(spark, golden):
    got = {r["activity_no"]: r.asDict() for r in compliance.build_activity_rollup(spark, golden).collect()}
    assert set(got) == {"B1", "B3"}
    b1 = got["B1"]
    assert (b1["teams"], b1["team_areas"], b1["doc_nos"], b1["doc_teams"], b1["doc_areas"], b1["systems"]) == (
        "Delta, Gamma", "North, South", "E10, E9", "Beta", "North", "X, Y, X, Y"
    )
    b3 = got["B3"]
    assert [b3[c] for c in ("teams", "team_areas", "doc_nos", "doc_teams", "doc_areas")] == [None] * 5
    assert b3["systems"] == "Z"
    assert b3["dpia_need"] == "Not assessed" and b3["dpia_reference"] == "(DPIA need unknown)"
