"""Plan shape: no Python evaluation, no nested-loop joins for exact matching, no global sort
where only an aggregate needs the rows, and filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from orgledger.plans import compliance, directory, quality, trends, workforce
from tests.plan_text import broadcasts_exploded_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")

REPORTS = [
    directory.build_memberships,
    workforce.build_area_role_mix,
    workforce.build_team_tenure,
    compliance.build_document_criteria,
    compliance.build_activity_document_links,
    compliance.build_activity_rollup,
    compliance.build_team_compliance_summary,
    quality.build_dangling_references,
    trends.build_team_membership_history,
]


def executed(df) -> str:
    """The plan as it ran, with what adaptive execution made of it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_nested_loops(spark, sf_small, build):
    plan = executed(build(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in NESTED)


def test_rollup_has_no_global_sort(spark, sf_small):
    plan = executed(compliance.build_activity_rollup(spark, sf_small))
    assert "rangepartitioning" not in plan


def test_filters_reach_the_scan(spark, sf_small):
    df = directory.build_memberships(spark, sf_small)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(extracted_at), IsNotNull(status), EqualTo(extracted_at,ScalarSubquery" in plan
    assert "EqualTo(status,ACTIVE)" in plan


def _small_directory(spark):
    return spark.range(300).selectExpr("format_string('team_%04d', id) team_id", "'Team' team_name", "'Area' area_name")


def _small_documents(spark):
    return spark.range(300).selectExpr("cast(id as string) doc_id", "id number", "'Title' title", "'Unit' department", "array(format_string('team_%04d', id)) team_ids", "true active")


def test_document_teams_by_text_do_not_broadcast_grams(spark):
    matches = compliance.document_team_matches(_small_documents(spark), _small_directory(spark), match="substring")
    assert not broadcasts_exploded_rows(matches)
    assert matches.where("team_name = 'Team'").count() == 300


def test_members_of_all_runs_are_not_collected_for_a_broadcast(spark):
    teams = spark.range(100).selectExpr("cast(id as string) id", "'Team' name", """'[{"ident": "A1"}]' members""", "timestamp_seconds(id % 3) extracted_at")
    history = trends.team_membership_history(teams)
    assert not broadcasts_exploded_rows(history)
    assert history.count() == 100


def test_activity_links_by_text_do_not_broadcast_grams(spark):
    activities = spark.range(300).selectExpr(
        "cast(id as string) activity_id", "id number", "'Name' name", "'OPEN' status", "true active", "'P' purpose_code", "'Purpose' purpose", "'Unit' department",
        "array(format_string('team_%04d', id)) team_ids", "true dpia_needed", "'ref' dpia_ref",
    )
    links = spark.range(300).selectExpr("cast(id as string) activity_id", "cast(id as string) doc_id", "1 n_relevant", "1 n_documented", "1 n_in_progress", "1 n_not_started")
    found = compliance.activity_document_links(activities, links, _small_documents(spark), _small_directory(spark), match="substring")
    assert not broadcasts_exploded_rows(found)
    assert found.where("team_name = 'Team' and doc_no is not null").count() == 300
