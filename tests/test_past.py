"""Past memberships, HR periods, monthly compliance and the follow-up list, on rows made up by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orgledger.plans import compliance, past, workforce
from tests.compare import same_rows, spark_rows

UTC = dt.timezone.utc


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_hr_periods(spark):
    rows = [
        ("a", day("2024-01-01"), "F", None, "permanent", at("2024-01-01")),
        ("a", day("2024-01-01"), "F", None, "permanent", at("2024-01-01")),  # a copy
        ("a", day("2024-02-01"), "F", None, "permanent", at("2024-02-01")),  # changes nothing
        ("a", day("2024-03-01"), "M", None, "permanent", at("2024-03-01")),  # corrected below
        ("a", day("2024-03-01"), "F", "30-39", None, at("2024-05-01")),
        ("a", day("2024-04-01"), "F", None, "permanent", at("2024-01-15")),  # entered early
        ("b", day("2030-01-01"), None, None, None, at("2024-01-01")),
    ]
    changes = spark.createDataFrame(rows, "person_key string, valid_from date, gender string, age_band string, employment_type string, recorded_at timestamp")
    assert sorted(map(tuple, past.hr_history(changes).collect())) == [
        ("a", day("2024-01-01"), day("2024-03-01"), "F", None, "permanent"),
        ("a", day("2024-03-01"), day("2024-04-01"), "F", "30-39", None),
        ("a", day("2024-04-01"), None, "F", None, "permanent"),
        ("b", day("2030-01-01"), None, None, None, None),
    ]


def test_monthly_trend(spark):
    docs = spark.createDataFrame([("d", "X", True), ("d", None, True), ("e", "X", True), ("f", "X", False)], "doc_id string, department string, active boolean")
    answers = [
        ("d", 1, 1, True, True, at("2024-01-05")),
        ("d", 1, 1, True, False, at("2024-01-05")),  # same time: either may fulfil it
        ("d", 1, 1, False, True, at("2024-03-31T23:59")),
        ("d", 2, 1, None, True, at("2024-03-01")),
        ("e", 1, 1, True, True, at("2024-04-01")),
        ("f", 1, 1, True, True, at("2024-05-01")),
    ]
    answers = spark.createDataFrame(answers, "doc_id string, requirement_no long, criterion_id long, met boolean, documented boolean, changed_at timestamp")
    got = past.compliance_trend_by_department(docs, answers).collect()
    d = [(1, 1, 1), (1, 1, 1), (1, 2, 0), (1, 2, 0), (1, 2, 0)]
    x = d[:3] + [(2, 3, 1), (2, 3, 1)]
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    expected = {(m, dep): (*c, c[2] / c[1]) for dep, counts in ((None, d), ("X", x)) for m, c in zip(months, counts)}
    assert {(r.month, r.department): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_follow_up(spark):
    docs = spark.createDataFrame([("d", 1, ["t", "t", "u", "?"], True), ("e", 2, None, True), ("f", 3, ["t"], True)], "doc_id string, number long, team_ids array<string>, active boolean")
    answers = spark.createDataFrame([("d", 1, 1, False, True, True), ("e", 1, 1, None, None, True), ("f", 1, 1, True, True, True)], "doc_id string, requirement_no long, criterion_id long, met boolean, documented boolean, active boolean")
    teams = spark.createDataFrame([("t", "T", "A"), ("u", "U", None)], "team_id string, team_name string, area_name string")
    people = [("t", "p", "P", "Leadership", None, "Team"), ("t", "p", "P", None, "Leadership", "Team"), ("t", "q", "Q", "Other", None, "Team"), ("u", "r", "R", "Leadership", None, "Area")]
    members = spark.createDataFrame(people, "team_id string, person_key string, person_name string, role_type string, role_type2 string, level string")
    got = compliance.compliance_follow_up(docs, answers, teams, members)
    assert same_rows(spark_rows(got), [("d", "E1", 1, "t", "T", "A", "p", "P"), ("d", "E1", 1, "u", "U", None, None, None), ("e", "E2", 1, None, None, None, None, None)])


def test_memberships_at_an_instant(spark):
    def history(columns: str, rows: list[tuple]):
        return spark.createDataFrame(rows, f"id string, {columns}, valid_from timestamp, valid_to timestamp")

    one, two = ('[{"ident": "%s", "roles": ["DEV"]}]' % p for p in "pq")
    teams = history("name string, status string, team_type string, area_id string, members string", [
        ("t", "Old", "ACTIVE", None, "a", one, at("2024-01-01"), at("2024-06-01")),
        ("t", "New", "ACTIVE", None, "a", two, at("2024-06-01"), None),
    ])
    areas = history("name string, status string, area_type string, members string", [("a", "Area", "ACTIVE", "x", None, at("2023-01-01"), None)])
    persons = history("person_key string, name string, start_date date, resource_type string", [
        ("1", "p", "P before", None, "INTERNAL", at("2023-01-01"), at("2024-03-01")),
        ("1", "p", "P after", None, "INTERNAL", at("2024-02-01"), None),
        ("2", "q", "Q", None, "INTERNAL", at("2023-01-01"), None),
    ])
    roles = spark.createDataFrame([("dev", "Developer", "Engineering")], "code string, role string, role_type string")

    def members(when: str) -> list[tuple]:
        rows = past.memberships_as_of(teams, areas, persons, roles, F.lit(at(when)).cast("timestamp")).collect()
        return [(r.person_name, r.team_name, r.role, r.team_id, r.area_id) for r in rows]

    assert members("2024-02-15") == [("P after", "Old", "Developer", "t", "a")]
    assert members("2024-06-01") == [("Q", "New", "Developer", "t", "a")]
    assert members("2022-01-01") == []


def test_area_tenure_rounds_exact_halves_up(spark):
    # Made-up members with a mean of 2.5 years; summed as fractions of years these days fall short of it.
    days = [471, 192, 1590, 1679, 1285, 258]
    rows = [("A", str(i), day("2025-01-01") - dt.timedelta(days=d)) for i, d in enumerate(days)]
    members = spark.createDataFrame(rows, "area_name string, person_key string, start_date date")
    hr = spark.createDataFrame([(str(i), "30-39") for i in range(14)], "person_key string, age_band string")
    assert [r.avg_tenure_years for r in workforce.area_age_tenure(members, hr).collect()] == [3.0]
