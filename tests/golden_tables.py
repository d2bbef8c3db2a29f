"""Small hand-made directory and compliance tables with hand-worked expected results.

All names, keys and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

RUN = dt.datetime(2024, 10, 7, tzinfo=dt.timezone.utc)
MODIFIED = "2024-01-01T00:00:00"


def members(*entries):
    return json.dumps([{"ident": key, "roles": list(roles)} for key, *roles in entries])


TEAM_SCHEMA = (
    "id string, name string, status string, team_type string, area_id string, cluster_ids array<string>, "
    "members string, cost_center string, modified string, extracted_at timestamp"
)
AREA_SCHEMA = "id string, name string, status string, area_type string, members string, modified string, extracted_at timestamp"
PERSON_SCHEMA = (
    "id string, person_key string, name string, start_date date, resource_type string, modified string, "
    "extracted_at timestamp"
)


def systems(*names):
    return json.dumps([{"shortName": n} for n in names])


def write_golden(spark, folder: str) -> str:
    teams = [
        ("t1", "Alpha", "ACTIVE", "PRODUCT", "a1", None,
         members(("p1", "DEVELOPER", "TECH_LEAD", "TESTER"), ("p2",), ("p9", "DEVELOPER")), None, MODIFIED, RUN),
        ("t10", "Beta", "ACTIVE", "PRODUCT", "a1", None, members(("p1", "LEAD")), None, MODIFIED, RUN),
        ("t3", "Gamma", "ACTIVE", "PRODUCT", "a2", None, members(("p4", "DESIGNER")), None, MODIFIED, RUN),
        ("t4", "Delta", "INACTIVE", "PRODUCT", "a1", None, members(("p2", "DESIGNER")), None, MODIFIED, RUN),
        ("t5", "Echo", "ACTIVE", "PRODUCT", None, None, None, None, MODIFIED, RUN),
    ]
    areas = [
        ("a1", "North", "ACTIVE", "PRODUCT_AREA", members(("p3", "AREA_LEAD")), MODIFIED, RUN),
        ("a2", "South", "INACTIVE", "PRODUCT_AREA", members(("p4", "AREA_LEAD")), MODIFIED, RUN),
    ]
    persons = [
        ("i1", "p1", "Person One", dt.date(2015, 1, 1), "INTERNAL", MODIFIED, RUN),
        ("i2", "p2", "Person Two", dt.date(2023, 1, 1), "EXTERNAL", MODIFIED, RUN),
        ("i3", "p3", "Person Three", dt.date(2020, 7, 1), "INTERNAL", MODIFIED, RUN),
        ("i4", "p4", "Person Four", None, "INTERNAL", MODIFIED, RUN),
    ]
    hr = [("p1", "F", "30-39", "permanent"), ("p2", "M", "30-39", "consultant")]
    roles = [
        ("developer", "Developer", "Engineering"),
        ("tech_lead", "Tech lead", "Engineering"),
        ("lead", "Team lead", "Leadership"),
        ("area_lead", "Area lead", "Leadership"),
        ("designer", "Designer", "Design"),
        ("domain_expert", "Domain expert", "Domain"),
        ("tester", "Tester", "Other"),
    ]
    changed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    docs = [
        ("e9", 9, "Doc nine", "Dept", ["t10"], True, changed),
        ("e10", 10, "Doc ten", "Dept", [], True, changed),
        ("e11", 11, "Doc eleven", "Dept", ["t1"], False, changed),
    ]
    answers = [
        ("e9", "Privacy", 101, 1, 1, "A", True, True, "ok", True, changed),
        ("e10", "Privacy", 102, 1, 1, "A", True, False, "ok", True, changed),
        ("e9", None, 103, 1, 1, "A", True, True, "ok", True, changed),
        ("e11", "Privacy", 101, 1, 1, "R", False, False, "ok", True, changed),
    ]
    activities = [
        ("b1", 1, "Act one", "COMPLETED", True, "P1", "p1", "Dept", [], ["t3", "t4"], systems("X", "Y"), True, None, changed),
        ("b2", 2, "Act two", "COMPLETED", True, "P1", "p1", "Dept", [], [], systems(), False, None, changed),
        ("b3", 3, "Act three", "COMPLETED", True, "P1", "p1", "Dept", [], [], systems("Z"), None, None, changed),
    ]
    links = [
        ("e9", "b1", 10, 1, 1, 8),
        ("e9", "b1", 10, 1, 1, 8),
        ("e10", "b1", 10, 1, 1, 8),
        ("e11", "b3", 10, 1, 1, 8),
    ]
    tables = {
        "team_extract": (teams, TEAM_SCHEMA),
        "area_extract": (areas, AREA_SCHEMA),
        "person_extract": (persons, PERSON_SCHEMA),
        "cluster_extract": ([("c1", "Cluster", None, None, MODIFIED, RUN)],
                            "id string, name string, area_id string, description string, modified string, extracted_at timestamp"),
        "hr_records": (hr, "person_key string, gender string, age_band string, employment_type string"),
        "role_codes": (roles, "code string, role string, role_type string"),
        "compliance_docs": (docs, "doc_id string, number bigint, title string, department string, team_ids array<string>, "
                                  "active boolean, changed_at timestamp"),
        "criterion_answers": (answers, "doc_id string, topic string, requirement_no bigint, requirement_version bigint, "
                                       "criterion_id bigint, criterion_status string, met boolean, documented boolean, "
                                       "justification string, active boolean, changed_at timestamp"),
        "processing_activities": (activities, "activity_id string, number bigint, name string, status string, active boolean, "
                                              "purpose_code string, purpose string, department string, "
                                              "sections array<struct<name:string>>, team_ids array<string>, systems string, "
                                              "dpia_needed boolean, dpia_ref string, changed_at timestamp"),
        "doc_activity_links": (links, "doc_id string, activity_id string, n_relevant bigint, n_documented bigint, "
                                      "n_in_progress bigint, n_not_started bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
